WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingested_at DESC) AS rn
    FROM news_articles) WHERE rn = 1
)
SELECT article_id, lower(concat_ws(' ', title, snippet, body)) AS text FROM latest
