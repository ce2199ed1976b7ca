WITH rows AS (SELECT DISTINCT article_id, ingested_at, published FROM news_articles),
parsed AS (
  SELECT article_id, timezone('UTC', ingested_at) AS ingested_at,
         regexp_full_match(coalesce(published, ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           AND try_strptime(published, '%Y-%m-%d %H:%M:%S') IS NOT NULL AS valid,
         published
  FROM rows
)
SELECT article_id, ingested_at, CASE WHEN valid THEN CAST(substr(published, 1, 10) AS DATE) END AS news_date, valid
FROM parsed
QUALIFY row_number() OVER (PARTITION BY article_id, ingested_at ORDER BY published) = 1
