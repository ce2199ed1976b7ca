WITH per_article AS (
  SELECT article_id, arg_min(published, ingested_at) AS published, arg_min(industry, ingested_at) AS industry,
         timezone('UTC', min(ingested_at)) AS first_ingested, count(*) AS rows, count(DISTINCT ingested_at) AS times
  FROM news_articles GROUP BY article_id
),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(coalesce(published, ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(published, '%Y-%m-%d %H:%M:%S') END AS published_ts
  FROM per_article
)
SELECT industry, CAST(date_trunc('month', published_ts) AS DATE) AS month, sum(rows) AS rows, count(*) AS articles,
       sum(rows - times) AS redeliveries, count(*) FILTER (WHERE times >= 2) AS revised,
       count(*) FILTER (WHERE first_ingested > published_ts + INTERVAL 1 DAY) AS late
FROM dated GROUP BY 1, 2
