WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingested_at DESC) AS rn
    FROM news_articles) WHERE rn = 1
),
articles AS (
  SELECT article_id, industry, source, CAST(substr(published, 1, 10) AS DATE) AS news_date,
         timezone('UTC', ingested_at) AS ingested_at, title, snippet, body,
         list_filter(list_transform(string_split(coalesce(codes_about, ''), ','), lambda x: lower(trim(x))), lambda x: x <> '') AS codes_about,
         list_filter(list_transform(string_split(coalesce(codes_relevance, ''), ','), lambda x: lower(trim(x))), lambda x: x <> '') AS codes_relevance
  FROM latest
  WHERE regexp_full_match(coalesce(published, ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(published, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
code_rows AS (
  SELECT DISTINCT industry, ticker, lower(trim(c)) AS code
  FROM companies, unnest(string_split(coalesce(codes, ''), ',')) AS t(c)
  WHERE trim(c) <> ''
),
cmap AS (
  SELECT industry, code, min(ticker) AS ticker FROM code_rows GROUP BY industry, code
  HAVING count(DISTINCT ticker) = 1
),
universe AS (SELECT code, ticker FROM cmap WHERE industry = 'Information Technology'),
items AS (
  SELECT article_id, news_date, unnest(codes_about) AS code, generate_subscripts(codes_about, 1) - 1 AS mention_pos
  FROM articles
),
mentions AS (
  SELECT i.article_id, CAST(i.mention_pos AS INTEGER) AS mention_pos, i.code, u.ticker, i.news_date
  FROM items i JOIN universe u ON i.code = u.code
),
per_date AS (SELECT news_date, count(*) AS c FROM mentions GROUP BY news_date),
span AS (SELECT min(news_date) + 1 AS first, max(news_date) + 1 AS last FROM mentions),
days AS (SELECT CAST(d AS DATE) AS lexicon_date FROM span, generate_series(span.first, span.last, INTERVAL 1 DAY) AS g(d)),
counts AS (
  SELECT d.lexicon_date, coalesce(sum(p.c), 0) AS mentions
  FROM days d LEFT JOIN per_date p ON p.news_date BETWEEN d.lexicon_date - 28 AND d.lexicon_date - 1
  GROUP BY d.lexicon_date
)
SELECT lexicon_date, CAST(mentions AS BIGINT) AS mentions, mentions >= 1 AND mentions * 0.9 >= 10 AS kept FROM counts
