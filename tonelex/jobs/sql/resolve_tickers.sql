WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingested_at DESC) AS rn
    FROM news_articles) WHERE rn = 1
),
articles AS (
  SELECT article_id,
         list_filter(list_transform(string_split(coalesce(codes_about, ''), ','), lambda x: lower(trim(x))), lambda x: x <> '') AS codes_about
  FROM latest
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
  SELECT article_id, unnest(codes_about) AS code, generate_subscripts(codes_about, 1) - 1 AS mention_pos FROM articles
)
SELECT i.article_id, CAST(i.mention_pos AS INTEGER) AS mention_pos, m.industry, i.code, m.ticker
FROM items i JOIN cmap m ON i.code = m.code
