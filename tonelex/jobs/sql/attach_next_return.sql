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
price_rows AS (
  SELECT * FROM (SELECT DISTINCT ticker, price_date, adj_close FROM prices)
  WHERE adj_close IS NOT NULL AND adj_close > 0
  QUALIFY count(*) OVER (PARTITION BY ticker, price_date) = 1
),
returns AS (
  SELECT ticker, price_date, price_date AS end_date, 100 * (adj_close - prev) / prev AS ret
  FROM (SELECT *, lag(adj_close) OVER (PARTITION BY ticker ORDER BY price_date) AS prev FROM price_rows)
  WHERE prev IS NOT NULL
),
candidates AS (
  SELECT m.article_id, m.mention_pos, r.price_date, r.ret,
         row_number() OVER (PARTITION BY m.article_id, m.mention_pos ORDER BY r.price_date) AS rn
  FROM mentions m JOIN returns r
    ON r.ticker = m.ticker AND r.price_date BETWEEN m.news_date + 1 AND m.news_date + 4
),
priced AS (
  SELECT m.*, c.price_date AS return_date, c.ret
  FROM mentions m LEFT JOIN candidates c
    ON c.article_id = m.article_id AND c.mention_pos = m.mention_pos AND c.rn = 1
)
SELECT article_id, mention_pos, ticker, news_date, return_date, ret FROM priced
