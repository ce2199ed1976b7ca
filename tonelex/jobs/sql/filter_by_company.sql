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
universe AS (SELECT code, ticker FROM cmap WHERE industry = 'Information Technology')
SELECT DISTINCT a.article_id, a.news_date, a.ingested_at
FROM articles a, unnest(a.codes_about) AS t(code)
WHERE t.code IN (SELECT code FROM universe)
