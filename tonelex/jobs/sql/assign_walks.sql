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
selected AS (
  SELECT DISTINCT a.article_id, a.news_date, a.ingested_at
  FROM articles a, unnest(a.codes_about) AS t(code)
  WHERE t.code IN (SELECT code FROM universe)
),
dates AS (SELECT DISTINCT news_date FROM selected),
calendar AS (
  SELECT news_date, CAST(rn - 30 AS INTEGER) AS date_index
  FROM (SELECT news_date, row_number() OVER (ORDER BY news_date) AS rn FROM dates) WHERE rn > 30
),
sizes AS (
  SELECT count(*) AS n, nullif(count(*) // 50, 0) AS k FROM calendar
),
folds AS (
  SELECT c.news_date, CAST(1 + CASE WHEN c.date_index - 1 < (s.n % s.k) * (s.n // s.k + 1)
                                   THEN (c.date_index - 1) // (s.n // s.k + 1)
                                   ELSE (s.n % s.k) + (c.date_index - 1 - (s.n % s.k) * (s.n // s.k + 1)) // (s.n // s.k)
                              END AS INTEGER) AS fold
  FROM calendar c, sizes s
),
bounds AS (SELECT fold, min(news_date) AS first, max(news_date) AS last FROM folds GROUP BY fold),
walks AS (
  SELECT * FROM (
    SELECT CAST(fold - 10 AS INTEGER) AS walk, lag(first, 10) OVER (ORDER BY fold) AS train_start,
           lag(last, 1) OVER (ORDER BY fold) AS train_end, first AS test_start, last AS test_end
    FROM bounds) WHERE walk >= 1
),
roles AS (
  SELECT walk, 'train' AS role, train_start - 30 AS lo, train_end AS hi FROM walks
  UNION ALL
  SELECT walk, 'test' AS role, test_start - 30 AS lo, test_end AS hi FROM walks
)
SELECT r.walk, r.role, s.article_id, s.news_date
FROM roles r JOIN selected s ON s.news_date BETWEEN r.lo AND r.hi
