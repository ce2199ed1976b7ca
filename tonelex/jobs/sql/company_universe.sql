WITH code_rows AS (
  SELECT DISTINCT industry, ticker, lower(trim(c)) AS code
  FROM companies, unnest(string_split(coalesce(codes, ''), ',')) AS t(c)
  WHERE trim(c) <> ''
),
cmap AS (
  SELECT industry, code, min(ticker) AS ticker FROM code_rows GROUP BY industry, code
  HAVING count(DISTINCT ticker) = 1
),
universe AS (SELECT code, ticker FROM cmap WHERE industry = 'Information Technology')
SELECT code, ticker FROM universe
