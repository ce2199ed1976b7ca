WITH price_rows AS (
  SELECT * FROM (SELECT DISTINCT ticker, price_date, adj_close FROM prices)
  WHERE adj_close IS NOT NULL AND adj_close > 0
  QUALIFY count(*) OVER (PARTITION BY ticker, price_date) = 1
),
returns AS (
  SELECT ticker, price_date, price_date AS end_date, 100 * (adj_close - prev) / prev AS ret
  FROM (SELECT *, lag(adj_close) OVER (PARTITION BY ticker ORDER BY price_date) AS prev FROM price_rows)
  WHERE prev IS NOT NULL
)
SELECT ticker, price_date, ret,
       CAST(CASE WHEN ret >= -100 AND ret < -0.5 THEN -1 WHEN ret >= -0.5 AND ret < 0.5 THEN 0
                 WHEN ret >= 0.5 AND ret < 100 THEN 1 END AS INTEGER) AS label
FROM returns
