WITH rows AS (
  SELECT * FROM (SELECT DISTINCT ticker, price_date, adj_close FROM prices)
  WHERE adj_close IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY ticker, price_date) = 1
),
targets AS (
  SELECT a.ticker, a.price_date, min(b.price_date) AS target_date
  FROM rows a JOIN rows b ON a.ticker = b.ticker AND b.price_date >= a.price_date + 3
  GROUP BY a.ticker, a.price_date
)
SELECT t.ticker, t.price_date, t.target_date, r.adj_close
FROM targets t JOIN rows r ON r.ticker = t.ticker AND r.price_date = t.target_date
