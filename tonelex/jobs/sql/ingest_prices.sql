SELECT ticker, price_date, open, high, low, close, adj_close, volume
FROM (SELECT DISTINCT * FROM prices)
WHERE open IS NOT NULL AND open > 0 AND adj_close IS NOT NULL AND adj_close > 0
QUALIFY count(*) OVER (PARTITION BY ticker, price_date) = 1
