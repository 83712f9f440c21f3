-- Log returns between successive buckets of one symbol, day and K.
WITH k AS ({resample_close})
SELECT *, ln(close_k / lag(close_k) OVER (PARTITION BY symbol, trade_date, K ORDER BY t_bucket)) AS r FROM k
