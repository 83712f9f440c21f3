-- Daily realized volatility on the clock grid, session 09:30 to 16:00.
WITH n AS ({epoch_normalize}),
l AS (
    SELECT upper(ticker) AS symbol,
           timezone('America/New_York', timezone('UTC', epoch_ms(ws_ms))) AS ts_ny,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close
    FROM n
),
s AS (SELECT symbol, ts_ny, CAST(ts_ny AS DATE) AS trade_date, close FROM l
      WHERE symbol IS NOT NULL AND close > 0 AND CAST(ts_ny AS TIME) BETWEEN TIME '09:30:00' AND TIME '16:00:00'),
b AS (SELECT s.*, k.K, hour(ts_ny) * 60 + minute(ts_ny) AS m FROM s, (SELECT unnest([1, 5, 15, 30]) AS K) k),
kb AS (SELECT symbol, trade_date, K, m - m % K AS b, arg_max(close, (ts_ny, close)) AS close_k FROM b GROUP BY ALL),
r AS (SELECT *, ln(close_k / lag(close_k) OVER (PARTITION BY symbol, trade_date, K ORDER BY b)) AS r FROM kb)
SELECT symbol, trade_date, count(*) AS n_buckets, count(r) AS n_ret, avg(r * r) AS rv,
       sqrt(avg(r * r)) AS sigma_daily, sqrt(avg(r * r)) * sqrt(252.0 * 1440 / K) AS sigma_annualized,
       CAST(K AS INTEGER) AS K
FROM r GROUP BY symbol, trade_date, K
