-- Daily realized volatility, anchored grid, mean of squared returns.
WITH r AS ({log_returns})
SELECT symbol, trade_date, count(*) AS n_buckets, count(r) AS n_ret, avg(r * r) AS rv,
       sqrt(avg(r * r)) AS sigma_daily, sqrt(avg(r * r)) * sqrt(252.0 * 1440 / K) AS sigma_annualized, K
FROM r GROUP BY symbol, trade_date, K
