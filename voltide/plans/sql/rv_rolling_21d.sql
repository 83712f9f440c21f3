-- Rolling 21-data-day realized volatility from five-minute returns.
WITH r AS ({log_returns}),
d AS (SELECT symbol, trade_date, sum(r * r) AS rv5 FROM r WHERE K = 5 AND r IS NOT NULL GROUP BY ALL),
w AS (SELECT symbol, trade_date,
             CAST(count(*) OVER win AS INTEGER) AS n_days, avg(rv5) OVER win AS rv_21
      FROM d WINDOW win AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW))
SELECT *, sqrt(252 * rv_21) AS vol_21 FROM w
