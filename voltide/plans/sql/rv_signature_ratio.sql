-- One-minute over thirty-minute realized variance per symbol and day.
WITH r AS ({log_returns}),
g AS (SELECT symbol, trade_date,
             sum(CASE WHEN K = 1 THEN r * r END) AS rv1, sum(CASE WHEN K = 30 THEN r * r END) AS rv30
      FROM r GROUP BY ALL)
SELECT symbol, trade_date, rv1, rv30, CASE WHEN rv30 <> 0 THEN rv1 / rv30 END AS ratio FROM g
