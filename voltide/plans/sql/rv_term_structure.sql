-- Annualized volatility at each bucket width, and the slope of log variance on log width.
WITH d AS ({rv_daily}),
s AS (SELECT symbol, trade_date, count(*) AS n, avg(ln(K)) AS mx, avg(ln(rv)) AS my, avg(ln(K) * ln(rv)) AS mxy,
             avg(ln(K) * ln(K)) AS mxx FROM d WHERE rv > 0 GROUP BY ALL)
SELECT symbol, trade_date, max(sigma_annualized) FILTER (K = 1) AS vol_1, max(sigma_annualized) FILTER (K = 5) AS vol_5,
       max(sigma_annualized) FILTER (K = 15) AS vol_15, max(sigma_annualized) FILTER (K = 30) AS vol_30,
       any_value(CASE WHEN n >= 2 THEN (mxy - mx * my) / (mxx - mx * mx) END) AS slope
FROM d LEFT JOIN s USING (symbol, trade_date) GROUP BY symbol, trade_date
