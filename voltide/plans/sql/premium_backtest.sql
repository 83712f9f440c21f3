-- Premium of sold options by year and by where volatility stood in its yearly range.
WITH o AS ({implied_vs_outcome}), k AS ({iv_rank_1y}),
m AS (
    SELECT o.*, year(c_date) AS year,
           CASE WHEN iv_rank < 0.2 THEN 1 WHEN iv_rank < 0.4 THEN 2 WHEN iv_rank < 0.6 THEN 3 WHEN iv_rank < 0.8 THEN 4 ELSE 5 END AS band
    FROM o JOIN k USING (stocks_id, c_date) WHERE premium IS NOT NULL AND iv_rank IS NOT NULL
)
SELECT year, band, count(*) AS n, count(DISTINCT stocks_id) AS n_securities, avg(iv_atm) AS mean_iv,
       avg(realized) AS mean_realized, avg(premium) AS mean_premium,
       avg(CASE WHEN premium > 0 THEN 1.0 ELSE 0.0 END) AS share_positive
FROM m GROUP BY ALL
