-- 30-day volatility within its security's own past 365 calendar days.
WITH s AS (SELECT stocks_id, c_date, iv_cm FROM ({constant_maturity_atm}) WHERE tenor_days = 30 AND iv_cm IS NOT NULL)
SELECT a.stocks_id, a.c_date, a.iv_cm, count(*) AS n_days, min(b.iv_cm) AS iv_low, max(b.iv_cm) AS iv_high,
       CASE WHEN max(b.iv_cm) > min(b.iv_cm) THEN (a.iv_cm - min(b.iv_cm)) / (max(b.iv_cm) - min(b.iv_cm)) END AS iv_rank,
       count(*) FILTER (b.iv_cm < a.iv_cm) / count(*) AS iv_percentile
FROM s a JOIN s b ON a.stocks_id = b.stocks_id AND b.c_date BETWEEN a.c_date - 364 AND a.c_date
GROUP BY a.stocks_id, a.c_date, a.iv_cm
