-- Five-minute variance of each day, split into bipower variation and jumps.
WITH r AS (SELECT *, lag(r) OVER (PARTITION BY symbol, trade_date ORDER BY t_bucket) AS before
           FROM ({log_returns}) WHERE K = 5 AND r IS NOT NULL),
g AS (SELECT symbol, trade_date, count(*) AS n_ret, sum(r * r) AS rv,
             pi() / 2 * count(*) / (count(*) - 1) * sum(abs(r) * abs(before)) AS bv
      FROM r GROUP BY symbol, trade_date HAVING count(*) >= 2)
SELECT *, greatest(rv - bv, 0) AS jump, CASE WHEN rv > 0 THEN greatest(rv - bv, 0) / rv END AS jump_share FROM g
