-- Realized correlation of every pair of symbols on each day, from five-minute returns.
WITH r AS (SELECT symbol, trade_date, t_bucket, r FROM ({log_returns}) WHERE K = 5 AND r IS NOT NULL),
s AS (
    SELECT a.trade_date, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_ret,
           sum(a.r * b.r) AS cov, sum(a.r * a.r) AS aa, sum(b.r * b.r) AS bb
    FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.t_bucket = b.t_bucket AND a.symbol < b.symbol
    GROUP BY ALL
)
SELECT trade_date, symbol_a, symbol_b, n_ret, cov, CASE WHEN aa > 0 AND bb > 0 THEN cov / sqrt(aa * bb) END AS corr FROM s
