-- Last close per K-minute bucket on the grid anchored at 09:29.
WITH s AS ({session_filter}),
b AS (
    SELECT s.*, k.K, hour(ts_ny) * 60 + minute(ts_ny) AS m
    FROM s, (SELECT unnest([1, 5, 15, 30]) AS K) k
)
SELECT symbol, trade_date, CAST(K AS INTEGER) AS K,
       CAST(trade_date AS TIMESTAMP) + to_minutes(CAST(m - (((m - 569) % K) + K) % K AS BIGINT)) AS t_bucket,
       arg_max(close, (ts_ny, close)) AS close_k
FROM b GROUP BY symbol, trade_date, K, m - (((m - 569) % K) + K) % K
