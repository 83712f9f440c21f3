-- Strict ATM volatility: only slices whose strikes bracket spot.
WITH pairs AS ({option_pairs}),
g AS (
    SELECT stocks_id, c_date, expiration_date,
           max(CASE WHEN K <= S THEN K END) AS K_below,
           arg_max(ivol_mid, K) FILTER (WHERE K <= S) AS iv_below,
           arg_max(S, K) FILTER (WHERE K <= S) AS S,
           arg_max(tau, K) FILTER (WHERE K <= S) AS tau,
           min(CASE WHEN K >= S THEN K END) AS K_above,
           arg_min(ivol_mid, K) FILTER (WHERE K >= S) AS iv_above
    FROM pairs GROUP BY ALL
)
SELECT stocks_id, c_date, expiration_date, S, tau, K_below, K_above,
       CASE WHEN K_above = K_below THEN iv_below
            ELSE (iv_below * (K_above - S) + iv_above * (S - K_below)) / (K_above - K_below) END AS iv_atm
FROM g WHERE K_below IS NOT NULL AND K_above IS NOT NULL
