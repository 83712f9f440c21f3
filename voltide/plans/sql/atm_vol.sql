-- ATM volatility per slice: exact strike at spot, else interpolated in strike, else nearest side.
WITH pairs AS ({option_pairs}),
g AS (
    SELECT stocks_id, c_date, expiration_date, min(S) AS S, min(tau) AS tau,
           max(CASE WHEN K <= S THEN K END) AS K_below,
           arg_max(ivol_mid, CASE WHEN K <= S THEN K END) FILTER (WHERE K <= S) AS iv_below,
           min(CASE WHEN K >= S THEN K END) AS K_above,
           arg_min(ivol_mid, CASE WHEN K >= S THEN K END) FILTER (WHERE K >= S) AS iv_above,
           min(CASE WHEN K = S THEN ivol_mid END) AS iv_exact
    FROM pairs GROUP BY ALL
)
SELECT stocks_id, c_date, expiration_date, S, tau, K_below, iv_below, K_above, iv_above,
       coalesce(iv_exact,
                CASE WHEN K_below IS NOT NULL AND K_above IS NOT NULL AND K_above <> K_below
                     THEN iv_below + (iv_above - iv_below) * (S - K_below) / (K_above - K_below) END,
                iv_below, iv_above) AS iv_atm
FROM g
