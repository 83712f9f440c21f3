-- 25-delta skew per slice: mid volatility at call delta 0.75 minus at call delta 0.25.
WITH pairs AS ({option_pairs}),
w AS (
    SELECT stocks_id, c_date, expiration_date,
           max((delta_c01, K, ivol_mid)) FILTER (WHERE delta_c01 <= 0.25) AS c_lo,
           min((delta_c01, -K, ivol_mid)) FILTER (WHERE delta_c01 >= 0.25) AS c_hi,
           max((delta_c01, K, ivol_mid)) FILTER (WHERE delta_c01 <= 0.75) AS p_lo,
           min((delta_c01, -K, ivol_mid)) FILTER (WHERE delta_c01 >= 0.75) AS p_hi
    FROM pairs WHERE delta_c01 > 0 GROUP BY ALL
),
v AS (
    SELECT stocks_id, c_date, expiration_date,
           CASE WHEN c_lo[1] = c_hi[1] THEN c_lo[3]
                ELSE c_lo[3] + (c_hi[3] - c_lo[3]) * (0.25 - c_lo[1]) / (c_hi[1] - c_lo[1]) END AS iv_25c,
           CASE WHEN p_lo[1] = p_hi[1] THEN p_lo[3]
                ELSE p_lo[3] + (p_hi[3] - p_lo[3]) * (0.75 - p_lo[1]) / (p_hi[1] - p_lo[1]) END AS iv_25p
    FROM w WHERE c_lo IS NOT NULL AND c_hi IS NOT NULL AND p_lo IS NOT NULL AND p_hi IS NOT NULL
)
SELECT *, iv_25p - iv_25c AS skew_25d FROM v
