-- Quotes that could be traded against their neighbours at a riskless profit.
WITH ranked AS (
    SELECT stocks_id, c_date, expiration_date, price_strike AS K, lower(call_put) AS call_put,
           CASE WHEN NOT isnan(bid) THEN bid END AS bid, CASE WHEN NOT isnan(ask) THEN ask END AS ask,
           row_number() OVER (
               PARTITION BY stocks_id, c_date, expiration_date, price_strike, lower(call_put)
               ORDER BY load_id DESC, iv NULLS LAST, CASE WHEN NOT isnan(ask) THEN ask END NULLS LAST,
                        CASE WHEN NOT isnan(bid) THEN bid END NULLS LAST) AS rn
    FROM option_quotes
    WHERE lower(call_put) IN ('c', 'p') AND NOT isnan(iv) AND NOT isnan(vega) AND dte IS NOT NULL
),
legs AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1 AND bid >= 0 AND bid <= ask),
near AS (
    SELECT *, lag(K) OVER s AS K1, lag(K, 2) OVER s AS K2, lag(bid) OVER s AS bid1,
           lag(ask) OVER s AS ask1, lag(ask, 2) OVER s AS ask2, lead(ask) OVER e AS later
    FROM legs
    WINDOW s AS (PARTITION BY stocks_id, c_date, expiration_date, call_put ORDER BY K),
           e AS (PARTITION BY stocks_id, c_date, call_put, K ORDER BY expiration_date)
),
cases AS (
    SELECT stocks_id, c_date, expiration_date, call_put, 'vertical' AS kind, K,
           CASE call_put WHEN 'c' THEN bid - ask1 ELSE bid1 - ask END AS gain FROM near
    UNION ALL
    SELECT stocks_id, c_date, expiration_date, call_put, 'butterfly', K1,
           bid1 - (K - K1) / (K - K2) * ask2 - (1 - (K - K1) / (K - K2)) * ask FROM near
    UNION ALL
    SELECT stocks_id, c_date, expiration_date, call_put, 'calendar', K, bid - later FROM near
)
SELECT * FROM cases WHERE gain > 0.000001
