-- Volatility of each expiry from the prices of all its strikes.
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
legs AS (SELECT *, (bid + ask) / 2 AS q FROM ranked WHERE rn = 1 AND bid > 0 AND bid <= ask AND K > 0),
both_sides AS (
    SELECT c.stocks_id, c.c_date, c.expiration_date, c.K, c.q AS qc, p.q AS qp
    FROM legs c JOIN legs p USING (stocks_id, c_date, expiration_date, K)
    WHERE c.call_put = 'c' AND p.call_put = 'p'
),
forward AS (
    SELECT *, first(K + qc - qp) OVER (PARTITION BY stocks_id, c_date, expiration_date ORDER BY round(abs(qc - qp), 6), K) AS F,
           lag(K) OVER s AS lo, lead(K) OVER s AS hi
    FROM both_sides WINDOW s AS (PARTITION BY stocks_id, c_date, expiration_date ORDER BY K)
),
centred AS (
    SELECT *, max(CASE WHEN K <= F + 0.000001 THEN K END) OVER (PARTITION BY stocks_id, c_date, expiration_date) AS K0
    FROM forward
),
strip AS (
    SELECT stocks_id, c_date, expiration_date, count(*) AS n_strikes, any_value(F) AS F, any_value(K0) AS K0,
           (expiration_date - c_date) / 365.0 AS T,
           sum(CASE WHEN K < K0 THEN qp WHEN K > K0 THEN qc ELSE (qc + qp) / 2 END / K ** 2
               * CASE WHEN lo IS NULL THEN hi - K WHEN hi IS NULL THEN K - lo ELSE (hi - lo) / 2 END) AS total
    FROM centred GROUP BY ALL
),
varied AS (SELECT *, 2 / T * total - (F / K0 - 1) ** 2 / T AS v FROM strip WHERE T > 0 AND n_strikes > 1 AND K0 IS NOT NULL)
SELECT stocks_id, c_date, expiration_date, n_strikes, F, CASE WHEN v >= 0 THEN sqrt(v) END AS mf_vol FROM varied
