-- Rows breaking each rule the curve build relies on.
WITH q AS (
    SELECT stocks_id, c_date, expiration_date, price_strike, lower(call_put) AS side, call_put,
           CASE WHEN isnan(iv) THEN NULL ELSE iv END AS iv, CASE WHEN isnan(delta) THEN NULL ELSE delta END AS delta,
           CASE WHEN isnan(vega) THEN NULL ELSE vega END AS vega, CASE WHEN isnan(ask) THEN NULL ELSE ask END AS ask,
           CASE WHEN isnan(bid) THEN NULL ELSE bid END AS bid,
           CASE WHEN isnan(underlying_price) THEN NULL ELSE underlying_price END AS underlying_price,
           dte, option_symbol, symbol, load_id
    FROM option_quotes
),
k AS (SELECT stocks_id, c_date, expiration_date, price_strike,
             count(*) FILTER (WHERE side = 'c') AS n_c, count(*) FILTER (WHERE side = 'p') AS n_p
      FROM q WHERE side IN ('c', 'p') GROUP BY ALL)
SELECT 'rows' AS "check", count(*) AS n FROM q
UNION ALL SELECT 'bad_side', count(*) FILTER (WHERE side IS NULL OR side NOT IN ('c', 'p')) FROM q
UNION ALL SELECT 'null_iv', count(*) FILTER (WHERE iv IS NULL) FROM q
UNION ALL SELECT 'null_vega', count(*) FILTER (WHERE vega IS NULL) FROM q
UNION ALL SELECT 'null_dte', count(*) FILTER (WHERE dte IS NULL) FROM q
UNION ALL SELECT 'nonpositive_vega', count(*) FILTER (WHERE vega <= 0) FROM q
UNION ALL SELECT 'bad_spot', count(*) FILTER (WHERE underlying_price IS NULL OR underlying_price <= 0) FROM q
UNION ALL SELECT 'crossed', count(*) FILTER (WHERE ask < bid) FROM q
UNION ALL SELECT 'locked', count(*) FILTER (WHERE ask = bid) FROM q
UNION ALL SELECT 'dte_out_of_range', count(*) FILTER (WHERE dte < 1 OR dte > 730) FROM q
UNION ALL SELECT 'repeat_rows', (SELECT count(*) FROM q) - (SELECT count(*) FROM (SELECT DISTINCT * FROM q))
UNION ALL SELECT 'repeat_keys', CAST(coalesce(sum(n_c + n_p), 0) - coalesce(sum((n_c > 0)::INT + (n_p > 0)::INT), 0) AS BIGINT) FROM k
UNION ALL SELECT 'lone_legs', count(*) FILTER (WHERE (n_c > 0) <> (n_p > 0)) FROM k
