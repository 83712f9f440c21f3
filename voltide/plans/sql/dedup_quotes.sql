-- First delivered row per contract key.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY c_date, expiration_date, option_symbol, stocks_id, price_strike, call_put
        ORDER BY load_id ASC NULLS LAST, iv ASC NULLS LAST, delta ASC NULLS LAST, vega ASC NULLS LAST,
                 ask ASC NULLS LAST, bid ASC NULLS LAST, underlying_price ASC NULLS LAST, dte ASC NULLS LAST,
                 symbol ASC NULLS LAST) AS rn
    FROM option_quotes
) WHERE rn = 1
