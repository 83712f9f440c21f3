-- The current quote table after applying every load in load order.
SELECT * EXCLUDE (rn) FROM (
    SELECT c_date, stocks_id, expiration_date, upper(call_put) AS call_put, price_strike, iv, delta, vega, ask, bid,
           underlying_price, dte, option_symbol, symbol, load_id,
           row_number() OVER (PARTITION BY stocks_id, c_date, expiration_date, price_strike, upper(call_put)
                              ORDER BY load_id DESC, iv ASC NULLS LAST, delta ASC NULLS LAST, vega ASC NULLS LAST,
                                       ask ASC NULLS LAST, bid ASC NULLS LAST, underlying_price ASC NULLS LAST,
                                       dte ASC NULLS LAST, option_symbol ASC NULLS LAST, symbol ASC NULLS LAST) AS rn
    FROM option_quotes WHERE call_put IS NOT NULL
) WHERE rn = 1
