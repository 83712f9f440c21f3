-- The combined quote load: selected, de-duplicated, band-checked, symbol-tagged.
WITH s AS ({select_quotes}),
d AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY c_date, expiration_date, option_symbol, stocks_id, price_strike, call_put
        ORDER BY load_id ASC NULLS LAST, iv ASC NULLS LAST, delta ASC NULLS LAST, vega ASC NULLS LAST,
                 ask ASC NULLS LAST, bid ASC NULLS LAST, underlying_price ASC NULLS LAST, dte ASC NULLS LAST,
                 symbol ASC NULLS LAST) AS rn
    FROM s) WHERE rn = 1),
b AS (SELECT * FROM d WHERE NOT isnan(delta) AND ((call_put = 'C' AND delta BETWEEN 0.20 AND 0.80) OR (call_put = 'P' AND delta BETWEEN -0.80 AND -0.20)))
SELECT b.c_date, b.stocks_id, b.expiration_date, b.call_put, b.price_strike, b.iv, b.delta, b.vega, b.ask, b.bid,
       b.underlying_price, b.dte, b.option_symbol, sec.symbol, b.load_id
FROM b LEFT JOIN securities sec USING (stocks_id)
