-- Curve header with the quote-tightness flag.
WITH pairs AS ({option_pairs}), h AS ({curve_header}),
m AS (SELECT stocks_id, c_date, expiration_date, median(half_spread_norm) AS med FROM pairs GROUP BY ALL)
SELECT h.stocks_id, h.c_date, h.expiration_date, h.tau, h.S, h.iv_atm, h.slope,
       coalesce(m.med <= 0.05, false) AS is_tight
FROM h LEFT JOIN m USING (stocks_id, c_date, expiration_date)
