-- Front-expiry ATM volatility minus annualized five-minute realized volatility.
WITH f AS ({front_maturities}), r AS ({log_returns}),
d AS (SELECT symbol, trade_date, sum(r * r) AS rv5 FROM r WHERE K = 5 AND r IS NOT NULL GROUP BY ALL)
SELECT f.stocks_id, sec.symbol, f.c_date AS trade_date, f.expiration_date, f.iv_atm AS iv_front,
       sqrt(252 * d.rv5) AS rv_ann, f.iv_atm - sqrt(252 * d.rv5) AS spread
FROM f JOIN securities sec USING (stocks_id)
JOIN d ON d.symbol = sec.symbol AND d.trade_date = f.c_date
WHERE f.maturity_rank = 1
