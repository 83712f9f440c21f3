-- Second-nearest minus nearest expiry ATM volatility.
WITH f AS ({front_maturities}),
a AS (SELECT * FROM f WHERE maturity_rank = 1), b AS (SELECT * FROM f WHERE maturity_rank = 2)
SELECT a.stocks_id, a.c_date, a.expiration_date AS exp_1, a.iv_atm AS iv_1, b.expiration_date AS exp_2,
       b.iv_atm AS iv_2, b.iv_atm - a.iv_atm AS term_spread
FROM a JOIN b USING (stocks_id, c_date)
