-- Day-over-day change of the front-expiry ATM volatility.
WITH f AS ({front_maturities})
SELECT stocks_id, c_date, iv_atm AS iv_front,
       lag(c_date) OVER (PARTITION BY stocks_id ORDER BY c_date) AS prev_c_date,
       iv_atm - lag(iv_atm) OVER (PARTITION BY stocks_id ORDER BY c_date) AS d_iv
FROM f WHERE maturity_rank = 1
