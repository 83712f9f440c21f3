-- ATM volatility of the five nearest expiries per security and day.
WITH atm AS ({atm_vol}),
r AS (SELECT c_date, stocks_id, iv_atm, expiration_date,
             CAST(row_number() OVER (PARTITION BY stocks_id, c_date ORDER BY expiration_date) AS INTEGER) AS maturity_rank
      FROM atm)
SELECT * FROM r WHERE maturity_rank <= 5
