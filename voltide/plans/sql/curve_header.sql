-- Level and slope of every curve.
WITH atm AS ({atm_vol}), slopes AS ({smile_slope})
SELECT a.stocks_id, a.c_date, a.expiration_date, a.S, a.tau, a.iv_atm, s.slope
FROM atm a LEFT JOIN slopes s USING (stocks_id, c_date, expiration_date)
