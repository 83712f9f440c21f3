-- Model volatility at each quoted strike beside the market mid.
WITH pairs AS ({option_pairs}), h AS ({curve_header})
SELECT p.stocks_id, p.c_date, p.expiration_date, p.K, p.ivol_mid,
       h.iv_atm + h.slope * (10 / sqrt(greatest(h.tau, 1e-6))) * ln(p.K / h.S) AS iv_model,
       p.ivol_mid - (h.iv_atm + h.slope * (10 / sqrt(greatest(h.tau, 1e-6))) * ln(p.K / h.S)) AS residual
FROM pairs p JOIN h USING (stocks_id, c_date, expiration_date)
