-- ATM volatility at fixed tenors, linear in total variance between listed expiries.
WITH atm AS ({atm_vol}),
t AS (SELECT unnest([30, 60, 91, 182, 365]) AS tenor_days),
r AS (SELECT a.stocks_id, a.c_date, a.expiration_date, a.tau, a.iv_atm, t.tenor_days, t.tenor_days / 365.0 AS T
      FROM atm a, t WHERE a.iv_atm IS NOT NULL),
lo AS (SELECT stocks_id, c_date, tenor_days, T,
              arg_max(expiration_date, (tau, -epoch(expiration_date))) AS e_lo
       FROM r WHERE tau <= T GROUP BY ALL),
hi AS (SELECT stocks_id, c_date, tenor_days,
              arg_min(expiration_date, (tau, expiration_date)) AS e_hi
       FROM r WHERE tau >= T GROUP BY ALL),
j AS (SELECT lo.stocks_id, lo.c_date, lo.tenor_days, lo.T, lo.e_lo, hi.e_hi,
             a1.tau AS tau_lo, a1.iv_atm AS iv_lo, a2.tau AS tau_hi, a2.iv_atm AS iv_hi
      FROM lo JOIN hi USING (stocks_id, c_date, tenor_days)
      JOIN atm a1 ON a1.stocks_id = lo.stocks_id AND a1.c_date = lo.c_date AND a1.expiration_date = lo.e_lo
      JOIN atm a2 ON a2.stocks_id = lo.stocks_id AND a2.c_date = lo.c_date AND a2.expiration_date = hi.e_hi),
w AS (SELECT *, iv_lo * iv_lo * tau_lo + (iv_hi * iv_hi * tau_hi - iv_lo * iv_lo * tau_lo) * (T - tau_lo)
                 / nullif(tau_hi - tau_lo, 0) AS w_t FROM j)
SELECT stocks_id, c_date, CAST(tenor_days AS INTEGER) AS tenor_days,
       CASE WHEN e_lo = e_hi THEN iv_lo WHEN w_t >= 0 THEN sqrt(w_t / T) END AS iv_cm
FROM w
