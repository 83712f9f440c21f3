-- Model volatility of each curve with a slope on the fixed log-moneyness grid.
WITH h AS ({curve_header}), g AS (SELECT unnest([-0.2, -0.1, 0.0, 0.1, 0.2]) AS x)
SELECT h.stocks_id, h.c_date, h.expiration_date, CAST(g.x AS DOUBLE) AS x,
       h.iv_atm + h.slope * 10 * g.x / sqrt(greatest(h.tau, 1e-6)) AS iv
FROM h, g WHERE h.slope IS NOT NULL
