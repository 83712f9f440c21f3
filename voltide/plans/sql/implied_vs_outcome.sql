-- At-the-money volatility against the volatility that followed until expiry.
WITH atm AS ({atm_vol}),
spots AS (
    SELECT stocks_id, c_date, median(underlying_price) AS spot FROM option_quotes
    WHERE NOT isnan(underlying_price) AND underlying_price > 0 GROUP BY ALL
),
path AS (
    SELECT a.stocks_id, a.c_date, a.expiration_date, a.iv_atm, s.c_date AS day,
           ln(s.spot / lag(s.spot) OVER (PARTITION BY a.stocks_id, a.c_date, a.expiration_date ORDER BY s.c_date)) AS r
    FROM atm a LEFT JOIN spots s ON s.stocks_id = a.stocks_id AND s.c_date BETWEEN a.c_date AND a.expiration_date
    WHERE a.iv_atm IS NOT NULL AND a.expiration_date <= (SELECT max(c_date) FROM option_quotes)
),
summed AS (
    SELECT stocks_id, c_date, expiration_date, iv_atm, count(r) AS n_ret,
           CASE WHEN count(r) > 0 THEN sqrt(365 * sum(r * r) / (max(day) - c_date)) END AS realized
    FROM path GROUP BY stocks_id, c_date, expiration_date, iv_atm
)
SELECT *, iv_atm - realized AS premium FROM summed
