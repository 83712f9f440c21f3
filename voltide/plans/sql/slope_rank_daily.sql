-- Daily cross-sectional rank of the front-expiry smile slope.
WITH h AS ({curve_header}), f AS ({front_maturities}),
x AS (SELECT h.c_date, h.stocks_id, h.slope FROM h JOIN f USING (stocks_id, c_date, expiration_date)
      WHERE f.maturity_rank = 1 AND h.slope IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY c_date ORDER BY slope, stocks_id) AS INTEGER) AS slope_rank,
             CAST(count(*) OVER (PARTITION BY c_date) AS INTEGER) AS n FROM x)
SELECT *, CASE WHEN n = 1 THEN 0.0 ELSE (slope_rank - 1) / (n - 1) END AS pct FROM r
