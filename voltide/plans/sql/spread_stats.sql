-- Quote tightness per security and year.
WITH pairs AS ({option_pairs})
SELECT stocks_id, CAST(year(c_date) AS INTEGER) AS year, count(*) AS n_pairs,
       median(half_spread_norm) AS median_hsn,
       avg(CASE WHEN half_spread_norm IS NULL THEN 1.0 ELSE 0.0 END) AS share_null,
       avg(width_lo) AS mean_width
FROM pairs GROUP BY ALL
