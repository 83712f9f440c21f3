-- Session coverage per symbol and day: minutes with bars, minutes missing, longest gap.
WITH s AS ({session_filter}),
m AS (SELECT symbol, trade_date, hour(ts_ny) * 60 + minute(ts_ny) AS m, min(ts_ny) AS t0, max(ts_ny) AS t1
      FROM s GROUP BY ALL),
g AS (SELECT *, m - coalesce(lag(m) OVER (PARTITION BY symbol, trade_date ORDER BY m), 568) - 1 AS gap FROM m),
a AS (SELECT symbol, trade_date, count(*) AS n, max(gap) AS inner_gap, max(m) AS last_m,
             min(t0) AS first_bar, max(t1) AS last_bar FROM g GROUP BY ALL)
SELECT symbol, trade_date, CAST(n AS INTEGER) AS n_minutes, CAST(391 - n AS INTEGER) AS n_missing,
       CAST(greatest(inner_gap, 959 - last_m) AS INTEGER) AS longest_gap, first_bar, last_bar
FROM a
