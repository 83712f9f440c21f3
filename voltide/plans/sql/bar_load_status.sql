-- OK / EMPTY / MISSING / ERROR per expected trading day of the bar load.
WITH f AS (SELECT * FROM ({bar_file_dates}) WHERE file_date IS NOT NULL),
u AS ({symbol_universe}),
n AS (SELECT source_file, count(*) AS n FROM minute_bars WHERE upper(ticker) IN (SELECT symbol FROM u) GROUP BY ALL),
pd AS (SELECT f.file_date AS trade_date, count(*) AS n_files, coalesce(sum(n.n), 0) AS n_rows,
              max(CASE WHEN NOT f.has_ticker THEN 1 ELSE 0 END) AS bad
       FROM f LEFT JOIN n ON n.source_file = f.file_name GROUP BY ALL),
s AS (SELECT min(file_date) AS lo, max(file_date) AS hi FROM f),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS trade_date FROM s),
e AS (SELECT trade_date FROM d WHERE isodow(trade_date) <= 5 AND trade_date NOT IN (SELECT holiday FROM holidays))
SELECT e.trade_date,
       CASE WHEN coalesce(pd.n_files, 0) = 0 THEN 'MISSING' WHEN pd.bad = 1 THEN 'ERROR'
            WHEN pd.n_rows > 0 THEN 'OK' ELSE 'EMPTY' END AS status,
       CAST(coalesce(pd.n_files, 0) AS BIGINT) AS n_files, CAST(coalesce(pd.n_rows, 0) AS BIGINT) AS n_rows
FROM e LEFT JOIN pd USING (trade_date)
