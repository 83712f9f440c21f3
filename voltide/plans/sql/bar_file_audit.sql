-- Lines announced versus rows landed, late bars and bad stamps per file.
WITH n AS ({epoch_normalize}),
b AS (SELECT m.source_file, n.ws_ms,
             CAST(timezone('America/New_York', timezone('UTC', epoch_ms(n.ws_ms))) AS DATE) AS ny_date
      FROM minute_bars m LEFT JOIN (SELECT DISTINCT window_start, ws_ms FROM n) n USING (window_start)),
g AS (SELECT source_file, count(*) AS n_rows, count(*) FILTER (WHERE ws_ms IS NULL) AS n_bad_epoch,
             count(*) FILTER (WHERE ws_ms IS NOT NULL AND ny_date <> try_strptime(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE) AS n_late
      FROM b GROUP BY ALL)
SELECT f.file_name, f.n_lines, CAST(coalesce(g.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(g.n_bad_epoch, 0) AS BIGINT) AS n_bad_epoch,
       CAST(CASE WHEN try_strptime(regexp_extract(f.file_name, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') IS NOT NULL
                 THEN coalesce(g.n_late, 0) END AS BIGINT) AS n_late,
       coalesce(g.n_rows, 0) = f.n_lines AS complete
FROM bar_files f LEFT JOIN g ON g.source_file = f.file_name
