-- Attempts, outcomes, rows and bytes per symbol and year of the quote loads.
SELECT upper(symbol) AS symbol, CAST(year(start_date) AS INTEGER) AS year, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'ok') AS n_ok, count(*) FILTER (WHERE status = 'empty') AS n_empty,
       count(*) FILTER (WHERE status = 'error') AS n_error,
       CAST(coalesce(sum(nrows) FILTER (WHERE status = 'ok'), 0) AS BIGINT) AS rows_ok,
       CAST(coalesce(sum(bytes) FILTER (WHERE status = 'ok'), 0) AS BIGINT) AS bytes_ok,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM load_ledger GROUP BY ALL
