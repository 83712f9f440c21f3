-- Repeated and conflicting bars per file and symbol.
WITH q AS ({bar_quarantine}),
bad AS (SELECT source_file, upper(ticker) AS symbol, count(*) FILTER (reason = 'repeat') AS n_repeat,
               count(*) FILTER (reason = 'conflict') AS n_conflict FROM q GROUP BY ALL),
g AS (SELECT source_file, upper(ticker) AS symbol, count(*) AS n_rows FROM minute_bars
      WHERE regexp_replace(ticker, '^\s+|\s+$', '', 'g') <> '' GROUP BY ALL)
SELECT g.source_file, g.symbol, n_rows, n_repeat, n_conflict
FROM g JOIN bad ON g.symbol = bad.symbol AND g.source_file IS NOT DISTINCT FROM bad.source_file
WHERE n_repeat + n_conflict > 0
