-- Bars of readable files whose ticker is in the universe, ticker upper-cased.
WITH u AS ({symbol_universe}),
f AS (SELECT file_name FROM bar_files WHERE list_contains(list_transform(string_split(header, ','), lambda x: trim(x)), 'ticker'))
SELECT upper(b.ticker) AS ticker, b.volume, b.open, b.close, b.high, b.low, b.window_start, b.transactions, b.source_file
FROM minute_bars b
WHERE b.source_file IN (SELECT file_name FROM f) AND upper(b.ticker) IN (SELECT symbol FROM u)
