-- Row count of each landed table.
SELECT 'option_quotes' AS table_name, count(*) AS n FROM option_quotes
UNION ALL SELECT 'minute_bars', count(*) FROM minute_bars
UNION ALL SELECT 'securities', count(*) FROM securities
UNION ALL SELECT 'ticker_list', count(*) FROM ticker_list
UNION ALL SELECT 'holidays', count(*) FROM holidays
UNION ALL SELECT 'bar_files', count(*) FROM bar_files
UNION ALL SELECT 'load_ledger', count(*) FROM load_ledger
UNION ALL SELECT 'rv_runs', count(*) FROM rv_runs
