-- Quote rows written per symbol.
SELECT symbol, count(*) AS n_rows FROM ({quote_ingest}) GROUP BY ALL
