-- Pairs written per year.
SELECT CAST(year(c_date) AS INTEGER) AS year, count(*) AS n_rows FROM ({option_pairs}) GROUP BY ALL
