-- 31-day chunks of every calendar year with quotes, the last clipped at year end.
WITH y AS (SELECT DISTINCT CAST(year(c_date) AS INTEGER) AS year FROM option_quotes WHERE c_date IS NOT NULL),
c AS (SELECT year, CAST(unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 31 DAY)) AS DATE) AS chunk_start FROM y)
SELECT year, chunk_start, least(CAST(chunk_start + INTERVAL 30 DAY AS DATE), make_date(year, 12, 31)) AS chunk_end FROM c
