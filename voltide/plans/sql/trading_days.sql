-- Exchange session dates over the span of the quotes.
WITH s AS (SELECT min(c_date) AS lo, max(c_date) AS hi FROM option_quotes),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS trade_date FROM s),
t AS (SELECT trade_date FROM d WHERE isodow(trade_date) <= 5 AND trade_date NOT IN (SELECT holiday FROM holidays))
SELECT trade_date, CAST(year(trade_date) AS INTEGER) AS year,
       CAST(row_number() OVER (ORDER BY trade_date) AS INTEGER) AS day_index FROM t
