-- Quote and bar rows dated on weekends or holidays.
WITH n AS ({epoch_normalize}),
d AS (SELECT 'option_quotes' AS source, c_date AS day FROM option_quotes
      UNION ALL
      SELECT 'minute_bars', CAST(timezone('America/New_York', timezone('UTC', epoch_ms(ws_ms))) AS DATE) FROM n)
SELECT source, day, count(*) AS n FROM d
WHERE isodow(day) >= 6 OR day IN (SELECT holiday FROM holidays)
GROUP BY ALL
