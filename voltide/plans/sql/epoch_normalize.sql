-- Bars with the stamp in epoch milliseconds, the unit told by the number of digits.
WITH n AS (
    SELECT *, CASE
        WHEN window_start BETWEEN 1000000000 AND 9999999999 THEN window_start * 1000
        WHEN window_start BETWEEN 1000000000000 AND 9999999999999 THEN window_start
        WHEN window_start BETWEEN 1000000000000000 AND 9999999999999999 THEN window_start // 1000
        WHEN window_start >= 1000000000000000000 THEN window_start // 1000000
    END AS ws_ms
    FROM minute_bars
)
SELECT * FROM n WHERE ws_ms BETWEEN 946684800000 AND 4102444800000
