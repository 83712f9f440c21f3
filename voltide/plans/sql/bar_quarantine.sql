-- Unusable minute bars with the first reason each breaks.
WITH n AS (
    SELECT *, CASE
        WHEN window_start BETWEEN 1000000000 AND 9999999999 THEN window_start * 1000
        WHEN window_start BETWEEN 1000000000000 AND 9999999999999 THEN window_start
        WHEN window_start BETWEEN 1000000000000000 AND 9999999999999999 THEN window_start // 1000
        WHEN window_start >= 1000000000000000000 THEN window_start // 1000000
    END AS ms FROM minute_bars
),
x AS (
    SELECT *, CASE WHEN ms BETWEEN 946684800000 AND 4102444800000 THEN ms END AS ws,
           row_number() OVER (PARTITION BY ticker, volume, open, close, high, low, window_start, transactions, source_file) AS copy_no
    FROM n
),
y AS (
    SELECT *, min(close) FILTER (NOT isnan(close)) OVER (PARTITION BY upper(ticker), ws) AS lo,
           max(close) FILTER (NOT isnan(close)) OVER (PARTITION BY upper(ticker), ws) AS hi
    FROM x
)
SELECT ticker, volume, open, close, high, low, window_start, transactions, source_file, reason FROM (
    SELECT *, CASE
        WHEN ticker IS NULL OR regexp_replace(ticker, '^\s+|\s+$', '', 'g') = '' THEN 'no_ticker'
        WHEN ws IS NULL THEN 'bad_epoch'
        WHEN close IS NULL OR isnan(close) OR close <= 0 THEN 'bad_close'
        WHEN copy_no > 1 THEN 'repeat'
        WHEN lo <> hi THEN 'conflict'
    END AS reason FROM y
) WHERE reason IS NOT NULL
