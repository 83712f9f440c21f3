-- Regular-session bars (09:29 to 15:59 New York time).
WITH n AS ({epoch_normalize}),
l AS (
    SELECT upper(ticker) AS symbol,
           timezone('America/New_York', timezone('UTC', epoch_ms(ws_ms))) AS ts_ny,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close
    FROM n
)
SELECT symbol, ts_ny, CAST(ts_ny AS DATE) AS trade_date, close FROM l
WHERE symbol IS NOT NULL AND close > 0 AND CAST(ts_ny AS TIME) BETWEEN TIME '09:29:00' AND TIME '15:59:00'
