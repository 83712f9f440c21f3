-- Daily price and volume bar per symbol, from one bar per stamp of the session.
WITH n AS ({epoch_normalize}),
l AS (
    SELECT upper(ticker) AS symbol, timezone('America/New_York', timezone('UTC', epoch_ms(ws_ms))) AS ts_ny,
           volume, transactions, CASE WHEN NOT isnan(close) THEN close END AS close, CASE WHEN NOT isnan(open) THEN open END AS open,
           CASE WHEN NOT isnan(high) THEN high END AS high, CASE WHEN NOT isnan(low) THEN low END AS low
    FROM n
),
b AS (
    SELECT *, CAST(ts_ny AS DATE) AS trade_date FROM l
    WHERE symbol IS NOT NULL AND close > 0 AND CAST(ts_ny AS TIME) BETWEEN TIME '09:29:00' AND TIME '15:59:00'
    QUALIFY row_number() OVER (PARTITION BY symbol, ts_ny ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST,
        transactions DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
)
SELECT symbol, trade_date, arg_min_null(open, ts_ny) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts_ny) AS close, CAST(sum(volume) AS BIGINT) AS volume,
       CAST(sum(transactions) AS BIGINT) AS transactions, count(*) AS n_bars
FROM b GROUP BY symbol, trade_date
