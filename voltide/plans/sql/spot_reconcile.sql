-- Quote spot against the last session close of the same day's bars.
WITH s AS ({session_filter}),
q AS (SELECT stocks_id, c_date,
             median(CASE WHEN NOT isnan(underlying_price) AND underlying_price > 0 THEN underlying_price END) AS quote_spot
      FROM option_quotes GROUP BY ALL),
b AS (SELECT symbol, trade_date, arg_max(close, (ts_ny, close)) AS bar_close FROM s GROUP BY ALL)
SELECT q.stocks_id, sec.symbol, q.c_date, q.quote_spot, b.bar_close, q.quote_spot / b.bar_close - 1 AS rel_diff
FROM q JOIN securities sec USING (stocks_id)
JOIN b ON b.symbol = sec.symbol AND b.trade_date = q.c_date
WHERE q.quote_spot IS NOT NULL
