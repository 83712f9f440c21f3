-- One backfill request per symbol (case kept), chunk and side.
WITH s AS (SELECT DISTINCT regexp_replace(Symbol, '^\s+|\s+$', '', 'g') AS symbol FROM ticker_list),
u AS (SELECT symbol FROM s WHERE symbol IS NOT NULL AND symbol <> ''),
c AS ({date_chunks}),
sides AS (SELECT unnest(['C', 'P']) AS call_put)
SELECT u.symbol, c.chunk_start, c.chunk_end, sides.call_put,
       CASE WHEN call_put = 'C' THEN 0.20 ELSE -0.80 END::DOUBLE AS delta_lo,
       CASE WHEN call_put = 'C' THEN 0.80 ELSE -0.20 END::DOUBLE AS delta_hi,
       0::INTEGER AS dte_lo, 520::INTEGER AS dte_hi
FROM u, c, sides
