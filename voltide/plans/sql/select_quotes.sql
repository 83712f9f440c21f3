-- Landed legs that some backfill request would have returned.
WITH g AS ({request_grid})
SELECT q.* FROM option_quotes q JOIN securities sec USING (stocks_id)
WHERE EXISTS (
    SELECT 1 FROM g
    WHERE upper(g.symbol) = sec.symbol AND q.c_date BETWEEN g.chunk_start AND g.chunk_end
      AND upper(q.call_put) = g.call_put AND q.dte BETWEEN g.dte_lo AND g.dte_hi
      AND CASE WHEN isnan(q.delta) THEN NULL ELSE q.delta END BETWEEN g.delta_lo AND g.delta_hi
)
