-- Requests of the grid without a successful ledger entry.
WITH g AS ({request_grid})
SELECT g.* FROM g WHERE NOT EXISTS (
    SELECT 1 FROM load_ledger l
    WHERE l.status = 'ok' AND upper(l.symbol) = upper(g.symbol) AND l.start_date = g.chunk_start
      AND l.end_date = g.chunk_end
      AND (json_extract_string(l.params, '$.cp') IS NULL OR json_extract_string(l.params, '$.cp') = g.call_put)
)
