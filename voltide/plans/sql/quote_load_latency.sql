-- Trade dates delivered by each successful load and the delay to its request.
WITH landed AS (SELECT load_id AS id, min(c_date) AS first_c_date, max(c_date) AS last_c_date, count(*) AS n_rows
                FROM option_quotes GROUP BY ALL)
SELECT l.id, upper(l.symbol) AS symbol, l.created_at, a.first_c_date, a.last_c_date, a.n_rows,
       CAST(CAST(l.created_at AS DATE) - a.last_c_date AS INTEGER) AS lag_days
FROM load_ledger l JOIN landed a USING (id)
WHERE l.status = 'ok'
