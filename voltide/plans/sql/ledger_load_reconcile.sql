-- Reported versus landed rows per successful request, plus loads missing from the ledger.
WITH landed AS (SELECT load_id AS id, count(*) AS landed FROM option_quotes GROUP BY ALL),
dist AS (SELECT load_id AS id, count(*) AS distinct_landed FROM (SELECT DISTINCT * FROM option_quotes) GROUP BY ALL)
SELECT l.id, l.nrows AS reported, CAST(coalesce(a.landed, 0) AS BIGINT) AS landed,
       CAST(coalesce(d.distinct_landed, 0) AS BIGINT) AS distinct_landed,
       CAST(coalesce(a.landed, 0) - l.nrows AS BIGINT) AS diff
FROM load_ledger l LEFT JOIN landed a USING (id) LEFT JOIN dist d USING (id)
WHERE l.status = 'ok'
UNION ALL
SELECT a.id, NULL::BIGINT, CAST(a.landed AS BIGINT), CAST(d.distinct_landed AS BIGINT), NULL::BIGINT
FROM landed a JOIN dist d USING (id) WHERE a.id NOT IN (SELECT id FROM load_ledger)
