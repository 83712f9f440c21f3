-- Landed bar files the daily RV job has not finished.
SELECT f.file_name,
       try_strptime(regexp_extract(f.file_name, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE AS file_date,
       (SELECT arg_max(r.status, r.run_id) FROM rv_runs r WHERE r.file_name = f.file_name) AS last_status
FROM bar_files f
WHERE NOT EXISTS (SELECT 1 FROM rv_runs r WHERE r.file_name = f.file_name AND r.status IN ('OK', 'SKIP'))
