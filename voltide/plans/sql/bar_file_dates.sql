-- Date and readability of each landed bar file.
WITH f AS (
    SELECT file_name, try_strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE AS file_date,
           coalesce(list_contains(list_transform(string_split(header, ','), lambda x: trim(x)), 'ticker'), false) AS has_ticker
    FROM bar_files
)
SELECT *, file_date IS NOT NULL AND has_ticker AS ok FROM f
