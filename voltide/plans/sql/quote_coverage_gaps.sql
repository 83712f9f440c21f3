-- Per security: trading days without a quote between its first and last quoted day.
WITH s AS (SELECT min(c_date) AS lo, max(c_date) AS hi FROM option_quotes),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM s),
t AS (SELECT day FROM d WHERE isodow(day) <= 5 AND day NOT IN (SELECT holiday FROM holidays)),
span AS (SELECT stocks_id, min(c_date) AS first_d, max(c_date) AS last_d FROM option_quotes GROUP BY ALL),
q AS (SELECT DISTINCT stocks_id, c_date AS day FROM option_quotes),
grid AS (SELECT span.stocks_id, t.day, q.day IS NOT NULL AS quoted
         FROM span JOIN t ON t.day BETWEEN span.first_d AND span.last_d
         LEFT JOIN q ON q.stocks_id = span.stocks_id AND q.day = t.day),
runs AS (SELECT stocks_id, day, quoted,
                row_number() OVER (PARTITION BY stocks_id ORDER BY day)
                - row_number() OVER (PARTITION BY stocks_id, quoted ORDER BY day) AS grp FROM grid),
gaps AS (SELECT stocks_id, count(*) AS len FROM runs WHERE NOT quoted GROUP BY stocks_id, grp),
agg AS (SELECT stocks_id, count(*) FILTER (WHERE quoted) AS n_quoted, count(*) FILTER (WHERE NOT quoted) AS n_missing
        FROM grid GROUP BY ALL)
SELECT span.stocks_id, span.first_d, span.last_d, CAST(coalesce(agg.n_quoted, 0) AS BIGINT) AS n_quoted,
       CAST(coalesce(agg.n_missing, 0) AS BIGINT) AS n_missing,
       CAST(coalesce((SELECT max(len) FROM gaps WHERE gaps.stocks_id = span.stocks_id), 0) AS BIGINT) AS longest_gap
FROM span LEFT JOIN agg USING (stocks_id)
