-- First date, last date and rows per security since 2007-01-01.
SELECT stocks_id, min(c_date) AS min_d, max(c_date) AS max_d, count(*) AS n
FROM option_quotes WHERE c_date >= DATE '2007-01-01' GROUP BY stocks_id
