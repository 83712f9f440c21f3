-- Delivered legs inside the 0.20-0.50 delta band.
SELECT * FROM option_quotes
WHERE NOT isnan(delta) AND ((call_put = 'C' AND delta BETWEEN 0.20 AND 0.50) OR (call_put = 'P' AND delta BETWEEN -0.50 AND -0.20))
