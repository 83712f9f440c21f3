-- Where each known symbol appears: list, master, quotes, bars.
WITH u AS ({symbol_universe}),
b AS (SELECT DISTINCT upper(ticker) AS symbol FROM minute_bars WHERE ticker IS NOT NULL),
q AS (SELECT DISTINCT stocks_id FROM option_quotes),
allsym AS (SELECT symbol FROM u UNION SELECT symbol FROM securities UNION SELECT symbol FROM b)
SELECT a.symbol,
       a.symbol IN (SELECT symbol FROM u) AS in_universe,
       a.symbol IN (SELECT symbol FROM securities) AS in_master,
       a.symbol IN (SELECT s.symbol FROM securities s JOIN q USING (stocks_id)) AS has_quotes,
       a.symbol IN (SELECT symbol FROM b) AS has_bars
FROM allsym a
