-- Distinct upper-case symbols of the user's list, surrounding white space removed.
SELECT DISTINCT s AS symbol FROM (
    SELECT upper(regexp_replace(Symbol, '^\s+|\s+$', '', 'g')) AS s FROM ticker_list
) WHERE s IS NOT NULL AND s <> ''
