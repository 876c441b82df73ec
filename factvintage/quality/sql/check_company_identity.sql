WITH filers AS (SELECT DISTINCT ticker, cik FROM raw_facts),
own AS (SELECT * FROM filers EXCEPT SELECT * FROM @padded_predecessors)
SELECT ticker, 'no_data' AS problem FROM company_universe ANTI JOIN filers USING (ticker)
UNION SELECT ticker, 'not_in_universe' FROM filers ANTI JOIN company_universe USING (ticker)
UNION SELECT ticker, 'predecessor_only' FROM filers ANTI JOIN own USING (ticker)
UNION SELECT ticker, 'several_current_ciks' FROM own GROUP BY ticker HAVING count(*) > 1
UNION
SELECT a.ticker, 'shared_cik' FROM filers a JOIN filers b ON a.cik = b.cik AND a.ticker <> b.ticker
UNION
SELECT ticker, 'directory_differs'
FROM (@last_directory_entries EXCEPT SELECT * FROM filers) SEMI JOIN filers USING (ticker)
