WITH filers AS (SELECT ticker, cik, count(*) AS raw_rows FROM raw_facts GROUP BY ALL),
unlisted AS (SELECT * FROM filers ANTI JOIN @padded_predecessors USING (ticker, cik))
SELECT
    ticker,
    f.cik AS filer_cik,
    ifnull((SELECT min(u.cik) FROM unlisted u WHERE u.ticker = f.ticker), f.cik) AS cik,
    raw_rows
FROM filers f
