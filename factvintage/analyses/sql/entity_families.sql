WITH RECURSIVE ties AS (
    SELECT ticker, repeat('0', 10 - length(cik)) || cik AS cik FROM raw_facts
    UNION SELECT * FROM @padded_predecessors WHERE ticker NOTNULL
    UNION SELECT ticker, printf('%010d', cik_str) FROM ticker_directory
), reach AS (
    SELECT DISTINCT ticker, ticker AS relative FROM ties
    UNION
    SELECT r.ticker, b.ticker
    FROM reach r JOIN ties a ON a.ticker = r.relative JOIN ties b ON b.cik = a.cik
)
SELECT
    r.ticker,
    min(relative) AS family,
    count(DISTINCT relative) AS family_tickers,
    count(DISTINCT cik) AS family_ciks
FROM reach r JOIN ties t ON t.ticker = r.relative
GROUP BY r.ticker
