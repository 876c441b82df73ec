SELECT
    ticker,
    min(cik) AS cik,
    first(entity_name ORDER BY entity_name IS NULL, filed_date DESC, entity_name) AS company_name,
    min(sector) AS sector
FROM @staged_facts LEFT JOIN company_universe USING (ticker)
GROUP BY ticker
