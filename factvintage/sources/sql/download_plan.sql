SELECT
    *,
    CASE
        WHEN file_name IN (SELECT file_name FROM filer_documents) THEN 'cached'
        WHEN cik IS NULL THEN 'missing'
        ELSE 'fetch'
    END AS action
FROM (
    SELECT ticker, 'current' AS role, d.cik, ticker || '.json' AS file_name
    FROM company_universe LEFT JOIN @last_directory_entries d USING (ticker)
    UNION ALL
    SELECT ticker, 'predecessor', p.cik, ticker || '__' || p.cik || '.json'
    FROM company_universe JOIN @padded_predecessors p USING (ticker)
)
