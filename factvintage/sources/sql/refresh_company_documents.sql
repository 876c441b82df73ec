SELECT
    ticker, cik,
    if(held IS NULL, 'added', if(fresh IS NULL, 'kept', 'replaced')) AS action,
    ifnull(held, 0) AS rows_before,
    ifnull(fresh, held) AS rows_after
FROM (SELECT ticker, cik, count(*) AS held FROM raw_facts GROUP BY ALL)
FULL JOIN (SELECT ticker, cik, count(*) AS fresh FROM @flattened_documents GROUP BY ALL)
    USING (ticker, cik)
