SELECT
    cik, concept, unit, period_start, period_end, accession_number,
    count(*) AS copies, min(value) AS min_value, max(value) AS max_value
FROM @accepted_facts
GROUP BY ALL
HAVING count(DISTINCT value) > 1
