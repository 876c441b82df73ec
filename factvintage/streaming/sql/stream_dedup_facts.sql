WITH raw_facts AS (SELECT * FROM fact_feed)
SELECT DISTINCT
    ticker, cik, concept, unit, period_start, period_end, accession_number, form, filed_date, value
FROM @accepted_facts
