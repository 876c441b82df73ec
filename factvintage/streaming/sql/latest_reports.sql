-- The latest mapped report of each fact in raw_facts.
SELECT DISTINCT ON (ticker, metric, period_start, period_end)
    ticker, metric, period_start, period_end, value, concept, accession_number, filed_date
FROM @accepted_facts a JOIN concept_map m ON source_concept = concept AND m.unit = a.unit
ORDER BY filed_date DESC, accession_number DESC, priority, concept, frame, value
