WITH s AS (
    SELECT f.*, metric
    FROM @staged_facts f LEFT JOIN concept_map ON source_concept = concept
    WHERE value <> 0
)
SELECT
    a.concept AS concept_a,
    b.concept AS concept_b,
    bool_or((a.metric = b.metric) IS TRUE) AS same_metric,
    count(*) AS comparisons,
    count_if(abs(a.value - b.value) <= 0.0001 * greatest(abs(a.value), abs(b.value)))::BIGINT
        AS agreements,
    count(DISTINCT cik) AS companies
FROM s a JOIN s b USING (cik, accession_number, unit, period_end)
WHERE a.period_start IS NOT DISTINCT FROM b.period_start AND a.concept < b.concept
GROUP BY concept_a, concept_b
HAVING agreements > 0 OR same_metric
