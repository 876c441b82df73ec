WITH tagged AS (
    SELECT
        concat(cik, '|', metric, '|', period_start, '|', period_end) AS fact,
        s.*,
        metric,
        priority AS concept_priority
    FROM @staged_facts s JOIN concept_map m ON m.source_concept = s.concept AND m.unit = s.unit
)
SELECT
    md5(fact || '|' || accession_number) AS metric_fact_id,
    md5(fact) AS fact_key,
    * EXCLUDE (fact),
    CASE
        WHEN duration_days IS NULL THEN 'instant'
        WHEN duration_days BETWEEN 80 AND 100 THEN 'quarter'
        WHEN duration_days NOT BETWEEN 350 AND 380 THEN 'year_to_date'
        WHEN fact IN (SELECT fact FROM tagged WHERE starts_with(form, '10-K')) THEN 'annual'
        ELSE 'trailing_twelve_months'
    END AS period_grain
FROM tagged
QUALIFY rank() OVER (PARTITION BY metric_fact_id ORDER BY concept_priority, concept, unit) = 1
