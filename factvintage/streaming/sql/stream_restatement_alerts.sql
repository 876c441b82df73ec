WITH arrivals AS (WITH raw_facts AS (SELECT * FROM fact_feed) SELECT * FROM @accepted_facts),
contradictions AS (
    SELECT
        version_id, a.accession_number, a.concept, a.filed_date, a.value AS new_value, v.ticker,
        v.metric, v.period_end, v.value AS old_value, v.concept AS old_concept,
        log10(abs(nullif(a.value, 0) / nullif(v.value, 0))) AS decades
    FROM arrivals a
    JOIN concept_map m ON m.source_concept = a.concept AND m.unit = a.unit
    JOIN @fact_versions v
        ON v.ticker = a.ticker AND v.metric = m.metric AND v.period_end = a.period_end
        AND v.period_start IS NOT DISTINCT FROM a.period_start
    WHERE is_current AND a.filed_date > last_confirmed_date
        AND abs(a.value - v.value) > 0.0001 * greatest(abs(a.value), abs(v.value))
)
SELECT DISTINCT
    * EXCLUDE (old_concept, decades),
    CASE
        WHEN abs(decades) > 1.5 AND abs(decades - 3 * round(decades / 3)) < 0.02 THEN 'scale_change'
        WHEN concept <> old_concept THEN 'tag_switch'
        ELSE 'revision'
    END AS kind
FROM contradictions
