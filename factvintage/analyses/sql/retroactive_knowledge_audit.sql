-- Staged rows are fed in again as raw ones, each company under a ticker of its own, so that
-- staging them a second time changes nothing.
WITH seen AS (
    SELECT * FROM @fundamentals
    WHERE DATE '2023-03-01' BETWEEN valid_from AND coalesce(valid_to - 1, 'infinity')
), filed_by_then AS (
    SELECT * EXCLUDE (fact_id, filer_cik) REPLACE (
        'company ' || cik AS ticker,
        period_start::VARCHAR AS period_start,
        period_end::VARCHAR AS period_end,
        filed_date::VARCHAR AS filed_date
    )
    FROM @staged_facts s
    WHERE s.filed_date < DATE '2023-03-01'
), replay AS (
    WITH raw_facts AS (SELECT * FROM filed_by_then) SELECT * FROM @fundamentals WHERE is_current
)
SELECT version_id, cik, metric, period_end, value, is_derived, finding
FROM (
    SELECT *, 'only_in_history' AS finding FROM seen ANTI JOIN replay USING (version_id)
    UNION ALL SELECT *, 'only_in_replay' FROM replay ANTI JOIN seen USING (version_id)
    UNION ALL
    SELECT *, 'flagged_later' FROM seen SEMI JOIN replay USING (version_id) WHERE is_scale_error
)
