WITH raw_facts AS (SELECT * REPLACE (ticker AS cik) FROM fact_feed WHERE cik NOTNULL)
SELECT
    ticker, metric, period_start, period_end, version_number, value, concept, accession_number,
    times_reported, valid_from, valid_to, is_tag_switch, is_scale_error
FROM @fact_versions
