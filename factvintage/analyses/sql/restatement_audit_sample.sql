SELECT
    version_id, metric, is_tag_switch, ticker, accession_number, period_end,
    previous_version_value, value,
    greatest(count(*) OVER stratum / 25, 1) AS weight
FROM @fact_versions
WHERE is_restatement
WINDOW stratum AS (PARTITION BY metric, is_tag_switch)
QUALIFY row_number() OVER (stratum ORDER BY version_id) <= 25
