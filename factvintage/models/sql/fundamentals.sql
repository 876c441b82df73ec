SELECT
    version_id, fact_key, version_number, ticker, cik, metric, period_grain, period_start,
    period_end, value, valid_from, valid_to, is_current, is_restatement,
    is_tag_switch IS TRUE AS is_tag_switch,
    is_scale_error IS TRUE AS is_scale_error,
    annual_version_id IS NOT NULL AS is_derived
FROM (@fact_versions UNION ALL BY NAME @q4_derived_versions)
WHERE period_grain IN ('annual', 'quarter', 'instant')
