SELECT
    version_id, ticker, metric, period_end, value, version_number, valid_from, valid_to,
    is_scale_error
FROM @fact_versions
WHERE period_grain = 'annual'
    AND DATE '2023-03-01' BETWEEN valid_from AND coalesce(valid_to - 1, 'infinity')
