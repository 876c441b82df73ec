SELECT
    row_id, fact_key, version_number, value,
    lag(value) OVER (PARTITION BY fact_key ORDER BY version_number, row_id) AS previous_value
FROM imported_versions
QUALIFY isfinite(value) AND isfinite(previous_value)
    AND abs(value - previous_value) <= 0.0001 * greatest(abs(value), abs(previous_value))
