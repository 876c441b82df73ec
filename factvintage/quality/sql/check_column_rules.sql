SELECT rule, column_name, (SELECT count(*) FROM imported_versions) AS rows_checked, violations
FROM (
    SELECT 'not_null' AS rule, *
    FROM (
        UNPIVOT (
            SELECT count(*)
                - count(COLUMNS(['ticker', 'version_number', 'value', 'valid_from', 'is_current']))
            FROM imported_versions
        ) ON * INTO NAME column_name VALUE violations
    )
    UNION ALL
    SELECT 'unique', 'fact_key,version_number', count(*)
    FROM (
        SELECT 1 FROM imported_versions
        GROUP BY fact_key, version_number
        HAVING count(version_number) > 1
    )
    UNION ALL
    SELECT 'accepted_values', 'period_grain', count(DISTINCT period_grain)
    FROM imported_versions
    WHERE period_grain NOT IN ('annual', 'quarter', 'instant')
    UNION ALL
    SELECT 'relationships', 'metric', count(metric)
    FROM imported_versions ANTI JOIN concept_map USING (metric)
)
