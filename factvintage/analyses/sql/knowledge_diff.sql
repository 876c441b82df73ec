WITH v AS (SELECT *, coalesce(valid_to - 1, 'infinity') AS last_day FROM @fact_versions),
earlier AS (SELECT * FROM v WHERE DATE '2019-06-30' BETWEEN valid_from AND last_day),
later AS (SELECT * FROM v WHERE DATE '2023-03-01' BETWEEN valid_from AND last_day)
SELECT
    fact_key, later.cik, later.metric, later.period_end,
    if(earlier.version_id IS NULL, 'new', 'revised') AS change,
    earlier.value AS old_value,
    later.value AS new_value,
    later.version_number - coalesce(earlier.version_number, 0) AS versions_passed
FROM later LEFT JOIN earlier USING (fact_key)
WHERE later.version_id IS DISTINCT FROM earlier.version_id
