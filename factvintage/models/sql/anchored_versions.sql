WITH RECURSIVE series AS (
    SELECT fact_key, list({'day': filed_date, 'value': value} ORDER BY filed_date) AS reports
    FROM @daily_reports
    GROUP BY fact_key
), remainders AS (
    SELECT fact_key, 1 AS version_number, reports FROM series
    UNION ALL
    SELECT fact_key, version_number + 1, reports[break:]
    FROM (
        SELECT *, list_position([
            abs(r.value - reports[1].value) > 0.0001 * greatest(abs(r.value), abs(reports[1].value))
            FOR r IN reports
        ], true) AS break
        FROM remainders
    )
    WHERE break NOTNULL
)
SELECT
    fact_key, version_number,
    reports[1].value AS value,
    len(reports) - lead(len(reports), 1, 0) OVER history AS times_reported,
    reports[1].day + 1 AS valid_from,
    lead(reports[1].day + 1) OVER history AS valid_to
FROM remainders
WINDOW history AS (PARTITION BY fact_key ORDER BY version_number)
