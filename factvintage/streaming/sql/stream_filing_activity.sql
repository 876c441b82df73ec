WITH raw_facts AS (SELECT * FROM fact_feed), arrivals AS (
    SELECT *, if(reason IS NULL, loaded_at::DATE - try_cast(filed_date AS DATE), NULL) AS delay
    FROM @judged_facts
)
SELECT
    date_trunc('week', loaded_at)::DATE AS week_start,
    ifnull(sector, 'Unassigned') AS sector,
    form,
    count(*) AS rows_received,
    count(reason) AS rows_rejected,
    count(if(delay > 30, 1, NULL)) AS rows_late,
    max(delay)::INTEGER AS max_delay_days
FROM arrivals LEFT JOIN company_universe USING (ticker)
GROUP BY ALL
