SELECT * EXCLUDE (reason) REPLACE (
    try_cast(period_start AS DATE) AS period_start,
    try_cast(period_end AS DATE) AS period_end,
    try_cast(filed_date AS DATE) AS filed_date
)
FROM @judged_facts
WHERE reason IS NULL
