-- Every raw fact with the reason to reject it, or null.
SELECT
    *,
    CASE
        WHEN ticker || cik || concept || unit || accession_number IS NULL THEN 'missing_key'
        WHEN coalesce(form, '') NOT IN ('10-K', '10-K/A', '10-Q', '10-Q/A') THEN 'bad_form'
        WHEN period_end || filed_date IS NULL
            OR period_start
                IS DISTINCT FROM strftime(try_strptime(period_start, '%Y-%m-%d'), '%Y-%m-%d')
            OR period_end
                IS DISTINCT FROM strftime(try_strptime(period_end, '%Y-%m-%d'), '%Y-%m-%d')
            OR filed_date
                IS DISTINCT FROM strftime(try_strptime(filed_date, '%Y-%m-%d'), '%Y-%m-%d')
            THEN 'bad_date'
        WHEN isfinite(value) IS NOT TRUE THEN 'bad_value'
    END AS reason
FROM raw_facts
