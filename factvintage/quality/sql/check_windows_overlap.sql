SELECT
    row_id, fact_key, valid_from, valid_to, next_valid_from,
    CASE
        WHEN valid_to <= valid_from THEN 'empty'
        WHEN coalesce(valid_to, 'infinity') > next_valid_from THEN 'overlap'
    END AS problem
FROM @imported_timeline
WHERE problem NOTNULL
