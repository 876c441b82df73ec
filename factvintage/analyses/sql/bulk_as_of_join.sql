WITH best AS (
    SELECT DISTINCT ON (request_id)
        request_id, version_id, f.period_end, value, valid_from, is_derived
    FROM lookup_requests r JOIN @fundamentals f USING (ticker, metric, period_grain)
    WHERE NOT is_scale_error
        AND as_of_date BETWEEN valid_from AND coalesce(valid_to - 1, 'infinity')
        AND (r.period_end = f.period_end) IS NOT FALSE
    ORDER BY request_id, f.period_end DESC, valid_from DESC, version_id
)
SELECT * FROM (SELECT request_id FROM lookup_requests) LEFT JOIN best USING (request_id)
