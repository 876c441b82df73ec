-- Month-end values of the relation source_fundamentals, which the caller defines.
WITH sound AS (SELECT * FROM source_fundamentals WHERE NOT is_scale_error), months AS (
    SELECT last_day(month) AS as_of_date
    FROM range(DATE '2010-01-01', @calendar_end, INTERVAL 1 MONTH) t(month)
    WHERE last_day(month) <= @calendar_end
)
SELECT version_id, as_of_date, cik, ticker, metric, period_end AS fiscal_year_end, value
FROM sound JOIN months ON as_of_date >= valid_from AND as_of_date < coalesce(valid_to, 'infinity')
WHERE period_grain <> 'quarter'
    AND (cik, period_end) IN (SELECT (cik, period_end) FROM sound WHERE period_grain = 'annual')
