WITH days AS (
    SELECT day::DATE AS date_day
    FROM generate_series(DATE '2009-01-01', @calendar_end, INTERVAL 1 DAY) t(day)
), best AS (
    SELECT cik, date_day, metric, max({'period_end': period_end, 'value': value}).value AS value
    FROM @fundamentals
    JOIN days ON date_day >= valid_from AND date_day < coalesce(valid_to, 'infinity')
    WHERE NOT is_scale_error AND period_grain <> 'quarter'
        AND metric IN ('revenue', 'net_income', 'total_assets')
    GROUP BY ALL
)
PIVOT best ON metric IN ('revenue', 'net_income', 'total_assets')
USING max(value)
GROUP BY cik, date_day
