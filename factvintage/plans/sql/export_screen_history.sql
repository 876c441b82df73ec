SELECT
    * EXCLUDE (cik),
    f_score - lag(f_score) OVER months AS f_score_change,
    if(
        f_score_change <> 0,
        if(
            fiscal_year_end = lag(fiscal_year_end) OVER months,
            'Revised data for same fiscal year',
            'New annual report'
        ),
        'No change'
    ) AS change_reason
FROM @dashboard_rows
WINDOW months AS (PARTITION BY ticker ORDER BY as_of_date, cik)
