WITH picks AS (
    SELECT
        as_of_date, cik,
        (row_number() OVER merit)::INTEGER AS position
    FROM @screening_monthly
    WHERE f_score_signals_available = 9 AND days_since_fiscal_year_end <= 550
    WINDOW merit AS (PARTITION BY as_of_date ORDER BY f_score DESC, accruals_ratio, cik)
    QUALIFY position <= 20
), held AS (SELECT last_day(as_of_date + 1) AS as_of_date, cik, true AS was_held FROM picks)
SELECT
    as_of_date, cik, if(position IS NULL, 'exit', if(was_held, 'hold', 'enter')) AS action, position
FROM picks FULL JOIN held USING (as_of_date, cik)
WHERE as_of_date <= @calendar_end
