WITH scores AS (SELECT cik, as_of_date, fiscal_year_end, f_score FROM @monthly_scores), moves AS (
    SELECT
        s.cik, s.as_of_date, s.fiscal_year_end, p.as_of_date AS month_before,
        s.f_score - p.f_score AS f_score_change
    FROM scores s ASOF JOIN scores p ON s.cik = p.cik AND s.as_of_date > p.as_of_date
    WHERE s.f_score <> p.f_score AND s.fiscal_year_end = p.fiscal_year_end
)
SELECT
    m.cik, m.as_of_date, metric,
    v.fiscal_year_end AS input_year_end,
    max(if(v.as_of_date = month_before, value, NULL)) AS old_value,
    max(if(v.as_of_date = m.as_of_date, value, NULL)) AS new_value,
    if(old_value IS NULL, 'added', if(new_value IS NULL, 'withdrawn', 'restated')) AS cause,
    f_score_change
FROM moves m
JOIN @month_end_values v ON v.cik = m.cik AND v.as_of_date IN (m.as_of_date, month_before)
WHERE m.fiscal_year_end - v.fiscal_year_end BETWEEN 0 AND 760
GROUP BY m.cik, m.as_of_date, metric, v.fiscal_year_end, f_score_change
HAVING old_value IS DISTINCT FROM new_value
