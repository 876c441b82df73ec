WITH calendars AS (
    SELECT
        cik,
        list_sort(list_distinct(list(if(period_grain = 'annual', period_end, NULL)))) AS ends,
        list_distinct(list(if(period_grain = 'trailing_twelve_months', period_end, NULL))) AS others
    FROM @mapped_facts
    GROUP BY cik
), compared AS (
    SELECT
        *,
        [day FOR day IN others IF day NOT IN ends] AS strays,
        [ends[i + 1] - ends[i] FOR i IN range(1, len(ends))] AS gaps
    FROM calendars
)
SELECT
    cik,
    len(ends) AS fiscal_years,
    ends[-1] AS latest_year_end,
    len([gap FOR gap IN gaps IF gap NOT BETWEEN 350 AND 380]) AS irregular_gaps,
    len(strays) AS trailing_only_ends,
    (list_max(strays) > coalesce(ends[-1], '-infinity')) IS TRUE AS would_mislead
FROM compared
