SELECT
    cik, as_of_date, ticker, sector, f_score,
    count(*) OVER peer AS peers,
    rank() OVER (peer ORDER BY f_score DESC) AS score_rank,
    if(accruals_ratio IS NULL, NULL, count(*) OVER (peer ORDER BY accruals_ratio))
        / count(accruals_ratio) OVER peer AS accruals_percentile,
    median(gross_margin) OVER peer AS median_gross_margin
FROM (SELECT * REPLACE (ifnull(sector, 'Unassigned') AS sector) FROM @screening_monthly)
WINDOW peer AS (PARTITION BY as_of_date, sector)
