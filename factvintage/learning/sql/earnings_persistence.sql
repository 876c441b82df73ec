-- Regression by parts: accruals are fitted to what cash leaves unexplained.
WITH debuts AS (
    SELECT cik, fiscal_year_end, y0.ticker AS ticker, roa, cfo_to_assets AS cash
    FROM @monthly_scores
    QUALIFY rank() OVER (PARTITION BY cik, fiscal_year_end ORDER BY as_of_date) = 1
), points AS (
    SELECT
        ifnull(sector, 'Unassigned') AS sector, cash,
        roa - cash AS accrual,
        lead(roa) OVER years AS target
    FROM debuts LEFT JOIN company_universe USING (ticker)
    WINDOW years AS (PARTITION BY cik ORDER BY fiscal_year_end)
    QUALIFY lead(fiscal_year_end) OVER years - fiscal_year_end BETWEEN 350 AND 380
        AND abs(cash) <= 1 AND abs(accrual) <= 1 AND abs(target) <= 1
), residuals AS (
    SELECT *, accrual - cash * regr_slope(accrual, cash) OVER (PARTITION BY sector) AS own_part
    FROM points
), fits AS (
    SELECT
        sector,
        count(*) AS examples,
        if(
            examples >= 10 AND max(own_part) - min(own_part) BETWEEN 1e-9 AND 1e30,
            regr_slope(target, if(isfinite(own_part), own_part, 0)),
            NULL
        ) AS accrual_weight,
        regr_slope(target, cash) - accrual_weight * regr_slope(accrual, cash) AS cash_weight,
        avg(target) - cash_weight * avg(cash) - accrual_weight * avg(accrual) AS intercept
    FROM residuals
    GROUP BY sector
)
SELECT sector, examples, intercept, cash_weight, accrual_weight FROM fits
