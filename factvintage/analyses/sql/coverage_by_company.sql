WITH live AS (SELECT * FROM @fundamentals WHERE is_current AND period_grain <> 'quarter'),
year_ends AS (
    SELECT cik, max(period_end) AS period_end FROM live WHERE period_grain = 'annual' GROUP BY cik
), held AS (
    SELECT ticker, list(metric) AS metrics
    FROM live SEMI JOIN year_ends USING (cik, period_end)
    GROUP BY ticker
)
SELECT
    ticker,
    period_end AS fiscal_year_end,
    if('revenue' IN metrics, 'ok', 'MISSING') AS revenue,
    if('net_income' IN metrics, 'ok', 'MISSING') AS net_income,
    if('operating_cash_flow' IN metrics, 'ok', 'MISSING') AS operating_cash_flow,
    if('gross_profit' IN metrics, 'ok', 'MISSING') AS gross_profit,
    if('cost_of_revenue' IN metrics, 'ok', 'MISSING') AS cost_of_revenue,
    if('total_assets' IN metrics, 'ok', 'MISSING') AS total_assets,
    if('current_assets' IN metrics, 'ok', 'MISSING') AS current_assets,
    if('current_liabilities' IN metrics, 'ok', 'MISSING') AS current_liabilities,
    if('long_term_debt' IN metrics, 'ok', 'MISSING') AS long_term_debt,
    if('long_term_debt_incl_current' IN metrics, 'ok', 'MISSING') AS long_term_debt_incl_current,
    if('diluted_shares' IN metrics, 'ok', 'MISSING') AS diluted_shares
FROM @dim_company LEFT JOIN year_ends USING (cik) LEFT JOIN held USING (ticker)
