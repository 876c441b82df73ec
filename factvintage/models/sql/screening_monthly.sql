SELECT
    as_of_date, y0.ticker AS ticker, s.cik, company_name, sector, fiscal_year_end,
    (as_of_date - fiscal_year_end)::INTEGER AS days_since_fiscal_year_end,
    y0.revenue AS revenue,
    y0.net_income_used AS net_income,
    y0.net_income_basis AS net_income_basis,
    y0.operating_cash_flow AS operating_cash_flow,
    y0.total_assets AS total_assets,
    y0.total_debt AS total_debt,
    y0.total_debt_source AS total_debt_source,
    y0.shareholders_equity AS shareholders_equity,
    gross_margin,
    y0.operating_income / nullif(y0.revenue, 0) AS operating_margin,
    y0.net_income_used / nullif(y0.revenue, 0) AS net_margin,
    (y0.operating_cash_flow - y0.capex) / nullif(y0.revenue, 0) AS free_cash_flow_margin,
    y0.total_debt / nullif(y0.shareholders_equity, 0) AS debt_to_equity,
    (y0.net_income_used - y0.operating_cash_flow)
        / nullif((y0.total_assets + y1.total_assets) / 2, 0) AS accruals_ratio,
    COLUMNS('^f_')
FROM @monthly_scores s LEFT JOIN @dim_company c ON c.ticker = y0.ticker
