-- Ratios, signals and scores of the relation source_fundamentals, which the caller defines.
WITH stacks AS (
    SELECT
        cik, as_of_date,
        list(y ORDER BY fiscal_year_end DESC) AS years,
        list(fiscal_year_end ORDER BY fiscal_year_end DESC) AS ends
    FROM @years_of_fundamentals y
    WHERE coalesce(revenue, net_income_used) IS NOT NULL
    GROUP BY cik, as_of_date
), triples AS (
    SELECT
        cik, as_of_date,
        ends[1] - ends[2] BETWEEN 350 AND 380 AS has_prior,
        years[1] AS y0,
        if(has_prior, years[2], NULL) AS y1,
        if(has_prior AND ends[2] - ends[3] BETWEEN 350 AND 380, years[3], NULL) AS y2
    FROM stacks
), measured AS (
    SELECT
        *,
        y0.fiscal_year_end AS fiscal_year_end,
        y0.net_income_used / nullif(y1.total_assets, 0) AS roa,
        if(y0.net_income_basis = y1.net_income_basis, y1.net_income_used, NULL)
            / nullif(y2.total_assets, 0) AS prior_roa,
        y0.operating_cash_flow / nullif(y1.total_assets, 0) AS cfo_to_assets,
        y0.total_debt / nullif((y0.total_assets + y1.total_assets) / 2, 0) AS leverage,
        if(y0.total_debt_source = y1.total_debt_source, y1.total_debt, NULL)
            / nullif((y1.total_assets + y2.total_assets) / 2, 0) AS prior_leverage,
        y0.current_assets / nullif(y0.current_liabilities, 0) AS current_ratio,
        y1.current_assets / nullif(y1.current_liabilities, 0) AS prior_current_ratio,
        ifnull(y0.gross_profit, y0.revenue - y0.cost_of_revenue) / nullif(y0.revenue, 0)
            AS gross_margin,
        ifnull(y1.gross_profit, y1.revenue - y1.cost_of_revenue) / nullif(y1.revenue, 0)
            AS prior_gross_margin,
        y0.revenue / nullif(y1.total_assets, 0) AS asset_turnover,
        y1.revenue / nullif(y2.total_assets, 0) AS prior_asset_turnover
    FROM triples
), judged AS (
    SELECT
        *,
        (roa > 0)::INTEGER AS f_roa_positive,
        (y0.operating_cash_flow > 0)::INTEGER AS f_cfo_positive,
        (roa > prior_roa)::INTEGER AS f_roa_improving,
        (cfo_to_assets > roa)::INTEGER AS f_cash_exceeds_earnings,
        (leverage < prior_leverage)::INTEGER AS f_leverage_falling,
        (current_ratio > prior_current_ratio)::INTEGER AS f_liquidity_improving,
        (y0.diluted_shares <= y1.diluted_shares)::INTEGER AS f_no_dilution,
        (gross_margin > prior_gross_margin)::INTEGER AS f_margin_improving,
        (asset_turnover > prior_asset_turnover)::INTEGER AS f_turnover_improving
    FROM measured
)
SELECT
    *,
    ifnull(list_sum([*COLUMNS('^f_')]), 0)::INTEGER AS f_score,
    list_count([*COLUMNS('^f_')])::INTEGER AS f_score_signals_available
FROM judged
