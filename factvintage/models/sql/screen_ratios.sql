SELECT
    cik, as_of_date, fiscal_year_end, roa, prior_roa, cfo_to_assets, leverage, prior_leverage,
    current_ratio, prior_current_ratio, gross_margin, prior_gross_margin, asset_turnover,
    prior_asset_turnover
FROM @monthly_scores
