"""The monthly stock screen.

The F-score uses the nine signals from Piotroski, "Value Investing" (2000); the accruals ratio
follows Sloan (1996). A missing input makes a signal null, never zero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lead, row_number, when

from factvintage.functions.periods import YEAR_DAYS, is_date_diff_in_range
from factvintage.operators.formulas import with_formulas
from factvintage.operators.intervals import (
    explode_month_ends,
    last_month_end,
    snap_to_month_ends,
    split_at_month_ends,
)
from factvintage.operators.skew import repartition_by_workload
from factvintage.session import materialize
from factvintage.settings import Settings

_AVERAGE_ASSETS = "(total_assets + opening_assets) / 2"

# Ratios used by the signals, computed for every available fiscal year.
_YEARLY_RATIOS = {
    "roa": "try_divide(net_income_used, opening_assets)",
    "cfo_to_assets": "try_divide(operating_cash_flow, opening_assets)",
    "leverage": f"try_divide(total_debt, {_AVERAGE_ASSETS})",
    "current_ratio": "try_divide(current_assets, current_liabilities)",
    "gross_margin": "try_divide(coalesce(gross_profit, revenue - cost_of_revenue), revenue)",
    "asset_turnover": "try_divide(revenue, opening_assets)",
}
# Additional output ratios, computed for the latest fiscal year only.
_LATEST_RATIOS = {
    "operating_margin": "try_divide(operating_income, revenue)",
    "net_margin": "try_divide(net_income_used, revenue)",
    "free_cash_flow_margin": "try_divide(operating_cash_flow - capex, revenue)",
    "debt_to_equity": "try_divide(total_debt, shareholders_equity)",
    "accruals_ratio": f"try_divide(net_income_used - operating_cash_flow, {_AVERAGE_ASSETS})",
}
# Each signal is 1 if its comparison is true, 0 if false, and null if either side is null.
SIGNALS = {
    "f_roa_positive": "roa > 0",
    "f_cfo_positive": "operating_cash_flow > 0",
    "f_roa_improving": "roa > prior_roa",
    "f_cash_exceeds_earnings": "cfo_to_assets > roa",
    "f_leverage_falling": "leverage < prior_leverage",
    "f_liquidity_improving": "current_ratio > prior_current_ratio",
    "f_no_dilution": "diluted_shares <= prior_diluted_shares",
    "f_margin_improving": "gross_margin > prior_gross_margin",
    "f_turnover_improving": "asset_turnover > prior_asset_turnover",
}
_SCORES = {
    "f_score": " + ".join(f"coalesce({name}, 0)" for name in SIGNALS),
    "f_score_signals_available": " + ".join(
        f"int({name} IS NOT NULL)" for name in SIGNALS
    ),
}

SCORE_COLUMNS = (*SIGNALS, *_SCORES)
SCREEN_RATIOS = ("gross_margin", *_LATEST_RATIOS)
SCREEN_COLUMNS = (
    "as_of_date",
    "ticker",
    "cik",
    "company_name",
    "sector",
    "fiscal_year_end",
    "days_since_fiscal_year_end",
    "revenue",
    "net_income",
    "net_income_basis",
    "operating_cash_flow",
    "total_assets",
    "total_debt",
    "total_debt_source",
    "shareholders_equity",
    *SCREEN_RATIOS,
    *SCORE_COLUMNS,
)

DEFAULT_SECTOR = "Unassigned"


def screen_spans(year_spans: DataFrame, estimated_rows: int = 0) -> DataFrame:
    """Score each company once per interval in which its annual data is unchanged.

    Each row has the latest available fiscal year's values and ratios, the prior year's ratios as
    ``prior_<ratio>``, the signals and the score. Splitting each year's interval at all of its
    company's change points multiplies the rows, so partitions are sized by ``estimated_rows``,
    the row count before aggregation into fiscal years.
    """
    reported_years = year_spans.filter("coalesce(revenue, net_income_used) IS NOT NULL")
    latest_years = _latest_with_prior(
        split_at_month_ends(
            repartition_by_workload(reported_years, ["cik"], estimated_rows), ["cik"]
        )
    )
    signal_exprs = {name: f"int({comparison})" for name, comparison in SIGNALS.items()}
    scored = with_formulas(
        with_formulas(latest_years, _LATEST_RATIOS | signal_exprs), _SCORES
    )
    return scored.withColumn("net_income", col("net_income_used"))


def monthly_scores(spans: DataFrame, settings: Settings) -> DataFrame:
    """Explode score intervals into one row per month-end.

    Companies that stop filing are carried forward with a growing ``days_since_fiscal_year_end``.
    """
    days_since_year_end = datediff("as_of_date", "fiscal_year_end")
    monthly_rows = explode_month_ends(spans, settings.calendar_end)
    return monthly_rows.withColumn("days_since_fiscal_year_end", days_since_year_end)


def with_company(spans: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``company_name`` and ``sector`` from the company dimension."""
    return spans.join(
        companies.select("ticker", "company_name", "sector"), "ticker", "left"
    )


def build_monthly_screen(enriched_spans: DataFrame, settings: Settings) -> DataFrame:
    """Build the published screen, with one row per company and month-end.

    ``enriched_spans`` must already include the company name and sector.
    """
    return monthly_scores(enriched_spans, settings).selectExpr(*SCREEN_COLUMNS)


def clip_to_last_month(spans: DataFrame, settings: Settings) -> DataFrame:
    """Clip intervals to the screen's last month-end to avoid exploding earlier months."""
    calendar_end = settings.calendar_end
    spans_in_range = materialize(spans.filter(col("valid_from") <= calendar_end))
    last_month = spans_in_range.agg(F.max(last_month_end(calendar_end))).first()[0]
    return snap_to_month_ends(spans_in_range, last_month or calendar_end)


def with_sector(spans: DataFrame, universe: DataFrame) -> DataFrame:
    """Add a non-null ``sector`` column for grouping."""
    sectors = universe.select("ticker", "sector")
    return spans.join(sectors, "ticker", "left").fillna({"sector": DEFAULT_SECTOR})


def _latest_with_prior(year_spans: DataFrame) -> DataFrame:
    """Compute ratios for each fiscal year, then keep the latest year with its prior-year ratios.

    The prior year is used only if it ends about a year earlier. ROA and leverage are compared
    only if both years use the same net income basis or debt source, respectively.
    """
    latest_first_window = Window.partitionBy("cik", "valid_from").orderBy(
        desc("fiscal_year_end")
    )
    prior_year_end = lead("fiscal_year_end").over(latest_first_window)
    is_consecutive = is_date_diff_in_range(prior_year_end, "fiscal_year_end", YEAR_DAYS)

    def get_prior(column: str) -> Column:
        return when(is_consecutive, lead(column).over(latest_first_window))

    def get_prior_if_same_source(column: str, source_column: str) -> Column:
        return when(get_prior(source_column) == col(source_column), get_prior(column))

    opening_columns = {
        "prior_fiscal_year_end": get_prior("fiscal_year_end"),
        "opening_assets": get_prior("total_assets"),
    }
    prior_year_columns = {
        "years_back": row_number().over(latest_first_window) - 1,
        "two_back_fiscal_year_end": get_prior("prior_fiscal_year_end"),
        "prior_roa": get_prior_if_same_source("roa", "net_income_basis"),
        "prior_leverage": get_prior_if_same_source("leverage", "total_debt_source"),
        "prior_current_ratio": get_prior("current_ratio"),
        "prior_gross_margin": get_prior("gross_margin"),
        "prior_asset_turnover": get_prior("asset_turnover"),
        "prior_diluted_shares": get_prior("diluted_shares"),
    }
    yearly_ratios = with_formulas(
        year_spans.withColumns(opening_columns), _YEARLY_RATIOS
    )
    return (
        yearly_ratios.withColumns(prior_year_columns)
        .filter("years_back = 0")
        .drop("years_back")
    )
