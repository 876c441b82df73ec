"""What was known about each fiscal year at each month-end.

The results are spans: rows whose validity window runs over whole month-ends. A year's figures
change a few times and then stand for good, so computing per span and expanding to months last
does a small fraction of the work of computing per month.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from factvintage.models.derived import exclude_scale_errors
from factvintage.operators.formulas import with_formulas
from factvintage.operators.intervals import (
    explode_month_ends,
    snap_to_month_ends,
    split_at_month_ends,
)
from factvintage.operators.skew import repartition_by_workload
from factvintage.settings import Settings

# The metrics that get a column, from the income statement to the balance sheet.
METRICS = (
    "revenue",
    "cost_of_revenue",
    "gross_profit",
    "operating_income",
    "net_income",
    "net_income_incl_nci",
    "operating_cash_flow",
    "capex",
    "diluted_shares",
    "total_assets",
    "current_assets",
    "current_liabilities",
    "long_term_debt",
    "long_term_debt_current",
    "long_term_debt_incl_current",
    "long_term_debt_incl_leases",
    "total_debt_reported",
    "short_term_borrowings",
    "commercial_paper",
    "shareholders_equity",
    "total_equity",
)

# Commercial paper is often part of short-term borrowings, so the two are never added.
_SHORT_TERM_DEBT_EXPR = "coalesce(short_term_borrowings, commercial_paper, 0)"

# The ways to arrive at net income and total debt by their labels, the preferred one first.
_INCOME_SOURCES = {
    "net_income": "net_income",
    "net_income_incl_nci": "net_income_incl_nci",
}
DEBT_SOURCES = {
    "long_term_debt_incl_current": f"long_term_debt_incl_current + {_SHORT_TERM_DEBT_EXPR}",
    "noncurrent_plus_current": f"long_term_debt + nvl(long_term_debt_current, 0) + {_SHORT_TERM_DEBT_EXPR}",
    "company_reported_total": "total_debt_reported",
    "incl_finance_leases": f"long_term_debt_incl_leases + {_SHORT_TERM_DEBT_EXPR}",
}


def metric_columns(metrics: Sequence[str]) -> list[Column]:
    """Aggregates that pivot ``value`` into one column per metric, keeping the greatest."""
    metric, value = col("metric"), col("value")
    return [F.max(when(metric == name, value)).alias(name) for name in metrics]


def value_spans(fundamentals: DataFrame, settings: Settings) -> DataFrame:
    """The span of each annual value, and of each balance that falls on a fiscal year end."""
    grain = col("period_grain")
    ends_year = bool_or(grain == "annual").over(Window.partitionBy("cik", "period_end"))
    year_end_values = (
        exclude_scale_errors(fundamentals)
        .filter(grain.isin("annual", "instant"))
        .withColumn("ends_year", ends_year)
        .filter("ends_year")
        .selectExpr(
            "version_id",
            "cik",
            "ticker",
            "metric",
            "period_end AS fiscal_year_end",
            "value",
            "valid_from",
            "valid_to",
        )
    )
    return snap_to_month_ends(year_end_values, settings.screen_start)


def year_spans(values: DataFrame) -> DataFrame:
    """One wide row per company, fiscal year and span in which none of its values changed."""
    year = ("cik", "fiscal_year_end")
    wide = (
        split_at_month_ends(values, year)
        .groupBy(*year, "valid_from", "valid_to")
        .agg(F.min("ticker").alias("ticker"), *metric_columns(METRICS))
    )
    return with_formulas(wide, _fallback_formulas())


def build_year_spans_from_stored(
    fundamentals: DataFrame, settings: Settings
) -> DataFrame:
    """The ``year_spans`` of a stored fact table, in tasks sized by its rows. This runs a job."""
    dealt = repartition_by_workload(
        fundamentals, ("cik", "period_end"), fundamentals.count()
    )
    return year_spans(value_spans(dealt, settings))


def build_monthly_annuals(years: DataFrame, settings: Settings) -> DataFrame:
    """One wide row per company, month-end and fiscal year known by then.

    Each partition is in order of month, so a reader of one stored month skips the others' pages.
    The months are counted first, to keep those sorts small, so ``years`` is read twice.
    """
    size = explode_month_ends(years, settings.calendar_end).count()
    dealt = repartition_by_workload(years, ("cik", "fiscal_year_end"), size)
    months = explode_month_ends(dealt, settings.calendar_end).selectExpr(
        "cik",
        "ticker",
        "as_of_date",
        "fiscal_year_end",
        *METRICS,
        *_fallback_formulas(),
    )
    return months.sortWithinPartitions("as_of_date")


def _fallback_formulas() -> dict[str, str]:
    return {
        "short_term_debt": _SHORT_TERM_DEBT_EXPR,
        **_coalesce_formulas("net_income_used", "net_income_basis", _INCOME_SOURCES),
        **_coalesce_formulas("total_debt", "total_debt_source", DEBT_SOURCES),
    }


def _coalesce_formulas(
    amount: str, origin: str, sources: Mapping[str, str]
) -> dict[str, str]:
    """Formulas for the first of the sources that is not null, and for its label."""
    labels = (f"nvl2({formula}, '{label}', NULL)" for label, formula in sources.items())
    return {
        amount: f"coalesce({', '.join(sources.values())})",
        origin: f"coalesce({', '.join(labels)})",
    }
