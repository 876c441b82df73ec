"""Completeness and plausibility checks on each company's fundamentals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, when

from factvintage.functions.logic import first_matching_label
from factvintage.functions.numbers import exceeds_tolerance
from factvintage.functions.periods import YEAR_DAYS, is_date_diff_in_range
from factvintage.models.annual import metric_columns
from factvintage.models.derived import filter_flow_metrics, compute_ttm
from factvintage.models.mapping import FACT_KEY_COLUMNS
from factvintage.session import materialize

# The metrics that the screen depends on most.
CORE_METRICS = (
    "revenue",
    "net_income",
    "operating_cash_flow",
    "gross_profit",
    "cost_of_revenue",
    "total_assets",
    "current_assets",
    "current_liabilities",
    "long_term_debt",
    "long_term_debt_incl_current",
    "diluted_shares",
)
SHORT_TERM_DEBT_METRICS = ("short_term_borrowings", "commercial_paper")


def latest_year_coverage(fundamentals: DataFrame, companies: DataFrame) -> DataFrame:
    """Flag each core metric as 'ok' or 'MISSING' in each company's latest fiscal year."""
    grain = col("period_grain")
    metric = col("metric")
    statements = (
        fundamentals.filter(col("is_current") & grain.isin("annual", "instant"))
        .groupBy("cik", "period_end", "ticker")
        .agg(
            bool_or(grain == "annual").alias("ends_year"),
            *(bool_or(metric == name).alias(name) for name in CORE_METRICS),
        )
    )
    last_year_end = F.max(when(col("ends_year"), col("period_end")))
    with_year_end = statements.withColumn(
        "fiscal_year_end", last_year_end.over(Window.partitionBy("cik"))
    )
    latest = materialize(
        with_year_end.filter(col("period_end") == col("fiscal_year_end"))
    )
    metric_flags = latest.groupBy("ticker").agg(
        *(bool_or(name).alias(name) for name in CORE_METRICS)
    )
    status_columns = (
        when(col(name), "ok").otherwise("MISSING").alias(name) for name in CORE_METRICS
    )
    return (
        companies.select("ticker", "cik")
        .join(latest.select("cik", "fiscal_year_end").distinct(), "cik", "left")
        .join(metric_flags, "ticker", "left")
        .select("ticker", "fiscal_year_end", *status_columns)
    )


def commercial_paper_patterns(fundamentals: DataFrame) -> DataFrame:
    """Count each company's balance sheets by how commercial paper compares to short-term borrowings."""
    balance_sheets = (
        fundamentals.filter(col("is_current") & (col("period_grain") == "instant"))
        .filter(col("metric").isin(*SHORT_TERM_DEBT_METRICS))
        .groupBy("ticker", "period_end")
        .agg(*metric_columns(SHORT_TERM_DEBT_METRICS))
    )
    borrowings, commercial_paper = map(col, SHORT_TERM_DEBT_METRICS)
    pattern = first_matching_label(
        {
            "borrowings only": commercial_paper.isNull(),
            "commercial paper only": borrowings.isNull(),
            "both: paper exceeds borrowings (likely reclassified)": commercial_paper
            > borrowings,
        },
        "both: paper within borrowings",
    )
    return balance_sheets.groupBy("ticker", pattern.alias("pattern")).agg(
        count("*").alias("balance_sheets"),
        F.min("period_end").alias("first_period"),
        F.max("period_end").alias("last_period"),
    )


def audit_fiscal_calendars(mapped_facts: DataFrame) -> DataFrame:
    """Report each company's irregular fiscal year gaps and TTM periods that resemble a fiscal year."""
    grain = col("period_grain")
    period_end = col("period_end")
    period_ends = mapped_facts.groupBy("cik", period_end).agg(
        bool_or(grain == "annual").alias("ends_year"),
        bool_or(grain == "trailing_twelve_months").alias("ends_trailing"),
    )
    year_end = when(col("ends_year"), period_end)
    ttm_only_end = when(col("ends_trailing") & ~col("ends_year"), period_end)
    prior_window = (
        Window.partitionBy("cik")
        .orderBy(period_end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_is_ttm = coalesce(
        F.max(ttm_only_end) > F.max(year_end), count(ttm_only_end) > 0
    )
    by_company = period_ends.withColumn(
        "year_before", F.max(year_end).over(prior_window)
    ).groupBy("cik")
    return by_company.agg(
        count(year_end).alias("fiscal_years"),
        F.max(year_end).alias("latest_year_end"),
        count_if(~is_date_diff_in_range("year_before", year_end, YEAR_DAYS)).alias(
            "irregular_gaps"
        ),
        count(ttm_only_end).alias("trailing_only_ends"),
        latest_is_ttm.alias("would_mislead"),
    )


def find_scale_outliers(
    versions: DataFrame, factor: float, min_periods: int = 3
) -> DataFrame:
    """Find current values at least ``factor`` times above or below their series' median magnitude.

    A series has one current value per period, so the number of periods bounds each window partition.
    """
    series_window = Window.partitionBy("cik", "metric", "period_grain")
    magnitude = F.abs("value")
    median = col("typical_value")
    direction = first_matching_label(
        {
            "too_large": magnitude >= median * factor,
            "too_small": median >= magnitude * factor,
        }
    )
    with_stats = versions.filter(col("is_current") & (magnitude > 0)).withColumns(
        {
            "typical_value": F.median(magnitude).over(series_window),
            "periods": count("*").over(series_window),
        }
    )
    return with_stats.filter(
        (col("periods") >= min_periods) & direction.isNotNull()
    ).select(
        "version_id",
        "cik",
        "metric",
        "period_grain",
        "period_end",
        "value",
        median,
        direction.alias("direction"),
    )


def reconcile_quarter_sums(
    fundamentals: DataFrame, concept_map: DataFrame, tolerance: float
) -> DataFrame:
    """Compare each current annual flow with the sum of its four current quarters and add a ``status``."""
    current = fundamentals.filter("is_current")
    annual_flows = filter_flow_metrics(current, concept_map).filter(
        col("period_grain") == "annual"
    )
    ttm = compute_ttm(current, concept_map)
    quarter_sums = ttm.groupBy(*FACT_KEY_COLUMNS).agg(
        F.max("value").alias("quarter_sum")
    )
    annual_value = col("value")
    quarter_sum = col("quarter_sum")
    status = first_matching_label(
        {
            "incomplete": quarter_sum.isNull(),
            "mismatch": exceeds_tolerance(annual_value, quarter_sum, tolerance),
        },
        "ok",
    )
    return annual_flows.join(quarter_sums, list(FACT_KEY_COLUMNS), "left").select(
        "version_id",
        "cik",
        "metric",
        "period_end",
        annual_value.alias("annual_value"),
        quarter_sum,
        status.alias("status"),
    )
