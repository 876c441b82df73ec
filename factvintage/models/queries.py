"""Entry points for running individual models on a directory of input tables.

Models that are warehouse tables are written to ``output`` (a temporary directory by default),
validated, and returned as stored. The others are returned as lazy DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession

from factvintage.models import annual, derived, staging, strict, versions
from factvintage.models.lineage import Lineage
from factvintage.models.screen import SCORE_COLUMNS
from factvintage.operators.intervals import explode_month_ends
from factvintage.session import set_aside
from factvintage.settings import DEFAULTS, Settings
from factvintage.sources.inputs import Inputs
from factvintage.sources.warehouse import Warehouse


def company_registrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registrant's resolved company CIK and raw row count."""
    inputs = Inputs(spark, data_dir)
    counts = staging.count_registrants(inputs["raw_facts"])
    registrants = staging.resolve_registrants(counts, inputs["predecessor_ciks"])
    return registrants.select(*staging.REGISTRANT_KEY, "cik", "raw_rows")


def daily_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate same-day reports of each fact and flag value changes beyond the tolerance."""
    return Lineage.read(spark, data_dir, settings).daily_reports


def anchored_versions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Version the facts against each version's first value, which also detects gradual drift."""
    reports = Lineage.read(spark, data_dir, settings).daily_reports
    return versions.build_anchored_versions(reports, settings)


def q4_derived_versions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Derive fourth quarters as the annual value minus the nine-month year-to-date value."""
    lineage = Lineage.read(spark, data_dir, settings).for_flows()
    table = Warehouse(spark, output).table("q4_derived_versions")
    return table.replace(lineage.q4_derived_versions)


def derived_interim_quarters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive second and third quarters from year-to-date totals."""
    lineage = Lineage.read(spark, data_dir, settings).for_flows()
    return derived.derive_interim_quarters(
        lineage.reusable_versions, lineage.concept_map
    )


def trailing_year_versions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute versioned trailing twelve-month (TTM) totals over four consecutive quarters."""
    lineage = Lineage.read(spark, data_dir, settings).for_flows()
    return derived.compute_ttm(lineage.fundamentals, lineage.concept_map)


def ratio_versions(
    spark: SparkSession,
    data_dir: str,
    numerator: str = "net_income",
    denominator: str = "revenue",
) -> DataFrame:
    """Compute the versioned ratio of two metrics where their validity intervals overlap."""
    lineage = Lineage.read(spark, data_dir).for_metrics(numerator, denominator)
    return derived.compute_ratios(lineage.fundamentals, numerator, denominator)


def dim_company(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the dimension of companies with data: current registrant, latest name and sector."""
    companies = Lineage.read(spark, data_dir).dim_company
    return Warehouse(spark, output).table("dim_company").replace(companies)


def month_end_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the annual values and year-end balances that were public at each month-end."""
    spans = Lineage.read(spark, data_dir, settings).value_spans
    return explode_month_ends(spans, settings.calendar_end).select(
        "version_id",
        "as_of_date",
        "cik",
        "ticker",
        "metric",
        "fiscal_year_end",
        "value",
    )


def annual_fundamentals_monthly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one wide row per company and fiscal year as of each month-end."""
    spans = set_aside(Lineage.read(spark, data_dir, settings).year_spans)
    monthly_annuals = annual.build_monthly_annuals(spans, settings)
    return (
        Warehouse(spark, output)
        .table("annual_fundamentals_monthly")
        .replace(monthly_annuals)
    )


def fiscal_year_alignment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the three consecutive fiscal years used for each monthly score."""
    return Lineage.read(spark, data_dir, settings).monthly_scores.select(
        "cik",
        "as_of_date",
        "fiscal_year_end",
        "prior_fiscal_year_end",
        "two_back_fiscal_year_end",
    )


def screen_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the current and prior-year ratios used for each monthly score."""
    return Lineage.read(spark, data_dir, settings).monthly_scores.select(
        "cik",
        "as_of_date",
        "fiscal_year_end",
        "roa",
        "prior_roa",
        "cfo_to_assets",
        "leverage",
        "prior_leverage",
        "current_ratio",
        "prior_current_ratio",
        "gross_margin",
        "prior_gross_margin",
        "asset_turnover",
        "prior_asset_turnover",
    )


def screen_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each monthly F-score and its nine signals (1, 0, or null if unknown)."""
    scores = Lineage.read(spark, data_dir, settings).monthly_scores
    return scores.select("cik", "as_of_date", *SCORE_COLUMNS)
