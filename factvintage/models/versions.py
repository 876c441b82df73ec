"""The version history of every fact."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, desc, equal_null, lag, last, lead, lit

from factvintage.functions.identifiers import surrogate_key
from factvintage.functions.numbers import is_scale_shift, relative_change
from factvintage.models.mapping import FACT_KEY_COLUMNS
from factvintage.operators.selection import keep_first
from factvintage.operators.versioning import (
    collapse_versions,
    mark_anchored_changes,
    mark_changes,
)
from factvintage.settings import Settings

# Company, metric, period and value columns shared by reports and versions.
FACT_VALUE_COLUMNS = (
    "ticker",
    "cik",
    "metric",
    "period_grain",
    "period_start",
    "period_end",
    "value",
)

# These IDs are larger than the rest of the row, and cheaper to recompute than to store or shuffle.
VERSION_ID_COLUMNS = ("version_id", "fact_key")


def with_version_ids(versions: DataFrame) -> DataFrame:
    """Add ``VERSION_ID_COLUMNS`` to reported versions from the fact key and ``version_number``."""
    keyed_versions = versions.withColumn("fact_key", surrogate_key(*FACT_KEY_COLUMNS))
    return keyed_versions.withColumn(
        "version_id", surrogate_key("fact_key", "version_number")
    )


def fact_history_window() -> WindowSpec:
    """Return a window over each fact's versions, oldest first.

    Newly built versions are already sorted in this order.
    """
    return Window.partitionBy(*FACT_KEY_COLUMNS).orderBy("first_filed_date")


def keep_latest_per_day(mapped_facts: DataFrame) -> DataFrame:
    """Keep the latest report per fact and filing date.

    Selects the same rows as ``build_daily_reports`` without shuffling a hot fact to one task.
    """
    return keep_first(
        mapped_facts, [*FACT_KEY_COLUMNS, "filed_date"], [desc("accession_number")]
    )


def build_daily_reports(mapped_facts: DataFrame, settings: Settings) -> DataFrame:
    """Return one report per fact and filing date, flagging those that start a new version.

    Among same-day filings, the one with the highest accession number is kept. All reports of a
    fact go to one task, so pass hot facts through ``keep_latest_per_day`` first.
    """
    reports = mapped_facts.selectExpr(
        "filed_date", *FACT_VALUE_COLUMNS, "concept", "form", "accession_number"
    )
    filing_window = Window.partitionBy(*FACT_KEY_COLUMNS).orderBy(
        "filed_date", "accession_number"
    )
    is_superseded = equal_null("filed_date", lead("filed_date").over(filing_window))
    daily_reports = (
        reports.withColumn("replaced", is_superseded)
        .filter("NOT replaced")
        .drop("replaced")
    )
    flagged = mark_changes(
        daily_reports, FACT_KEY_COLUMNS, "filed_date", settings.tolerance
    )
    return flagged.select(surrogate_key(*FACT_KEY_COLUMNS).alias("fact_key"), "*")


def build_versions(daily_reports: DataFrame, settings: Settings) -> DataFrame:
    """Collapse daily reports into versions, starting a new one at each material value change.

    A value is valid from the day after it was filed, as filings often arrive after market close.
    A version is a tag switch if its tag differs from the previous version's, and a scale error
    if it differs from the fact's current value by a power of 1,000.
    """
    history_window = Window.partitionBy(*FACT_KEY_COLUMNS).orderBy("filed_date")
    full_history_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versions = collapse_versions(
        daily_reports,
        FACT_KEY_COLUMNS,
        "filed_date",
        previous_version_value=lag("value").over(history_window),
        previous_version_concept=lag("concept").over(history_window),
        current_value=last("value").over(full_history_window),
    ).withColumnRenamed("filed_date", "first_filed_date")
    value = col("value")
    is_tag_switch = coalesce(
        col("concept") != col("previous_version_concept"), lit(False)
    )
    is_scale_error = is_scale_shift(
        value, col("current_value"), settings.scale_log_tolerance
    )
    # Recomputing the key hash here lets Spark prune it from every upstream sort and window.
    return with_version_ids(versions).select(
        *VERSION_ID_COLUMNS,
        "version_number",
        *FACT_VALUE_COLUMNS,
        "previous_version_value",
        relative_change(col("previous_version_value"), value).alias(
            "change_vs_previous_pct"
        ),
        "concept",
        "previous_version_concept",
        "form",
        "accession_number",
        "first_filed_date",
        "last_confirmed_date",
        "times_reported",
        "valid_from",
        "valid_to",
        "is_current",
        (col("version_number") > 1).alias("is_restatement"),
        is_tag_switch.alias("is_tag_switch"),
        is_scale_error.alias("is_scale_error"),
    )


def build_anchored_versions(daily_reports: DataFrame, settings: Settings) -> DataFrame:
    """Build a version history by comparing each report with its version's first value.

    Cumulative drift starts a new version, while small fluctuations around that value do not.
    """
    flagged = mark_anchored_changes(
        daily_reports, FACT_KEY_COLUMNS, "filed_date", settings.tolerance
    )
    return collapse_versions(flagged, FACT_KEY_COLUMNS, "filed_date").select(
        surrogate_key(*FACT_KEY_COLUMNS).alias("fact_key"),
        "version_number",
        "value",
        "times_reported",
        "valid_from",
        "valid_to",
    )
