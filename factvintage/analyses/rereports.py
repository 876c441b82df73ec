"""Frequency and magnitude of changes to previously reported values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    format_string,
    last,
    lit,
    map_from_arrays,
    struct,
    when,
)

from factvintage.functions.identifiers import is_amendment, surrogate_key
from factvintage.functions.logic import first_matching_label
from factvintage.functions.numbers import MILLION, is_scale_shift, relative_change
from factvintage.models.mapping import FACT_KEY_COLUMNS
from factvintage.operators.sequences import with_neighbours
from factvintage.operators.skew import SkewSplit
from factvintage.operators.versioning import mark_changes, starts_version
from factvintage.settings import Settings

# Old and new value in millions, then the signed change in percent.
_REVISION_FORMAT = "%.1fM -> %.1fM (%+.1f%%)"


def changed_reports(reports: SkewSplit) -> DataFrame:
    """Return reports whose value differs at all from the previous one, with the relative change."""
    old_value = col("previous_value")
    new_value = col("value")
    change = relative_change(old_value, new_value)
    revision = format_string(
        _REVISION_FORMAT, old_value / MILLION, new_value / MILLION, change * 100
    )
    changed_df = _with_adjacent_values(reports).filter(_has_changed())
    return changed_df.select(
        surrogate_key(*FACT_KEY_COLUMNS, "accession_number").alias("metric_fact_id"),
        "ticker",
        "metric",
        "period_end",
        "filed_date",
        "form",
        old_value,
        new_value,
        F.abs(change).alias("relative_change"),
        when(old_value != 0, revision).alias("revision"),
    )


def report_totals(reports: SkewSplit) -> DataFrame:
    """Return one row counting first, unchanged and changed reports, with no tolerance applied."""
    return _with_adjacent_values(reports).agg(
        count("*").alias("total_reports"),
        count_if(col("previous_value").isNull()).alias("first_reports"),
        count_if(~_has_changed()).alias("unchanged_rereports"),
        count_if(_has_changed()).alias("changed_values"),
    )


def changes_by_metric(reports: SkewSplit) -> DataFrame:
    """Count changed values and affected companies per metric."""
    grouped_by_metric = _with_adjacent_values(reports).groupBy("metric")
    return grouped_by_metric.agg(
        count_if(_has_changed()).alias("changed_values"),
        count_distinct(when(_has_changed(), col("ticker"))).alias("companies_affected"),
    )


def count_report_classes(reports: SkewSplit, settings: Settings) -> DataFrame:
    """Count reports and distinct facts per metric and ``report_class``."""
    per_fact_df = reports.apply(
        lambda df: _classify_reports_per_fact(df, settings)
    ).union()
    return per_fact_df.groupBy("metric", "report_class").agg(
        F.sum("reports").alias("reports"), count("*").alias("facts")
    )


def count_versions_by_tolerance(
    daily_reports_df: DataFrame, tolerances_ppm: Sequence[int]
) -> DataFrame:
    """Count the versions per metric at each tolerance, given in parts per million."""
    version_counts = (count_if(starts_version(ppm / MILLION)) for ppm in tolerances_ppm)
    counts_by_tolerance = map_from_arrays(
        array(*map(lit, tolerances_ppm)), array(*version_counts)
    )
    return (
        daily_reports_df.groupBy(*FACT_KEY_COLUMNS)
        .agg(counts_by_tolerance.alias("by_tolerance"))
        .select("metric", explode("by_tolerance").alias("tolerance_ppm", "starts"))
        .groupBy("tolerance_ppm", "metric")
        .agg(
            count("*").alias("facts"),
            F.sum("starts").alias("versions"),
            count_if(col("starts") > 1).alias("facts_ever_restated"),
        )
    )


def summarize_filing_impact(daily_reports_df: DataFrame) -> DataFrame:
    """Summarize the new, confirmed and restated facts in each filing."""
    is_new = col("previous_report_value").isNull()
    is_restatement = col("starts_version") & ~is_new
    return daily_reports_df.groupBy("cik", "accession_number").agg(
        F.min("filed_date").alias("filed_date"),
        bool_or(is_amendment(col("form"))).alias("is_amendment"),
        count_if(is_new).alias("new_facts"),
        count_if(~col("starts_version")).alias("confirmations"),
        count_if(is_restatement).alias("restatements"),
        count_distinct(when(is_restatement, col("metric"))).alias("metrics_restated"),
        F.min(when(is_restatement, col("period_end"))).alias("oldest_restated_period"),
    )


def _with_adjacent_values(reports: SkewSplit) -> DataFrame:
    return with_neighbours(
        reports, FACT_KEY_COLUMNS, ["filed_date", "accession_number"], "value"
    )


def _has_changed() -> Column:
    return col("value") != col("previous_value")


def _classify_reports_per_fact(reports_df: DataFrame, settings: Settings) -> DataFrame:
    """Count reports per fact and class. All but a day's last report are ``same_day_replaced``."""
    latest_report = F.max(struct("accession_number", "value", "concept"))
    daily_reports_df = (
        reports_df.groupBy(*FACT_KEY_COLUMNS, "filed_date")
        .agg(latest_report.alias("report"), (count("*") - 1).alias("replaced"))
        .withColumn("value", col("report.value"))
    )
    history_window = Window.partitionBy(*FACT_KEY_COLUMNS).orderBy("filed_date")
    last_version = last(when(col("starts_version"), col("report")), ignorenulls=True)
    previous_version = last_version.over(
        history_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    final_version = last_version.over(
        history_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    previous_value = col("previous_report_value")
    report_class = first_matching_label(
        {
            "first": previous_value.isNull(),
            "unchanged": previous_value == col("value"),
            "rounding_noise": ~col("starts_version"),
            "scale_correction": is_scale_shift(
                col("before.value"), col("final.value"), settings.scale_log_tolerance
            ),
            "tag_switch": col("before.concept") != col("report.concept"),
        },
        "genuine_revision",
    )
    counts_by_class = create_map(
        report_class, lit(1), lit("same_day_replaced"), col("replaced")
    )
    return (
        mark_changes(
            daily_reports_df, FACT_KEY_COLUMNS, "filed_date", settings.tolerance
        )
        .withColumns({"before": previous_version, "final": final_version})
        .select(
            *FACT_KEY_COLUMNS, explode(counts_by_class).alias("report_class", "reports")
        )
        .filter(col("reports") > 0)
        .groupBy(*FACT_KEY_COLUMNS, "report_class")
        .agg(F.sum("reports").alias("reports"))
    )
