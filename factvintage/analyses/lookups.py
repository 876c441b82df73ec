"""Point-in-time lookups, snapshots and change reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    struct,
    when,
)

from factvintage.functions.identifiers import surrogate_key
from factvintage.functions.logic import first_matching_label
from factvintage.functions.validity import is_valid_on
from factvintage.models.annual import metric_columns
from factvintage.models.derived import exclude_scale_errors
from factvintage.models.mapping import FACT_KEY_COLUMNS
from factvintage.operators.as_of import as_of_join
from factvintage.operators.intervals import (
    explode_days,
    latest_over_time,
    split_at_changes,
)
from factvintage.operators.skew import repartition_by_workload
from factvintage.settings import Settings

DEFAULT_AS_OF_DATE = date(2023, 3, 1)


def annual_figures_on(
    versions: DataFrame,
    as_of_date: date | str = DEFAULT_AS_OF_DATE,
    ticker: str | None = None,
) -> DataFrame:
    """Return the annual figures as known on ``as_of_date``, including scale errors."""
    snapshot = versions.filter(
        (col("period_grain") == "annual") & is_valid_on(as_of_date)
    )
    if ticker is not None:
        snapshot = snapshot.filter(col("ticker") == ticker)
    return snapshot.select(
        "version_id",
        "ticker",
        "metric",
        "period_end",
        "value",
        "version_number",
        "valid_from",
        "valid_to",
        "is_scale_error",
    )


def lookup_as_of(
    requests: DataFrame, fundamentals: DataFrame, workload_rows: int = 0
) -> DataFrame:
    """Look up the version that was public on each request's ``as_of_date``.

    A request with no ``period_end`` gets the latest period known on that date, so each version is
    a candidate in two timelines: its own period's and the latest period's. Both share a series key,
    so a single shuffle serves both, with partitions sized for ``workload_rows``.
    """
    series_keys = ["ticker", "metric", "period_grain"]
    lookup_keys = [*series_keys, "asked_period"]
    result_columns = ["version_id", "period_end", "value", "published", "is_derived"]
    keyed_requests = requests.withColumnRenamed("period_end", "asked_period")
    candidates = (
        exclude_scale_errors(fundamentals)
        .withColumn("published", col("valid_from"))
        .select(
            *series_keys,
            *result_columns,
            "valid_from",
            "valid_to",
            lit(False).alias("is_request")
        )
    )
    distinct_requests = (
        requests.select(*series_keys, "period_end")
        .distinct()
        .withColumn("is_request", lit(True))
    )
    period_only = array("period_end")
    period_and_latest = array("period_end", lit(None))
    periods = when(col("is_request"), period_only).otherwise(period_and_latest)
    requested_versions = (
        repartition_by_workload(
            candidates.unionByName(distinct_requests, allowMissingColumns=True),
            series_keys,
            workload_rows,
        )
        .withColumn("asked_period", explode(periods))
        .withColumn(
            "is_asked", bool_or("is_request").over(Window.partitionBy(*lookup_keys))
        )
        .filter("is_asked AND NOT is_request")
        .drop("is_asked", "is_request")
    )
    timelines = latest_over_time(
        requested_versions,
        lookup_keys,
        "period_end",
        ties=[desc("published"), "version_id"],
        placed=True,
    )
    joined = as_of_join(
        keyed_requests, timelines, lookup_keys, "as_of_date", result_columns
    )
    return joined.select("request_id", *result_columns).withColumnRenamed(
        "published", "valid_from"
    )


def build_daily_snapshots(
    fundamentals: DataFrame, metrics: Sequence[str], settings: Settings
) -> DataFrame:
    """Build one row per company and day with the latest annual value or balance of each metric."""
    valid_facts = exclude_scale_errors(fundamentals).filter(
        col("period_grain").isin("annual", "instant") & col("metric").isin(*metrics)
    )
    latest = latest_over_time(
        valid_facts, ["cik", "metric"], "period_end", ties=[desc("value")]
    )
    spans = (
        split_at_changes(latest, ["cik"])
        .groupBy("cik", "valid_from", "valid_to")
        .agg(*metric_columns(metrics))
    )
    snapshots = explode_days(spans, settings.calendar_start, settings.calendar_end)
    return snapshots.select("cik", "date_day", *metrics)


def get_changes_between(
    versions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the facts that changed between two dates, labelled 'new' or 'revised'."""

    def get_as_of(as_of_date: date, column: str) -> Column:
        return F.max(when(is_valid_on(as_of_date), col(column)))

    version_delta = get_as_of(end_date, "version_number") - coalesce(
        get_as_of(start_date, "version_number"), lit(0)
    )
    facts = versions.groupBy(*FACT_KEY_COLUMNS).agg(
        get_as_of(start_date, "value").alias("old_value"),
        get_as_of(end_date, "value").alias("new_value"),
        version_delta.alias("versions_passed"),
    )
    return facts.filter(col("versions_passed") != 0).select(
        surrogate_key(*FACT_KEY_COLUMNS).alias("fact_key"),
        "cik",
        "metric",
        "period_end",
        when(col("old_value").isNull(), "new").otherwise("revised").alias("change"),
        "old_value",
        "new_value",
        "versions_passed",
    )


def count_daily_changes(versions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the new and restated facts that became known on each calendar day."""
    daily_counts = versions.groupBy(col("valid_from").alias("date_day")).agg(
        count_if(~col("is_restatement")).alias("new_facts"),
        count_if("is_restatement").alias("restatements"),
        count_distinct("cik").alias("companies"),
    )
    return calendar.join(daily_counts, "date_day", "left").fillna(0)


def find_retroactive_changes(
    fundamentals: DataFrame, replayed: DataFrame, as_of_date: date
) -> DataFrame:
    """Find differences between the history as of a date and a fact table built on that date.

    Later filings can change history retroactively: a 10-K reclassifies a period as annual, a
    reported quarter replaces a derived one, and a correction flags a scale error.
    """
    details = struct("cik", "metric", "period_end", "value", "is_derived")
    history = fundamentals.filter(is_valid_on(as_of_date)).select(
        "version_id", details.alias("in_history"), "is_scale_error"
    )
    replay = replayed.filter("is_current").select(
        "version_id", details.alias("in_replay")
    )
    finding = first_matching_label(
        {
            "only_in_history": col("in_replay").isNull(),
            "only_in_replay": col("in_history").isNull(),
            "flagged_later": col("is_scale_error"),
        }
    )
    return (
        history.join(replay, "version_id", "full")
        .withColumns(
            {"details": coalesce("in_history", "in_replay"), "finding": finding}
        )
        .filter(col("finding").isNotNull())
        .select("version_id", "details.*", "finding")
    )
