"""Build a version history (SCD type 2) from any keyed series of dated reports.

Each series is first deduplicated to one report per day. This bounds its length by the number of
calendar days, so the window functions are safe regardless of how many reports a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    split,
    struct,
    when,
)

from factvintage.functions.numbers import exceeds_tolerance
from factvintage.operators.selection import Ordering, keep_first


def build_version_history(
    reports: DataFrame,
    keys: Sequence[str],
    date_col: str,
    same_day_order: Ordering,
    tolerance: float,
    delay_days: int = 1,
) -> DataFrame:
    """Return one row per version of each series' ``value``, with its validity interval.

    Args:
        reports: Rows with the keys, the date column and a finite ``value``.
        keys: The columns that identify a series.
        date_col: The column holding each report's publication date.
        same_day_order: Ordering used to deduplicate same-day reports; the first is kept.
        tolerance: Relative changes up to this fraction are noise and confirm the current version.
        delay_days: Days between publication and the date a value becomes valid.
    """
    daily = keep_first(reports, [*keys, date_col], same_day_order)
    return collapse_versions(
        mark_changes(daily, keys, date_col, tolerance), keys, date_col, delay_days
    )


def starts_version(tolerance: float) -> Column:
    """Flag a report that is first in its series or differs from the previous beyond tolerance."""
    has_changed = exceeds_tolerance(
        col("value"), col("previous_report_value"), tolerance
    )
    return coalesce(has_changed, lit(True))


def mark_changes(
    daily: DataFrame, keys: Sequence[str], date_col: str, tolerance: float
) -> DataFrame:
    """Add ``previous_report_value``, ``starts_version`` and ``version_number``.

    Each report is compared with the previous one, so gradual drift does not start a new version.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily.withColumn("previous_report_value", lag("value").over(window))
        .withColumn("starts_version", starts_version(tolerance))
        .withColumn(
            "version_number",
            count_if("starts_version").over(running_window).cast("int"),
        )
    )


def collapse_versions(
    flagged: DataFrame,
    keys: Sequence[str],
    date_col: str,
    delay_days: int = 1,
    **extra_cols: Column
) -> DataFrame:
    """Collapse reports to one row per version, keeping those flagged ``starts_version``.

    Adds ``version_number``, ``times_reported``, ``last_confirmed_date``, ``valid_from``,
    ``valid_to`` and ``is_current``. A version ends where the next begins, so its report count and
    last date are derived from the next version's first report, avoiding a group-by and a second
    sort. Any ``extra_cols`` are computed over the retained reports in the same pass.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    helper_cols = {
        "_place": row_number().over(window),
        "_day_before": lag(date_col).over(window),
        "_end_place": count("*").over(full_window) + 1,
        "_last_day": F.max(date_col).over(full_window),
    }
    next_version_date = lead(date_col).over(window)
    version_cols = {
        "version_number": row_number().over(window),
        "times_reported": coalesce(lead("_place").over(window), "_end_place")
        - col("_place"),
        "last_confirmed_date": coalesce(lead("_day_before").over(window), "_last_day"),
        "valid_from": date_add(date_col, delay_days),
        "valid_to": date_add(next_version_date, delay_days),
    }
    version_starts = flagged.withColumns(helper_cols).filter("starts_version")
    return (
        version_starts.withColumns(version_cols | extra_cols)
        .withColumn("is_current", col("valid_to").isNull())
        .drop(*helper_cols, "starts_version", "previous_report_value")
    )


def mark_anchored_changes(
    daily: DataFrame, keys: Sequence[str], date_col: str, tolerance: float
) -> DataFrame:
    """Flag changes relative to the current version's first value (the anchor).

    Returns the keys, the date column, ``value`` and ``starts_version``. Each flag depends on all
    earlier ones, so each series is collected into an array and folded in date order. There is at
    most one report per day, which bounds the array size.
    """

    # Accumulate the flags in a string of digits, which is much cheaper to append to than an array.
    def make_state(anchor: Column, flags: Column) -> Column:
        return struct(anchor.alias("anchor"), flags.alias("decisions"))

    def update_state(acc: Column, report: Column) -> Column:
        is_start = coalesce(
            exceeds_tolerance(report["value"], acc["anchor"], tolerance), lit(True)
        )
        return make_state(
            when(is_start, report["value"]).otherwise(acc["anchor"]),
            concat(acc["decisions"], when(is_start, "1").otherwise("0")),
        )

    reports = sort_array(collect_list(struct(date_col, "value")))
    final_state = aggregate(
        reports, make_state(lit(None).cast("double"), lit("")), update_state
    )
    flags = split(final_state["decisions"], "").cast("array<boolean>")
    flagged_reports = arrays_zip(reports.alias("report"), flags.alias("starts_version"))
    series = daily.groupBy(*keys).agg(flagged_reports.alias("judged"))
    return series.select(*keys, inline("judged")).select(
        *keys, "report.*", "starts_version"
    )
