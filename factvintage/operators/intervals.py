"""Operators for rows with a validity interval (``valid_from``, ``valid_to``).

Work scales with the number of changes instead of the number of days or months. Interval boundaries
are dates, so a group has at most one change point per calendar day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    date_add,
    date_from_unix_date,
    date_sub,
    dense_rank,
    desc,
    explode,
    greatest,
    least,
    lit,
    months_between,
    nullif,
    posexplode,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from factvintage.functions.periods import shift_month_end
from factvintage.functions.validity import is_empty_window
from factvintage.operators.selection import Ordering, keep_first


def join_overlapping(
    left: DataFrame, right: DataFrame, on: Column, columns: Sequence[Column | str]
) -> DataFrame:
    """Join rows whose validity intervals overlap; the output interval is their intersection.

    ``on`` and ``columns`` refer to the inputs as ``left.*`` and ``right.*``. The equi-join keys in
    ``on`` should identify a single series on each side, so that the number of versions per key is
    bounded by the number of calendar days.
    """
    start = greatest("left.valid_from", "right.valid_from")
    end = least("left.valid_to", "right.valid_to")
    joined = left.alias("left").join(
        right.alias("right"), on & (end.isNull() | (start < end))
    )
    return joined.select(*columns, start.alias("valid_from"), end.alias("valid_to"))


def split_at_changes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each non-empty interval wherever another interval in its group starts or ends.

    Any two output intervals in a group are either identical or disjoint, so grouping by the keys
    and ``valid_from`` yields exactly the rows that are valid at the same time.

    Interval boundaries are exploded into rows and ranked. Each interval then expands to one segment
    per rank it spans, and a window ordered by rank looks up each segment's start and end dates.
    """
    group_window = Window.partitionBy(*keys)
    data_cols = [name for name in df.columns if name not in ("valid_from", "valid_to")]
    bounds = array("valid_from", coalesce("valid_to", lit(date.max)))
    boundaries = df.select("*", posexplode(bounds).alias("_is_end", "_edge")).select(
        *keys,
        "valid_to",
        "_edge",
        when(col("_is_end") == 0, struct(*data_cols)).alias("_row"),
    )
    ranked = boundaries.withColumn(
        "_rank", dense_rank().over(group_window.orderBy("_edge"))
    )
    end_rank = F.max("_rank").over(Window.partitionBy(*keys, "valid_to"))
    last_rank = when(col("_row").isNull(), col("_rank")).otherwise(end_rank - 1)
    segments = ranked.withColumn("_last", last_rank).select(
        "*", explode(sequence("_rank", "_last")).alias("_piece")
    )

    def get_boundary(offset: int) -> Column:
        boundary = when(col("_piece") == col("_rank"), col("_edge"))
        return F.max(boundary).over(
            group_window.orderBy("_piece").rangeBetween(offset, offset)
        )

    dates = {
        "valid_from": get_boundary(0),
        "valid_to": nullif(get_boundary(1), lit(date.max)),
    }
    return (
        segments.withColumns(dates)
        .filter("_row IS NOT NULL")
        .select(
            *(
                name if name in keys else col("_row")[name].alias(name)
                for name in data_cols
            ),
            *dates,
        )
    )


def split_at_month_ends(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split intervals snapped to month-ends like ``split_at_changes``, but with a single sort.

    All of a group's boundaries are collected onto each row, which is cheap only because there are
    at most twelve per year.
    """
    group_window = Window.partitionBy(*keys)
    boundaries = (
        collect_set(name).over(group_window) for name in ("valid_from", "valid_to")
    )
    start = "array_position(_cuts, valid_from)"
    length = f"coalesce(array_position(_cuts, valid_to), size(_cuts) + 1) - {start}"
    # Slice before exploding to avoid copying the full boundary array to every segment.
    segments = f"arrays_zip(slice(_cuts, {start}, {length}), slice(_cuts, {start} + 1, {length}))"
    return df.withColumn("_cuts", sort_array(array_union(*boundaries))).selectExpr(
        "* EXCEPT (valid_from, valid_to, _cuts)",
        f"inline({segments}) AS (valid_from, valid_to)",
    )


def latest_over_time(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    ties: Ordering,
    placed: bool = False,
) -> DataFrame:
    """Return the valid row with the latest ``date_col`` for each group at every point in time.

    Output intervals are disjoint within a group. Copy ``valid_from`` to another column first if
    the tie-breakers in ``ties`` or the caller need its original value. Set ``placed`` to skip the
    shuffle when the input is already partitioned by a subset of the keys.
    """
    partitioned = df if placed else df.repartition(*keys)
    segments = split_at_changes(_trim_superseded(partitioned, keys, date_col), keys)
    return keep_first(segments, [*keys, "valid_from"], [desc(date_col), *ties])


def _trim_superseded(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Truncate each interval where rows with a later ``date_col`` permanently supersede it.

    This optimization does not affect the result. It prevents old open-ended rows from being split
    at every later change.
    """
    date_window = Window.partitionBy(*keys, date_col)
    preceding_window = date_window.orderBy("valid_from").rowsBetween(
        Window.unboundedPreceding, -1
    )
    covered_until = F.max(coalesce("valid_to", lit(date.max))).over(preceding_window)
    follows_gap = coalesce(covered_until < col("valid_from"), lit(True))
    continuous_from = when(
        bool_or(col("valid_to").isNull()).over(date_window),
        F.max(when(col("_follows_gap"), col("valid_from"))).over(date_window),
    )
    newer_window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_col).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_follows_gap", follows_gap)
        .withColumn("_settled_from", continuous_from)
        .withColumn(
            "valid_to", least("valid_to", F.min("_settled_from").over(newer_window))
        )
        .filter(~is_empty_window())
        .drop("_follows_gap", "_settled_from")
    )


def snap_to_month_ends(df: DataFrame, start: Column | date) -> DataFrame:
    """Snap intervals to the month-ends they contain on or after ``start``; drop those with none.

    ``valid_from`` becomes the first month-end inside the interval and ``valid_to`` the first
    month-end after it.
    """
    snapped = df.withColumns(
        {
            "valid_from": F.last_day(greatest("valid_from", lit(start))),
            "valid_to": F.last_day("valid_to"),
        }
    )
    return snapped.filter(~is_empty_window())


def last_month_end(until: date) -> Column:
    """Return the last month-end of a snapped interval that is on or before ``until``."""
    return shift_month_end(least("valid_to", date_add(lit(until), 1)), -1)


def explode_month_ends(snapped: DataFrame, until: date) -> DataFrame:
    """Explode each snapped interval into one row per month-end ``as_of_date`` through ``until``."""
    max_offset = months_between(last_month_end(until), "valid_from").cast("int")
    return (
        snapped.filter(col("valid_from") <= until)
        .withColumn("_month", explode(sequence(lit(0), max_offset)))
        .withColumn("as_of_date", shift_month_end("valid_from", col("_month")))
        .drop("_month", "valid_from", "valid_to")
    )


def explode_days(df: DataFrame, start: date, until: date) -> DataFrame:
    """Explode each interval into one row per ``date_day`` from ``start`` through ``until``."""
    first_day = greatest("valid_from", lit(start))
    last_day = least(date_sub("valid_to", 1), lit(until))
    return (
        df.filter(first_day <= last_day)
        .withColumn(
            "_day", explode(sequence(unix_date(first_day), unix_date(last_day)))
        )
        .withColumn("date_day", date_from_unix_date("_day"))
        .drop("_day", "valid_from", "valid_to")
    )
