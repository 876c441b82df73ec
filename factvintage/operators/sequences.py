"""Skew-aware lag/lead, row numbers and running totals within ordered groups.

Ordinary groups use a plain window. Hot groups are range-partitioned into consecutive slices.
The window runs within each slice, and one summary row per slice propagates offsets and
boundary values between slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    when,
)

from factvintage.operators.joins import join_null_safe
from factvintage.operators.selection import Ordering
from factvintage.operators.skew import SkewSplit
from factvintage.session import materialize

_SLICE = "_slice"


def with_neighbours(
    split: SkewSplit, keys: Sequence[str], order: Ordering, column: str
) -> DataFrame:
    """Add a 1-based ``position``, ``previous_<column>`` and ``next_<column>`` to each row.

    ``order`` must have no ties within a group.
    """
    previous_col = f"previous_{column}"
    next_col = f"next_{column}"

    def apply_window(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return df.withColumns(
            {
                "position": row_number().over(window).cast("long"),
                previous_col: lag(column).over(window),
                next_col: lead(column).over(window),
            }
        )

    def apply_sliced_window(df: DataFrame) -> DataFrame:
        sliced = materialize(
            apply_window(_assign_range_slices(df, keys, order), [*keys, _SLICE])
        )
        group_window = Window.partitionBy(*keys).orderBy(_SLICE)
        slice_size = F.max("position")
        boundaries = sliced.groupBy(*keys, _SLICE).agg(
            slice_size.alias("_size"),
            (F.sum(slice_size).over(group_window) - slice_size).alias("_offset"),
            lag(max_by(column, "position")).over(group_window).alias("_before"),
            lead(min_by(column, "position")).over(group_window).alias("_after"),
        )
        position = col("position")
        is_first = position == 1
        is_last = position == col("_size")
        adjusted = join_null_safe(
            sliced, boundaries, [*keys, _SLICE], "inner"
        ).withColumns(
            {
                previous_col: when(is_first, col("_before")).otherwise(
                    col(previous_col)
                ),
                next_col: when(is_last, col("_after")).otherwise(col(next_col)),
                "position": position + col("_offset"),
            }
        )
        return adjusted.drop(_SLICE, "_size", "_offset", "_before", "_after")

    return split.apply(lambda df: apply_window(df, keys), apply_sliced_window).union()


def with_running_total(
    split: SkewSplit, keys: Sequence[str], order: Ordering, column: str
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``column`` within each group."""

    def apply_window(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols)
        return df.withColumns(
            {
                "running_total": F.sum(column).over(window.orderBy(*order)),
                "group_total": F.sum(column).over(window),
            }
        )

    def apply_sliced_window(df: DataFrame) -> DataFrame:
        sliced = materialize(
            apply_window(_assign_range_slices(df, keys, order), [*keys, _SLICE]).drop(
                "group_total"
            )
        )
        group_window = Window.partitionBy(*keys)
        subtotal = F.sum(column)
        totals = sliced.groupBy(*keys, _SLICE).agg(
            (F.sum(subtotal).over(group_window.orderBy(_SLICE)) - subtotal).alias(
                "_offset"
            ),
            F.sum(subtotal).over(group_window).alias("group_total"),
        )
        return (
            join_null_safe(sliced, totals, [*keys, _SLICE], "inner")
            .withColumn("running_total", col("running_total") + col("_offset"))
            .drop(_SLICE, "_offset")
        )

    return split.apply(lambda df: apply_window(df, keys), apply_sliced_window).union()


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order: Ordering
) -> DataFrame:
    """Range-partition the rows and use each partition id as the slice id.

    Range boundaries are sampled, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*keys, *order).withColumn(_SLICE, spark_partition_id())
