"""Top-N selection per group, and sorting of results for display."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from factvintage.session import materialize

Ordering = Sequence[Column | str]


def keep_top(
    rows: DataFrame, keys: Sequence[str], order: Ordering, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column.

    Spark also applies the limit before the shuffle (up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each map task emits at most ``limit``
    rows per group, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(f"position <= {limit:d}")


def keep_first(rows: DataFrame, keys: Sequence[str], order: Ordering) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null keys compare as equal."""
    return keep_top(rows, keys, order, 1).drop("position")


def sort_result(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Materialize an expensive result, then sort it.

    A global sort reads its input twice, first to sample the range partition boundaries.
    """
    return materialize(rows).orderBy(*order)
