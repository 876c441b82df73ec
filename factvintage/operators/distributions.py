"""Ranks, medians and quantiles computed without collecting a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, percentile_approx

from factvintage.operators.sequences import with_running_total
from factvintage.operators.skew import SkewSplit
from factvintage.session import materialize

_SKETCH_ACCURACY = 1000


def compute_value_distribution(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a frequency table with one row per group and distinct non-null ``value``.

    Within each group, ``occurrences`` counts the rows equal to that value, ``running_total`` the
    rows less than or equal to it, and ``group_total`` all rows with a non-null value.
    """
    non_null = df.filter(col("value").isNotNull())
    counts = materialize(
        non_null.groupBy(*keys, "value").agg(count("*").alias("occurrences"))
    )
    return with_running_total(
        SkewSplit.measure(counts, keys), keys, ["value"], "occurrences"
    )


def cumulative_share() -> Column:
    """Return the fraction of the group at or below each value in a value distribution."""
    return col("running_total") / col("group_total")


def compute_medians(distribution: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact ``median``, averaging the two middle values for even counts."""
    running_total = col("running_total")
    group_total = col("group_total")
    count_below = running_total - col("occurrences")
    middle = distribution.filter(
        (count_below * 2 <= group_total) & (running_total * 2 >= group_total)
    )
    return middle.groupBy(*keys).agg(avg("value").alias("median"))


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int], count_col: str
) -> DataFrame:
    """Return each group's exact non-null ``value`` count and a ``p<N>`` column per percentile.

    The quantiles are approximated with a mergeable sketch. Each is an observed value with a rank
    error of at most about 0.1% of the group size.
    """
    sketch = percentile_approx(
        "value", [pct / 100 for pct in percentiles], _SKETCH_ACCURACY
    )
    quantiles = (
        sketch[index].alias(f"p{pct}") for index, pct in enumerate(percentiles)
    )
    non_null = df.filter(col("value").isNotNull())
    return non_null.groupBy(*keys).agg(count("*").alias(count_col), *quantiles)
