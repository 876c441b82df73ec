"""Data skew handling: detect groups too large for one task and process them separately.

Most groups are small and are cheapest to process in a single task each. A hot group must be
distributed across tasks, at the cost of extra shuffles. Splitting the input lets ordinary and
hot groups use different plans that produce the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    grouping_id,
    lit,
    pmod,
    xxhash64,
)

from factvintage.operators.joins import join_null_safe

HOT_ROWS_SETTING = "spark.factvintage.hotGroupRows"
DEFAULT_HOT_ROWS = 250_000
TASK_ROWS_SETTING = "spark.factvintage.taskRows"
DEFAULT_TASK_ROWS = 500_000

_GROUP_SALTS = 4096


def repartition_by_workload(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to process ``row_count`` rows downstream.

    Spark sizes partitions by compressed bytes, up to a fixed partition count. Facts are many times
    larger in memory, so sorting them would spill. This instead targets about
    ``spark.factvintage.taskRows`` rows per task, regardless of input size.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    if num_tasks <= 1:
        return df.repartition(*keys)
    return df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), *keys)


def find_hot_keys(df: DataFrame, key: Column) -> list:
    """Return the values of ``key`` that identify hot groups. Triggers a Spark job.

    A group is hot if its row count exceeds both the average per shuffle partition and
    ``spark.factvintage.hotGroupRows``, so there are fewer hot groups than shuffle partitions.
    """
    return measure_skew(df, key)[0]


def measure_skew(
    df: DataFrame,
    key: Column,
    weight_col: str | None = None,
    peak_col: str | None = None,
    **sums: Column,
) -> tuple[list, dict[str, int]]:
    """Return the hot values of ``key`` and the grand totals of ``sums``, computed in the same job.

    For pre-aggregated input, ``weight_col`` holds the number of source rows each row represents,
    and ``peak_col`` the maximum number of those that must be processed in a single task.
    """
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    hot_threshold = int(conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    group_size = F.sum(weight_col) if weight_col else count("*")
    groups = df.withColumn("_key", key).rollup("_key")
    group_stats = groups.agg(
        grouping_id().alias("is_total"),
        group_size.alias("size"),
        (F.sum(peak_col) if peak_col else group_size).alias("peak"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
    )
    filtered_stats = group_stats.filter(
        (col("is_total") == 1) | (col("peak") > hot_threshold)
    )
    top_stats = filtered_stats.orderBy(desc("is_total"), desc("peak")).take(
        num_partitions + 1
    )
    if not top_stats:
        return [], dict.fromkeys(sums, 0)
    total, *candidates = top_stats
    hot_keys = [
        group["_key"]
        for group in candidates
        if group.peak > total.size / num_partitions
    ]
    return hot_keys, {name: total[name] or 0 for name in sums}


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame split into rows from ordinary groups and rows from hot groups, if any."""

    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, key: Column, hot_keys: Sequence) -> SkewSplit:
        """Split ``df`` on known hot keys. ``key`` must not be null."""
        if not hot_keys:
            return cls(df)
        is_hot = key.isin(*hot_keys)
        return cls(df.filter(~is_hot), df.filter(is_hot))

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> SkewSplit:
        """Detect hot groups by size and split on them. ``df`` should be cheap to re-read."""
        key_hash = xxhash64(*keys)
        return cls.of(df, key_hash, find_hot_keys(df, key_hash))

    def apply(
        self,
        transform: Callable[[DataFrame], DataFrame],
        hot_transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> SkewSplit:
        """Transform both parts, using ``hot_transform`` for the hot part if provided."""
        hot = None if self.hot is None else (hot_transform or transform)(self.hot)
        return SkewSplit(transform(self.ordinary), hot)

    def union(self) -> DataFrame:
        """Union both parts into a single DataFrame."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def flag_groups(
    df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    condition: Column,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add ``flag_col``, indicating whether any row in the group satisfies ``condition``.

    To handle skew, groups are salted on the ``spread_by`` columns, so the final aggregation
    combines only one partial result per salt.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(_GROUP_SALTS)))
    partial_flags = salted.groupBy(*keys, "_salt").agg(
        bool_or(condition).alias(flag_col)
    )
    flags = partial_flags.withColumn(
        flag_col, bool_or(flag_col).over(Window.partitionBy(*keys))
    )
    return join_null_safe(salted, flags, [*keys, "_salt"], "left").drop("_salt")
