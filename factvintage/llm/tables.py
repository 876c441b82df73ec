"""DataFrame utilities that handle data skew, where one key accounts for most of the rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from factvintage.operators.joins import join_null_safe
from factvintage.session import create_scratch_folder

# Identifies a document even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_rank", "text_hash")

_LAST_RANK = 2**63 - 1
_MAX_HOT_KEYS = 50_000
_MIN_HOT_ROWS = 200


def document_key(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """Build the non-null ``DOCUMENT_KEY`` columns. Only exact duplicates share a key."""
    rank = coalesce(col(id_col).cast("long"), lit(_LAST_RANK))
    return [rank.alias("doc_rank"), xxhash64(text_col).alias("text_hash")]


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory as Parquet and read it back.

    This truncates the lineage like a checkpoint and lets later scans use column pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def join_with_skew_handling(
    df: DataFrame, group_stats: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join rows to per-group statistics, handling skewed join keys.

    ``group_stats`` has one narrow row per key, with its row count in ``n_rows``. A key is hot if it
    has more than 1/50,000 of all rows, so there are fewer than 50,000 hot keys. Their statistics
    are broadcast, and only the remaining rows are shuffled. The join is null-safe. Both inputs are
    scanned more than once and should be materialized. Triggers a Spark job.
    """
    total_rows, max_group_size = group_stats.agg(
        F.sum("n_rows"), F.max("n_rows")
    ).first()
    skew_threshold = max(_MIN_HOT_ROWS, (total_rows or 0) // _MAX_HOT_KEYS)
    if (max_group_size or 0) <= skew_threshold:
        return join_null_safe(df, group_stats, keys, how)
    hot_groups = group_stats.filter(col("n_rows") > skew_threshold)
    non_skewed = join_null_safe(
        df, broadcast(hot_groups.select(*keys)), keys, "left_anti"
    )
    return join_null_safe(non_skewed, group_stats, keys, how).unionByName(
        join_null_safe(df, broadcast(hot_groups), keys, "inner")
    )


def flag_later_duplicates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``is_later``: whether a row with the same keys comes strictly earlier in ``order``.

    Rows are first ranked within salted partitions of their group. Only the top-ranked rows of each
    partition are then ranked together, so this scales to groups of any size.
    """
    n_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_window = Window.partitionBy(*keys, "_salt").orderBy(*order)
    has_earlier_row = F.rank().over(salted_window) > 1
    return (
        df.withColumn("_salt", pmod(F.hash(*order), lit(n_salts)))
        .withColumn("is_later", has_earlier_row)
        .withColumn("_salt", when(col("is_later"), col("_salt")))
        .withColumn("is_later", col("is_later") | has_earlier_row)
        .drop("_salt")
    )


def with_fields(struct_col: str, fields: Mapping[str, Column]) -> Column:
    """Add or replace fields in a struct that isolates input columns from intermediate ones."""
    updated = col(struct_col)
    for name, value in fields.items():
        updated = updated.withField(name, value)
    return updated.alias(struct_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``body``, evaluating it once per row instead of per element in a lambda."""
    return transform(array(value), body)[0]


def with_running_totals(
    df: DataFrame, order: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add global running totals that include the current row. ``order`` must have no ties.

    Rows are range-partitioned and the partitions are summed in parallel. One offset per shuffle
    partition is then broadcast to convert the local totals into global ones.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "_slice", spark_partition_id()
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = materialize(
        partitioned.withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in totals.items()}
        )
    )
    offset_window = Window.orderBy("_slice")
    preceding_totals = (
        (F.sum(F.sum(expr)).over(offset_window) - F.sum(expr)).alias(name)
        for name, expr in totals.items()
    )
    offsets = local_totals.groupBy("_slice").agg(
        struct(*preceding_totals).alias("_offset")
    )
    global_totals = {name: col(name) + col("_offset")[name] for name in totals}
    return (
        local_totals.join(broadcast(offsets), "_slice")
        .withColumns(global_totals)
        .drop("_slice", "_offset")
    )
