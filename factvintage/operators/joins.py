"""Size-aware broadcast joins and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from factvintage.functions.logic import all_of

BROADCAST_SETTING = "spark.factvintage.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_FIELD = 16
_LOOKUP_SALTS = 32


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's broadcast size in bytes."""
    varlen_types = (StringType, ArrayType, MapType, StructType)
    strings = [
        df[f.name].cast("string")
        for f in df.schema
        if isinstance(f.dataType, varlen_types)
    ]
    return octet_length(concat_ws("", *strings)) + _BYTES_PER_FIELD * len(df.columns)


def fits_broadcast(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether ``df`` is within the broadcast limit.

    Triggers a Spark job unless ``size_bytes`` is provided.
    """
    if size_bytes is None:
        size_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return size_bytes <= get_broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the limit; otherwise leave it to a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left-join a lookup table to a static or streaming DataFrame whose join keys may be skewed.

    If the lookup is too large to broadcast, fall back to a salted join: ``df`` is salted with a
    hash of its ``spread_by`` columns and the lookup is replicated for each salt. The lookup's size
    is estimated unless ``lookup_bytes`` is provided.
    """
    if fits_broadcast(lookup, lookup_bytes):
        return df.join(broadcast(lookup), list(keys), "left")
    salted = df.withColumn("_salt", pmod(F.hash(*spread_by), lit(_LOOKUP_SALTS)))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(_LOOKUP_SALTS - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left join. The join keys appear once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
