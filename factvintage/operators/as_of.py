"""Point-in-time (as-of) join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, lit, pmod, struct, xxhash64

from factvintage.functions.validity import ends_after
from factvintage.operators.joins import join_null_safe

_PROBE_SALTS = 64


def as_of_join(
    probes: DataFrame,
    versions: DataFrame,
    join_keys: Sequence[str],
    date_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Left join each probe row to the ``value_columns`` of the version valid on its date.

    A key's validity intervals must be non-overlapping and non-empty. Key comparison is null-safe.
    Unmatched probe rows are kept with null values.

    To avoid comparing each probe with every version of its key, the distinct lookup dates are
    unioned into the key's timeline and forward-filled with the latest version. Each lookup is
    resolved once per salt, so a hot key and date neither inflates the timeline nor skews the
    join onto a single task.
    """
    lookup_keys = [*join_keys, date_column, "_salt"]
    salted_probes = probes.withColumn("_salt", pmod(xxhash64("*"), lit(_PROBE_SALTS)))
    lookups = (
        salted_probes.select(*lookup_keys)
        .filter(col(date_column).isNotNull())
        .distinct()
    )
    version_starts = versions.select(
        *join_keys,
        col("valid_from").alias(date_column),
        struct("valid_to", *value_columns).alias("_version")
    )
    is_lookup = col("_version").isNull()
    forward_fill_window = (
        Window.partitionBy(*join_keys)
        .orderBy(date_column, is_lookup)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        version_starts.unionByName(lookups, allowMissingColumns=True)
        .withColumn(
            "_latest", last("_version", ignorenulls=True).over(forward_fill_window)
        )
        .filter(is_lookup)
        .select(*lookup_keys, "_latest.*")
        .filter(ends_after(col(date_column)))
        .drop("valid_to")
    )
    return join_null_safe(salted_probes, matches, lookup_keys, "left").drop("_salt")
