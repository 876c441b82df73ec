"""Finding the groups that a batch touches, and the rows that changed within them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from factvintage.functions.logic import first_matching_label
from factvintage.operators.joins import get_broadcast_limit
from factvintage.session import materialize

ACTION_COLUMN = "merge_action"
INSERTED = "inserted"
UPDATED = "updated"
UPSERTED = "upserted"
DELETED = "deleted"

MAX_BUCKETS = 1 << 14

_BYTES_PER_GROUP = 16


def company_bucket_id(company: str, buckets: int = MAX_BUCKETS) -> Column:
    """A company's bucket. For a smaller power of two, it is the remainder of the finest one."""
    return pmod(F.hash(company), lit(buckets))


def collect_buckets(rows: DataFrame, company: str) -> frozenset[int]:
    """The finest buckets of the companies in ``rows``; at most ``MAX_BUCKETS``. This runs a job."""
    return frozenset(rows.agg(collect_set(company_bucket_id(company))).first()[0])


@dataclass(frozen=True)
class RecomputeScope:
    """A set of groups to recompute. Scopes over different keys combine with ``|``.

    Groups are held as 64-bit hashes, so millions fit a broadcast and the large table is only
    scanned. A collision brings one more whole group into scope, which changes no result.
    ``buckets`` are those of the groups' companies, so that a stored table can skip the others.
    """

    parts: tuple[tuple[Sequence[str], DataFrame], ...]
    buckets: frozenset[int]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> RecomputeScope:
        """The groups that occur in ``rows``. The first key names the company."""
        groups = rows.select(
            xxhash64(*keys).alias("_group"), company_bucket_id(keys[0]).alias("bucket")
        )
        groups = materialize(groups.distinct())
        count, buckets = groups.agg(F.count("*"), collect_set("bucket")).first()
        hashes = groups.select("_group")
        fits = count * _BYTES_PER_GROUP <= get_broadcast_limit(rows.sparkSession)
        return cls(((keys, broadcast(hashes) if fits else hashes),), frozenset(buckets))

    def __or__(self, other: RecomputeScope) -> RecomputeScope:
        return RecomputeScope(self.parts + other.parts, self.buckets | other.buckets)

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add the column ``in_scope``."""
        marked = rows.withColumn("in_scope", lit(False))
        for keys, hashes in self.parts:
            marked = (
                marked.join(hashes, xxhash64(*keys) == col("_group"), "left")
                .withColumn("in_scope", col("in_scope") | col("_group").isNotNull())
                .drop("_group")
            )
        return marked

    def select(self, rows: DataFrame) -> DataFrame:
        """The rows of the groups in scope."""
        return self.mark(rows).filter("in_scope").drop("in_scope")


def diff_rows(stored: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows to insert, update and delete to turn ``stored`` into ``fresh``.

    Both are unique by ``keys``, in which nulls are equal. Each row has its ``merge_action``;
    deleted rows show the values they had.
    """

    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            struct(*keys).alias("_key"), struct(*fresh.columns).alias(name)
        )

    old, new = col("_old"), col("_new")
    action = first_matching_label(
        {INSERTED: old.isNull(), DELETED: new.isNull()}, UPDATED
    )
    return (
        packed(stored, "_old")
        .join(packed(fresh, "_new"), "_key", "full")
        .filter(~old.eqNullSafe(new))
        .select(coalesce(new, old).alias("_row"), action.alias(ACTION_COLUMN))
        .select("_row.*", ACTION_COLUMN)
    )


def count_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Per key: ``rows_before``, ``rows_after``, and ``rows_changed`` that have no equal after.

    Rows are compared by 128 bits of digest, as many as their ids have, so that no whole row is
    shuffled. Nulls and NaN equal themselves.
    """
    sides = before.withColumn("_is_old", lit(True)).unionByName(
        after.withColumn("_is_old", lit(False))
    )
    # A hash skips nulls, so it has to be told where they are.
    contents = [part for name in before.columns for part in (isnull(name), col(name))]
    digest = [
        xxhash64(lit(half), *contents).alias(f"_digest_{half}") for half in (0, 1)
    ]
    copies = (
        sides.select(key, *digest, "_is_old")
        .groupBy(key, "_digest_0", "_digest_1")
        .agg(count_if("_is_old").alias("_old"), count_if(~col("_is_old")).alias("_new"))
    )
    return copies.groupBy(key).agg(
        F.sum("_old").alias("rows_before"),
        F.sum("_new").alias("rows_after"),
        F.sum(when(col("_new") == 0, col("_old")).otherwise(0)).alias("rows_changed"),
    )
