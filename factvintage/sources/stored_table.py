"""A Parquet table supporting overwrite, append and merge, applied exactly once per label."""

from collections.abc import Collection, Sequence
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from factvintage.operators.changes import (
    ACTION_COLUMN,
    DELETED,
    MAX_BUCKETS,
    UPSERTED,
    RecomputeScope,
    company_bucket_id,
    diff_rows,
)
from factvintage.operators.joins import broadcast_if_small, join_null_safe
from factvintage.session import PARQUET_OPTIONS
from factvintage.sources.commits import Commit, list_commits, new_label, write_commit

_LOAD = "load"
_APPEND = "append"
_MERGE = "merge"
_COMPACTION = "compaction"

BATCHES_PER_COMPACTION = 16
BUCKET_COLUMN = "company_bucket"

_MIN_BUCKETS = 16


class StoredTable:
    """A merge-on-read table made up of the latest full load and subsequent incremental batches.

    A batch writes only its own rows, so its cost does not grow with the table. Its label
    is an idempotency key: a restarted job can safely replay the same batch.

    Compaction partitions the table by bucket of the ``company`` column, which must be
    functionally dependent on the keys. After that, a batch reads only the affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str] = (),
        company: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.keys = tuple(keys)
        self.company = company
        self._written_schemas: dict[int, StructType] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self._since_load())

    def holds(self, label: str) -> bool:
        """Return whether the current snapshot includes the write with this label."""
        return label in self.labels()

    def labels(self) -> list[str]:
        """Return the current snapshot's commit labels, oldest first, excluding compactions."""
        return [
            commit.label for commit in self._since_load() if commit.kind != _COMPACTION
        ]

    def load_number(self) -> int:
        """Return the base commit number, which changes whenever the table is overwritten."""
        return min((commit.number for commit in self._since_load()), default=1)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        return self._open(self._write(_LOAD, label or new_label(), rows))

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows, unless the label is already committed."""
        self._write_batch(_APPEND, label, rows)

    def merge(self, changes: DataFrame, label: str) -> None:
        """Apply changes by their ``merge_action``, unless the label is already committed.

        The changes for a key replace all of its stored rows; a 'deleted' action removes them.
        """
        if not self.keys:
            raise ValueError(f"The table at {self.location} has no keys to merge by")
        self._write_batch(_MERGE, label, changes)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Insert ``rows``, replacing any stored rows with the same key."""
        if self.exists():
            self.merge(rows.withColumn(ACTION_COLUMN, lit(UPSERTED)), label)
        else:
            self.replace(rows, label)

    def replace_scope(self, scope: RecomputeScope, rows: DataFrame, label: str) -> None:
        """Replace the data in ``scope`` with ``rows``, writing only the differences."""
        if self.exists():
            self.merge(diff_rows(self.read_scope(scope), rows, self.keys), label)
        else:
            self.replace(rows, label)

    def change_log(self, label: str) -> DataFrame:
        """Return the rows inserted, updated and deleted by the merge with this label."""
        for commit in self._since_load():
            if (commit.kind, commit.label) == (_MERGE, label):
                return self._open(commit)
        raise KeyError(f"The table at {self.location} holds no merge labelled {label}")

    def appended(self, start: int, stop: int) -> list[DataFrame]:
        """Read the appended batches in the zero-based range ``[start, stop)``."""
        appends = [commit for commit in self._since_load() if commit.kind == _APPEND]
        if appends and start == 0 and stop >= len(appends):
            return [self.read()]
        return [self._open(commit) for commit in appends[start:stop]]

    def loaded(self, first: bool = False) -> DataFrame:
        """Read the latest full load, or the earliest if ``first``, excluding later batches."""
        history = (
            list_commits(self.spark, self.location) if first else self._since_load()
        )
        return self._contents(history[:1])

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the write labelled ``before``."""
        history = takewhile(lambda commit: commit.label != before, self._since_load())
        return self._contents(_commits_from_last(_COMPACTION, list(history)))

    def read_with_actions(self, label: str) -> DataFrame:
        """Read the current rows with the given merge's ``merge_action`` (null if unaffected)."""
        commits = _commits_from_last(_COMPACTION, self._since_load())
        if [(commit.kind, commit.label) for commit in commits[1:]] == [(_MERGE, label)]:
            return self._survivors(commits)
        rows = self.read()
        actions = self.change_log(label).select(*self.keys, ACTION_COLUMN)
        return rows.join(actions, list(self.keys), "left").select(
            *rows.columns, ACTION_COLUMN
        )

    def read_scope(self, scope: RecomputeScope) -> DataFrame:
        """Read the rows in ``scope``, pruning buckets and filtering before merges are applied."""
        commits = self._laid_out_for(scope.buckets)
        return self._contents(commits, scope.buckets if self.company else None, scope)

    def read_buckets(self, buckets: Collection[int]) -> DataFrame:
        """Read the given company buckets. The result may include rows from other buckets."""
        return self._contents(
            self._laid_out_for(buckets), buckets if self.company else None
        )

    def _laid_out_for(self, buckets: Collection[int]) -> list[Commit]:
        """Return the commits to read, bucketing a full load if at least half can be pruned."""
        commits = _commits_from_last(_COMPACTION, self._since_load())
        num_buckets = self._bucket_count()
        is_unbucketed_load = self.company and commits and commits[0].kind == _LOAD
        is_selective = (
            2 * len({bucket % num_buckets for bucket in buckets}) <= num_buckets
        )
        return (
            [self._compact(commits)] if is_unbucketed_load and is_selective else commits
        )

    def _bucket_count(self) -> int:
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return min(
            max(_MIN_BUCKETS, 1 << (shuffle_partitions - 1).bit_length()), MAX_BUCKETS
        )

    def _since_load(self) -> list[Commit]:
        return _commits_from_last(_LOAD, list_commits(self.spark, self.location))

    def _write(
        self, kind: str, label: str, rows: DataFrame, *partition_columns: str
    ) -> Commit:
        writer = rows.write.format("parquet").partitionBy(*partition_columns)
        writer = writer.options(**PARQUET_OPTIONS)
        commit = write_commit(self.spark, self.location, kind, label, writer)
        self._written_schemas[commit.number] = rows.schema
        return commit

    def _write_batch(self, kind: str, label: str, rows: DataFrame) -> None:
        history = self._since_load()
        if all(commit.label != label for commit in history):
            if (
                len(commits := _commits_from_last(_COMPACTION, history))
                > BATCHES_PER_COMPACTION
            ):
                self._compact(commits)
            self._write(kind, label, rows)

    def _compact(self, commits: list[Commit]) -> Commit:
        """Compact commits. The label records the bucket count, derived from shuffle partitions."""
        rows = self._contents(commits)
        if not self.company or rows.isEmpty():
            return self._write(_COMPACTION, "buckets-1", rows)
        num_buckets = self._bucket_count()
        bucketed = rows.withColumn(
            BUCKET_COLUMN, company_bucket_id(self.company, num_buckets)
        ).hint("rebalance", BUCKET_COLUMN)
        sorted_rows = bucketed.sortWithinPartitions(BUCKET_COLUMN, self.company)
        return self._write(
            _COMPACTION, f"buckets-{num_buckets}", sorted_rows, BUCKET_COLUMN
        )

    def _contents(
        self,
        commits: list[Commit],
        buckets: Collection[int] | None = None,
        scope: RecomputeScope | None = None,
    ) -> DataFrame:
        rows = self._survivors(commits, buckets, scope)
        return (
            rows.drop(ACTION_COLUMN)
            if any(commit.kind == _MERGE for commit in commits)
            else rows
        )

    def _survivors(
        self,
        commits: list[Commit],
        buckets: Collection[int] | None = None,
        scope: RecomputeScope | None = None,
    ) -> DataFrame:
        """Return rows not superseded or deleted by a merge. Merged rows retain their action."""
        if not commits:
            raise FileNotFoundError(f"No finished table at {self.location}")
        rows_by_commit = {
            commit: self._open(commit, buckets).withColumn(
                "_commit", lit(commit.number)
            )
            for commit in commits
        }
        rows = _union_by_name(rows_by_commit.values())
        if scope is not None:
            rows = scope.select(rows)
        if not (
            merges := [
                df for commit, df in rows_by_commit.items() if commit.kind == _MERGE
            ]
        ):
            return rows.drop("_commit")
        latest_merges = (
            _union_by_name(merges)
            .groupBy(*self.keys)
            .agg(F.max("_commit").alias("_newest"))
        )
        return (
            join_null_safe(rows, broadcast_if_small(latest_merges), self.keys, "left")
            .filter(col("_commit") >= coalesce("_newest", lit(0)))
            .filter(~col(ACTION_COLUMN).eqNullSafe(DELETED))
            .drop("_commit", "_newest")
        )

    def _open(
        self, commit: Commit, buckets: Collection[int] | None = None
    ) -> DataFrame:
        schema = self._written_schemas.get(commit.number)
        rows = (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            commit.path
        )
        if (
            commit.kind == _COMPACTION
            and buckets is not None
            and BUCKET_COLUMN in rows.columns
        ):
            num_buckets = int(commit.label.removeprefix("buckets-"))
            bucket_ids_sql = (
                ", ".join(
                    map(str, sorted({bucket % num_buckets for bucket in buckets}))
                )
                or "NULL"
            )
            rows = rows.filter(f"{BUCKET_COLUMN} IN ({bucket_ids_sql})")
        return rows.drop(BUCKET_COLUMN)


def _union_by_name(dfs: Collection[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _commits_from_last(kind: str, commits: list[Commit]) -> list[Commit]:
    """Return the commits starting at the latest one of ``kind``, or all if there is none."""
    indices = [index for index, commit in enumerate(commits) if commit.kind == kind]
    return commits[max(indices, default=0) :]
