"""The warehouse storage layout: ``<root>/<layer>/<table>``."""

import hashlib
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64
from pyspark.sql.types import StructType

from factvintage.session import create_scratch_folder
from factvintage.sources.inputs import RAW_FACT_SCHEMA, TableSource
from factvintage.sources.stored_table import StoredTable
from factvintage.sources.validation import get_rejected_facts

LAYERS = {
    "raw": ("raw_facts", "arrived_facts", "document_facts", "distinct_facts"),
    "reference": ("concept_map", "company_universe", "predecessor_ciks"),
    "staging": ("staged_facts",),
    "intermediate": (
        "mapped_facts",
        "fact_versions",
        "q4_derived_versions",
        "annual_fundamentals_monthly",
        "repaired_versions",
    ),
    "marts": (
        "fundamentals",
        "strict_fundamentals",
        "dim_company",
        "dim_date",
        "screening_monthly",
    ),
    "live": (
        "live_versions",
        "current_values",
        "provisional_q4",
        "restatement_alerts",
        "filing_activity",
    ),
    "quarantine": (
        "rejected_facts",
        "rejected_arrivals",
        "unreadable_documents",
        "unreadable_arrivals",
        "unusable_versions",
    ),
    "audit": (
        "test_results",
        "test_violations",
        "rejection_counts",
        "model_quality",
        "refused_maps",
    ),
}
LAYER_BY_TABLE = {table: layer for layer, tables in LAYERS.items() for table in tables}

# Incremental batches are appended to separate tables so that later loads and builds do not
# overwrite them. Reading a base table from the warehouse unions it with its incremental tables.
INCREMENTAL_TABLES = {
    "raw_facts": ("arrived_facts", "document_facts"),
    "rejected_facts": ("rejected_arrivals",),
    "unreadable_documents": ("unreadable_arrivals",),
}

# The key columns of each table that jobs merge into.
MERGE_KEYS = {
    "raw_facts": ("ticker", "cik"),
    "unreadable_documents": ("file_name", "fetched_at"),
    "staged_facts": ("fact_id",),
    "mapped_facts": ("metric_fact_id",),
    "fact_versions": ("version_id",),
    "q4_derived_versions": ("version_id",),
    "annual_fundamentals_monthly": ("cik", "as_of_date", "fiscal_year_end"),
    "fundamentals": ("version_id",),
    "screening_monthly": ("cik", "as_of_date"),
    "live_versions": (
        "ticker",
        "metric",
        "period_start",
        "period_end",
        "version_number",
    ),
    "current_values": ("ticker", "metric", "period_start", "period_end"),
    "provisional_q4": ("ticker", "metric", "year_start", "period_start", "period_end"),
    "filing_activity": ("week_start", "sector", "form"),
    "model_quality": ("model",),
    "refused_maps": ("draft",),
}

# The company identifier column used to bucket each table that batches read by company.
COMPANY_COLUMNS = {
    **dict.fromkeys(
        ("raw_facts", *INCREMENTAL_TABLES["raw_facts"], "staged_facts", "mapped_facts"),
        "cik",
    ),
    **dict.fromkeys(("fact_versions", "q4_derived_versions", "fundamentals"), "cik"),
    **dict.fromkeys(("annual_fundamentals_monthly", "screening_monthly"), "cik"),
    **dict.fromkeys(
        ("live_versions", "current_values", "restatement_alerts"), "ticker"
    ),
}


class BatchOffsets(NamedTuple):
    """Offsets into the raw history: the number of batches committed to each incremental table."""

    merged: int = 0
    streamed: int = 0

    def marking(self, label: str) -> str:
        """Append these offsets to ``label`` to record how much history a write includes."""
        return f"{label}_at_{self.merged}_{self.streamed}"

    @classmethod
    def marked_by(cls, label: str) -> Self:
        """Parse the offsets from a label's suffix, defaulting to zero if there is none."""
        match = re.search(r"_at_(\d+)_(\d+)$", label)
        return cls(*map(int, match.groups())) if match else cls()


class Warehouse:
    """The tables stored under one root path. ``warehouse[name]`` reads a table.

    The root defaults to a scratch folder that lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_folder(spark)

    def __getitem__(self, name: str) -> DataFrame:
        tables = self._parts(name) or [self.table(name)]
        dfs = [table.read() for table in tables]
        return (
            self._raw(dfs)
            if name == "raw_facts"
            else reduce(DataFrame.unionByName, dfs)
        )

    def __contains__(self, name: str) -> bool:
        return bool(self._parts(name))

    def table(self, name: str) -> StoredTable:
        """Return a handle to a table, which may not exist yet, without its incremental tables."""
        location = f"{self.root}/{LAYER_BY_TABLE[name]}/{name}"
        keys = MERGE_KEYS.get(name, ())
        company_column = COMPANY_COLUMNS.get(name)
        return StoredTable(self.spark, location, keys, company_column)

    def register_views(self, names: Iterable[str] = LAYER_BY_TABLE) -> None:
        """Register the current snapshots of the stored tables as temporary views."""
        for name in names:
            if name in self:
                self[name].select("*").createOrReplaceTempView(name)

    def sql(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a SQL query with ``:name`` parameters against the current table snapshots.

        The SQL is wrapped in parentheses, so statements that modify the warehouse fail to parse.
        """
        self.register_views(LAYER_BY_TABLE.keys() & re.findall(r"\w+", query.lower()))
        return self.spark.sql(
            f"(\n{query.strip().rstrip(';')}\n)", dict(parameters or {})
        )

    def full_load(self, inputs: TableSource) -> DataFrame:
        """Read raw facts from ``inputs``, excluding incremental batches if it is this warehouse."""
        if not self._is(inputs):
            return inputs["raw_facts"]
        table = self.table("raw_facts")
        is_incremental_only = "raw_facts" in self and not table.exists()
        return self._raw([] if is_incremental_only else [table.read()])

    def adopt_load(self, inputs: TableSource) -> None:
        """Store the raw facts from ``inputs`` as the full load, unless they are already loaded."""
        if not self._is(inputs):
            table = self.table("raw_facts")
            label = compute_content_label(inputs["raw_facts"])
            if not table.holds(label):
                table.replace(inputs["raw_facts"], label)

    def receive(self, batch: DataFrame, label: str | None = None) -> None:
        """Append raw facts to the history and quarantine the invalid ones, once per label.

        The label defaults to a hash of the batch's contents, so replaying a batch is a no-op.
        """
        batch = self._raw([batch])
        label = label or compute_content_label(batch)
        self.table("rejected_arrivals").append(get_rejected_facts(batch), label)
        self.table("arrived_facts").append(batch, label)

    def position(self) -> BatchOffsets:
        """Return the latest offsets of the raw history."""
        return BatchOffsets(
            *(
                len(self.table(name).labels())
                for name in INCREMENTAL_TABLES["raw_facts"]
            )
        )

    def arrivals(
        self, since: BatchOffsets | None = None, until: BatchOffsets | None = None
    ) -> DataFrame:
        """Read the incremental raw facts between two offsets, or all of them by default."""
        offset_ranges = zip(
            INCREMENTAL_TABLES["raw_facts"],
            since or BatchOffsets(),
            until or self.position(),
        )
        batches_per_table = (
            self.table(name).appended(start, stop)
            for name, start, stop in offset_ranges
        )
        return self._raw([batch for batches in batches_per_table for batch in batches])

    def raw_buckets(self, buckets: Collection[int]) -> DataFrame:
        """Read the raw history for the given buckets. May include rows from other buckets."""
        return self._raw(
            [table.read_buckets(buckets) for table in self._parts("raw_facts")]
        )

    def state_folder(self, job: str) -> str:
        """Return the folder where a job stores the state it needs to resume."""
        return f"{self.root}/state/{job}"

    def state_table(
        self, job: str, name: str, keys: Sequence[str] = (), company: str | None = None
    ) -> StoredTable:
        """Return a handle to a table in a job's state folder."""
        return StoredTable(
            self.spark, f"{self.state_folder(job)}/{name}", keys, company
        )

    def export_folder(self, name: str) -> str:
        """Return the stable path to the latest version of a CSV export."""
        return f"{self.root}/exports/{name}.csv"

    def _is(self, inputs: TableSource) -> bool:
        return isinstance(inputs, Warehouse) and inputs.root == self.root

    def _parts(self, name: str) -> list[StoredTable]:
        tables = map(self.table, (name, *INCREMENTAL_TABLES.get(name, ())))
        return [table for table in tables if table.exists()]

    def _raw(self, dfs: Sequence[DataFrame]) -> DataFrame:
        schema = StructType.fromDDL(RAW_FACT_SCHEMA)
        if not dfs:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).limit(0).select(*null_columns)
        return reduce(DataFrame.union, (df.select(*schema.names) for df in dfs))


def compute_content_label(df: DataFrame) -> str:
    """Return a content hash that is independent of row order. Triggers a Spark job."""
    checksum = F.sum(xxhash64(*df.columns).cast("decimal(28, 0)"))
    fingerprint = tuple(df.agg(count("*"), checksum).first())
    return hashlib.sha256(repr(fingerprint).encode()).hexdigest()[:16]
