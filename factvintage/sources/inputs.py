"""The input tables and their declared schemas."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

RAW_FACT_SCHEMA = """
    ticker string, cik string, entity_name string, taxonomy string, concept string, unit string,
    period_start string, period_end string, value double, accession_number string,
    fiscal_year int, fiscal_period string, form string, filed_date string, frame string,
    loaded_at timestamp_ntz
"""
_MAP_SCHEMA = "source_concept string, metric string, priority int, unit string, balance_type string"

SCHEMAS = {
    "raw_facts": RAW_FACT_SCHEMA,
    "fact_feed": RAW_FACT_SCHEMA,
    "filer_documents": "file_name string, body string, fetched_at timestamp_ntz",
    "concept_map": _MAP_SCHEMA,
    "concept_map_drafts": f"draft string, {_MAP_SCHEMA}",
    "company_universe": "ticker string, sector string",
    "predecessor_ciks": "cik string, ticker string, company_name string, note string",
    "ticker_directory": "entry_no bigint, cik_str bigint, ticker string, title string",
    "stock_splits": "ticker string, split_date date, split_ratio double",
    "lookup_requests": """
        request_id bigint, ticker string, metric string, period_grain string, period_end date,
        as_of_date date
    """,
    "imported_versions": """
        row_id bigint, fact_key string, version_number int, ticker string, metric string,
        period_grain string, period_end date, value double, valid_from date, valid_to date,
        is_current boolean
    """,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}

# By default a file stream skips files that are a week older than the newest, such as a backfill.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500000d"}


class TableSource(Protocol):
    """An object that supports table lookup by name, such as a warehouse or a dictionary."""

    def __getitem__(self, name: str) -> DataFrame: ...


class Inputs:
    """A job's input tables, read from ``<folder>/<name>.parquet`` unless passed as DataFrames.

    Tables are read lazily on first access, so the folder only needs the ones the job uses.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self._folder = folder
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self._path(name)
            )
        return self._tables[name]

    def replacing(self, **overrides: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(self.spark, self._folder, **{**self._tables, **overrides})

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table in the input folder as a stream of existing and new files."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **NO_FILE_AGE_LIMIT_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a directory, so use a glob to also match single-file tables.
        return reader.parquet(self._path(f"{{{name}}}"))

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise KeyError(
                f"Input table {name} was not given, and there is no input folder"
            )
        return f"{self._folder}/{name}.parquet"
