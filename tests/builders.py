"""Builders for small test tables. All companies and figures are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factvintage.models.annual import METRICS
from factvintage.sources.inputs import SCHEMAS, Inputs

_FLOW_METRICS = METRICS[: METRICS.index("total_assets")]

# Each metric has a tag with the same name; revenue also has two lower-priority tags.
CONCEPT_MAP = [
    (
        tag,
        metric,
        priority,
        "shares" if metric == "diluted_shares" else "USD",
        "duration" if metric in _FLOW_METRICS else "instant",
    )
    for tag, metric, priority in [
        *((metric, metric, 1) for metric in METRICS),
        ("sales", "revenue", 2),
        ("turnover", "revenue", 3),
    ]
]


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2020-01-01."""
    return date(2020, 1, 1) + timedelta(days=offset)


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from rows. Omitted columns default to null."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(make_arrow_table(schema, rows), spark_schema)


def make_fact(
    value: float | None = 100.0, filed_date: str | None = "2023-02-14", **overrides
) -> dict:
    """Build a raw fact. Defaults to Acme's 2022 revenue, with one accession number per date."""
    return {
        "ticker": "ACME",
        "cik": "0000000010",
        "entity_name": "Acme",
        "taxonomy": "us-gaap",
        "concept": "revenue",
        "unit": "USD",
        "period_start": "2022-01-01",
        "period_end": "2022-12-31",
        "value": value,
        "accession_number": f"filing-{filed_date}",
        "form": "10-K",
        "filed_date": filed_date,
        "loaded_at": datetime(2025, 1, 1),
        **overrides,
    }


def make_annual_report(
    year: int, filed_date: str | None = None, **amounts: float
) -> list[dict]:
    """Build the raw facts of a calendar-year 10-K from amounts keyed by metric."""
    return [
        make_fact(
            amount,
            filed_date or f"{year + 1}-02-14",
            concept=metric,
            unit="shares" if metric == "diluted_shares" else "USD",
            period_start=f"{year}-01-01" if metric in _FLOW_METRICS else None,
            period_end=f"{year}-12-31",
        )
        for metric, amount in amounts.items()
    ]


def make_inputs(
    spark: SparkSession, facts: Iterable[Mapping], **overrides: Iterable
) -> Inputs:
    """Build ``Inputs`` from raw facts, using default reference tables unless overridden."""
    tables = _input_tables(facts, overrides)
    return Inputs(
        spark, **{name: make_df(spark, name, rows) for name, rows in tables.items()}
    )


def write_inputs(
    output_dir: Path, facts: Iterable[Mapping], **overrides: Iterable
) -> str:
    """Write the same tables as ``make_inputs`` to Parquet and return the directory path."""
    for name, rows in _input_tables(facts, overrides).items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _input_tables(
    facts: Iterable[Mapping], overrides: Mapping[str, Iterable]
) -> dict[str, Iterable]:
    return {
        "raw_facts": facts,
        "concept_map": CONCEPT_MAP,
        "company_universe": [("ACME", "Tools")],
        "predecessor_ciks": [],
        **overrides,
    }


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_tuples(tuple(row) for row in selected_df.collect())


def sort_tuples(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of ``collect_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
