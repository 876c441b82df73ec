"""Jobs that load documents into the stored raw table."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from factvintage.functions.logic import first_matching_label
from factvintage.functions.periods import timestamp_ntz_literal
from factvintage.session import materialize, set_aside
from factvintage.sources.documents import (
    FILE_SUFFIX,
    document_facts,
    mapped_lists,
    parse_documents,
    unreadable_documents,
)
from factvintage.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of rows written, files loaded and files quarantined by a load."""

    rows: int
    files: int
    unreadable_files: int


def load_documents(
    documents: DataFrame,
    concept_map: DataFrame,
    warehouse: Warehouse,
    label: str | None = None,
) -> LoadReport:
    """Overwrite the raw table with the documents' facts, and quarantine unreadable documents."""
    # The parsed result is read three times, but only the last read needs the fact entries.
    parsed = set_aside(mapped_lists(parse_documents(documents), concept_map))
    file_count, readable_count = (
        parsed.filter("opens_document").agg(count("*"), count_if("is_readable")).first()
    )
    if not file_count:
        raise FileNotFoundError(f"There is no {FILE_SUFFIX} file among the documents")
    warehouse.table("unreadable_documents").replace(unreadable_documents(parsed), label)
    stored_facts = warehouse.table("raw_facts").replace(
        _facts_with_loaded_at(parsed), label
    )
    report = LoadReport(
        stored_facts.count(), readable_count, file_count - readable_count
    )
    log.info("Loaded the raw table: %s", report)
    return report


def refresh_registrants(
    documents: DataFrame, concept_map: DataFrame, warehouse: Warehouse, label: str
) -> DataFrame:
    """Upsert the documents' facts, replacing all stored rows for each matching ticker and cik.

    All replacements are committed in one write, without rewriting other registrants' rows. An
    empty or unreadable download deletes nothing. Returns the ``action`` taken and the
    ``rows_before`` and ``rows_after`` counts for each ticker and cik.
    """
    raw_table = warehouse.table("raw_facts")
    if not raw_table.holds(label):
        parsed = materialize(mapped_lists(parse_documents(documents), concept_map))
        warehouse.table("unreadable_documents").upsert(
            unreadable_documents(parsed), label
        )
        raw_table.upsert(_facts_with_loaded_at(parsed), label)

    def count_by_key(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(*raw_table.keys).agg(count("*").alias(count_column))

    counts = (
        count_by_key(raw_table.read(), "rows_after")
        .join(
            count_by_key(raw_table.read(before=label), "rows_before"),
            list(raw_table.keys),
            "left",
        )
        .join(
            count_by_key(raw_table.change_log(label), "fresh_rows"),
            list(raw_table.keys),
            "left",
        )
    )
    action = first_matching_label(
        {"added": col("rows_before").isNull(), "kept": col("fresh_rows").isNull()},
        "replaced",
    )
    rows_before = coalesce("rows_before", lit(0)).alias("rows_before")
    return counts.select(
        *raw_table.keys, action.alias("action"), rows_before, "rows_after"
    )


def _facts_with_loaded_at(fact_lists: DataFrame) -> DataFrame:
    """Return raw facts with a literal ``loaded_at``, so task retries write the same timestamp."""
    return document_facts(fact_lists, timestamp_ntz_literal(datetime.now(UTC))).drop(
        "file_name"
    )
