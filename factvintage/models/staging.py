"""Stage raw facts by resolving company keys and deduplicating reported values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit, when

from factvintage.functions.identifiers import is_amendment, surrogate_key
from factvintage.functions.periods import period_days
from factvintage.operators.joins import lookup_join, estimate_row_bytes
from factvintage.operators.selection import keep_first
from factvintage.sources.directory import get_predecessor_pairs
from factvintage.sources.validation import REPORTED_VALUE_KEY, accepted

REGISTRANT_KEY = ("ticker", "filer_cik")

KEYED_COLUMNS = (
    "ticker",
    "cik",
    "filer_cik",
    "entity_name",
    "concept",
    "unit",
    "period_start",
    "period_end",
    "value",
    "accession_number",
    "fiscal_year",
    "fiscal_period",
    "form",
    "filed_date",
    "frame",
    "loaded_at",
)


def count_registrants(raw_facts: DataFrame) -> DataFrame:
    """Compute ``raw_rows`` and ``peak_rows`` per ``ticker`` and ``filer_cik``.

    ``peak_rows`` is the maximum row count for a single period end. Both include invalid rows.
    """
    period_counts = (
        raw_facts.withColumnRenamed("cik", "filer_cik")
        .groupBy(*REGISTRANT_KEY, "period_end")
        .count()
    )
    return period_counts.groupBy(*REGISTRANT_KEY).agg(
        F.sum("count").alias("raw_rows"), F.max("count").alias("peak_rows")
    )


def resolve_registrants(counts: DataFrame, predecessors: DataFrame) -> DataFrame:
    """Add the canonical company ``cik`` for each registrant.

    This is the ticker's smallest CIK that is not listed as a predecessor, which keeps a company's
    history continuous across reorganizations. If only predecessors have filed, each keeps its own
    CIK. The window runs over a ticker's registrants, not over their facts.
    """
    predecessor_keys = (
        get_predecessor_pairs(predecessors).toDF(*REGISTRANT_KEY).distinct()
    )
    flagged = counts.join(
        predecessor_keys.withColumn("is_former", lit(True)),
        list(REGISTRANT_KEY),
        "left",
    )
    candidate_cik = when(col("is_former").isNull(), col("filer_cik"))
    canonical_cik = F.min(candidate_cik).over(Window.partitionBy("ticker"))
    return flagged.withColumn("cik", coalesce(canonical_cik, "filer_cik")).drop(
        "is_former"
    )


def cik_lookup_row_bytes(registrants: DataFrame) -> Column:
    """Estimate each registrant's bytes in the ``assign_company_cik`` lookup; null if excluded."""
    return when(
        _is_rekeyed(), estimate_row_bytes(registrants.select(*REGISTRANT_KEY, "cik"))
    )


def assign_company_cik(
    raw_facts: DataFrame, registrants: DataFrame, lookup_bytes: int | None = None
) -> DataFrame:
    """Return valid raw facts keyed by company ``cik``, keeping the original as ``filer_cik``.

    The lookup holds only the few registrants whose CIK changes, so the facts are not shuffled.
    """
    cik_lookup = registrants.filter(_is_rekeyed()).select(*REGISTRANT_KEY, "cik")
    valid_facts = accepted(raw_facts).withColumnRenamed("cik", "filer_cik")
    return (
        lookup_join(
            valid_facts,
            cik_lookup,
            REGISTRANT_KEY,
            ("accession_number", "concept"),
            lookup_bytes,
        )
        .withColumn("cik", coalesce("cik", "filer_cik"))
        .selectExpr(*KEYED_COLUMNS)
    )


def assign_ticker_as_cik(raw_facts: DataFrame) -> DataFrame:
    """Return valid raw facts with the ticker as their CIK, for jobs without a predecessor list."""
    ticker = col("ticker")
    return (
        accepted(raw_facts)
        .withColumns({"cik": ticker, "filer_cik": ticker})
        .select(*KEYED_COLUMNS)
    )


def stage(keyed_facts: DataFrame) -> DataFrame:
    """Deduplicate facts and add their surrogate key, period attributes and amendment flag."""
    return select_staged_columns(deduplicate_facts(keyed_facts))


def dedup_order() -> list[Column]:
    """Return the sort order for deduplication, with the preferred row first.

    Rows with a calendar frame are preferred. All other columns act as tiebreakers, so the
    result is deterministic regardless of input order.
    """
    columns = dict.fromkeys(("frame", "value", *KEYED_COLUMNS))
    return [asc_nulls_last(name) for name in columns if name not in REPORTED_VALUE_KEY]


def deduplicate_facts(keyed_facts: DataFrame) -> DataFrame:
    """Keep the preferred row for each reported value."""
    return keep_first(keyed_facts, REPORTED_VALUE_KEY, dedup_order())


def select_staged_columns(keyed_facts: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the staged fact columns, followed by any ``extra_columns``."""
    return keyed_facts.select(
        surrogate_key(*REPORTED_VALUE_KEY).alias("fact_id"),
        *KEYED_COLUMNS,
        expr("nvl2(period_start, 'duration', 'instant') AS period_type"),
        period_days().alias("duration_days"),
        is_amendment(col("form")).alias("is_amendment"),
        *extra_columns,
    )


def _is_rekeyed() -> Column:
    return col("cik") != col("filer_cik")
