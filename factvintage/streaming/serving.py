"""Streaming jobs that maintain serving tables of the latest reported values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_add,
    desc,
    greatest,
    lit,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from factvintage.functions.identifiers import is_annual_report
from factvintage.functions.periods import (
    NINE_MONTH_DAYS,
    QUARTER_DAYS,
    YEAR_DAYS,
    is_date_diff_in_range,
    is_duration_in_range,
)
from factvintage.models.mapping import flow_tags, filter_flow_tags
from factvintage.operators.changes import RecomputeScope
from factvintage.operators.joins import broadcast_if_small
from factvintage.operators.selection import keep_first
from factvintage.operators.skew import SkewSplit, repartition_by_workload, measure_skew
from factvintage.sources.stored_table import StoredTable
from factvintage.sources.validation import accepted
from factvintage.streaming.sink import Sink

# Jobs that consume the feed identify companies by ticker.
LIVE_FACT_KEY = ("ticker", "metric", "period_start", "period_end")
REPORT_COLUMNS = ("value", "concept", "accession_number", "filed_date")

_FISCAL_YEAR_KEY = ["ticker", "metric", "period_start"]
_PERIOD_KEY = ("ticker", "period_end")


def map_reports(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Validate batch or streaming raw facts and map them to metrics, keeping ranking columns."""
    mapped = filter_flow_tags(accepted(facts), broadcast_if_small(concept_map))
    return mapped.select(
        *LIVE_FACT_KEY, *REPORT_COLUMNS, "concept_priority", "frame", "form"
    )


def serve_current_values(
    raw: DataFrame, feed: DataFrame, concept_map: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain each fact's latest report in ``current_values``, seeded from the last full load."""
    table = sink.warehouse.table("current_values")
    if not table.exists():
        _upsert_latest(table, map_reports(raw, concept_map), "full_load")

    def write_batch(reports: DataFrame, label: str) -> None:
        _upsert_latest(table, reports, label)

    return sink.start(
        "serve_current_values", map_reports(feed, concept_map), write_batch
    )


def serve_fourth_quarters(
    feed: DataFrame, concept_map: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain ``provisional_q4`` as the latest annual value minus the latest nine-month value.

    The reports can arrive in either order with any delay, so the latest of each is stored in a
    state table. Each micro-batch rejoins them for the affected fiscal years.
    """
    job = "serve_fourth_quarters"
    warehouse = sink.warehouse
    latest_table = warehouse.state_table(job, "latest", LIVE_FACT_KEY, "ticker")
    is_q4_input = (
        is_duration_in_range(YEAR_DAYS) & is_annual_report(col("form"))
    ) | is_duration_in_range(NINE_MONTH_DAYS)

    def write_batch(reports: DataFrame, label: str) -> None:
        _upsert_latest(latest_table, reports, label)
        latest_reports = latest_table.read_scope(
            RecomputeScope.of(reports, _FISCAL_YEAR_KEY)
        )
        warehouse.table("provisional_q4").upsert(
            _derive_fourth_quarters(latest_reports), label
        )

    return sink.start(
        job, map_reports(feed, flow_tags(concept_map)).filter(is_q4_input), write_batch
    )


def _upsert_latest(table: StoredTable, reports: DataFrame, label: str) -> None:
    """Upsert reports that rank above the stored ones, ignoring late-arriving older filings.

    Rows are looked up and repartitioned by company and period end. A batch has far fewer of these
    keys than facts, so they can be broadcast for much larger batches. Only hot period keys are
    also ranked map-side, during the scan.
    """
    candidates = reports.withColumn("is_new", lit(True))
    if table.exists():
        existing = table.read_scope(RecomputeScope.of(reports, _PERIOD_KEY))
        candidates = candidates.unionByName(existing.withColumn("is_new", lit(False)))
    sort_order = [
        desc("filed_date"),
        desc("accession_number"),
        "concept_priority",
        "concept",
        asc_nulls_last("frame"),
        "value",
        "is_new",
    ]
    period_hash = xxhash64(*_PERIOD_KEY)
    hot_keys, totals = measure_skew(candidates, period_hash, candidates=lit(1))
    split = SkewSplit.of(candidates, period_hash, hot_keys)
    repartitioned = SkewSplit(
        repartition_by_workload(split.ordinary, _PERIOD_KEY, totals["candidates"]),
        split.hot,
    )
    latest_reports = repartitioned.apply(
        lambda df: keep_first(df, LIVE_FACT_KEY, sort_order)
    ).union()
    table.upsert(latest_reports.filter("is_new").drop("is_new"), label)


def _derive_fourth_quarters(latest_reports: DataFrame) -> DataFrame:
    annual_reports = latest_reports.filter(is_duration_in_range(YEAR_DAYS)).alias(
        "year"
    )
    nine_month_reports = latest_reports.filter(
        is_duration_in_range(NINE_MONTH_DAYS)
    ).alias("nine")
    joined = annual_reports.join(nine_month_reports, _FISCAL_YEAR_KEY)
    return joined.filter(
        is_date_diff_in_range("nine.period_end", "year.period_end", QUARTER_DAYS)
    ).select(
        "ticker",
        "metric",
        col("period_start").alias("year_start"),
        date_add("nine.period_end", 1).alias("period_start"),
        "year.period_end",
        col("year.accession_number").alias("annual_accession"),
        col("nine.accession_number").alias("nine_month_accession"),
        (col("year.value") - col("nine.value")).alias("value"),
        date_add(greatest("year.filed_date", "nine.filed_date"), 1).alias("known_from"),
    )
