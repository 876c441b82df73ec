"""Streaming jobs that track how incoming filings revise previously reported facts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from factvintage.functions.logic import first_matching_label
from factvintage.functions.numbers import exceeds_tolerance, is_scale_shift
from factvintage.models.lineage import Lineage
from factvintage.models.mapping import filter_flow_tags
from factvintage.models.staging import assign_ticker_as_cik
from factvintage.models.versions import with_version_ids
from factvintage.operators.changes import RecomputeScope
from factvintage.operators.joins import broadcast_if_small, join_null_safe
from factvintage.operators.skew import find_hot_keys
from factvintage.settings import DEFAULTS, Settings
from factvintage.streaming.serving import LIVE_FACT_KEY, REPORT_COLUMNS, map_reports
from factvintage.streaming.sink import Sink

_LIVE_VERSION_COLUMNS = (
    *LIVE_FACT_KEY,
    "version_number",
    "value",
    "concept",
    "accession_number",
    "times_reported",
    "valid_from",
    "valid_to",
    "is_tag_switch",
    "is_scale_error",
)
_ALERT_COLUMNS = [
    "version_id",
    "accession_number",
    "concept",
    "filed_date",
    "new_value",
]


def maintain_versions(
    feed: DataFrame, concept_map: DataFrame, sink: Sink, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Incrementally update ``live_versions`` to match a full rebuild from all data received.

    A late filing can split or renumber any version of its fact, so all reports must be retained.
    Reports per fact are unbounded, so they are stored in a table instead of one state value per
    fact. Each micro-batch recomputes the affected facts.
    """
    job = "maintain_versions"
    warehouse = sink.warehouse
    reports_table = warehouse.state_table(job, "reports", company="ticker")
    keyed_feed = assign_ticker_as_cik(feed)

    def write_batch(batch: DataFrame, label: str) -> None:
        reports_table.append(batch, label)
        scope = RecomputeScope.of(batch, LIVE_FACT_KEY)
        facts = reports_table.read_scope(scope).select(*keyed_feed.columns)
        hot_keys = find_hot_keys(facts, col("cik"))
        versions = Lineage(
            facts, hot_keys, {"concept_map": concept_map}, settings
        ).fact_versions
        versions_table = warehouse.table("live_versions")
        versions_table.replace_scope(
            scope, versions.select(*_LIVE_VERSION_COLUMNS), label
        )

    return sink.start(
        job, filter_flow_tags(keyed_feed, broadcast_if_small(concept_map)), write_batch
    )


def raise_alerts(
    feed: DataFrame,
    versions: DataFrame,
    concept_map: DataFrame,
    sink: Sink,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Append newer reports that contradict a current version to ``restatement_alerts``.

    The versions are snapshotted at job start. Each micro-batch reads only the affected buckets,
    whereas a stream-static join would shuffle all versions on every trigger. Version IDs are
    recomputed only for the alert rows.
    """
    current_table = sink.warehouse.state_table(
        "raise_alerts", "current", company="ticker"
    )
    current_table.replace(
        versions.filter("is_current").select(
            *LIVE_FACT_KEY,
            "cik",
            "version_number",
            "last_confirmed_date",
            col("value").alias("old_value"),
            col("concept").alias("old_concept"),
        )
    )
    alerts_table = sink.warehouse.table("restatement_alerts")

    def write_batch(reports: DataFrame, label: str) -> None:
        scope = RecomputeScope.of(reports, LIVE_FACT_KEY)
        alerts = _find_contradicting_reports(
            reports, current_table.read_scope(scope), settings
        )
        if alerts_table.exists():
            alerts = alerts.join(
                alerts_table.read_buckets(scope.buckets), _ALERT_COLUMNS, "anti"
            )
        alerts_table.append(alerts, label)

    return sink.start("raise_alerts", map_reports(feed, concept_map), write_batch)


def _find_contradicting_reports(
    reports: DataFrame, current_versions: DataFrame, settings: Settings
) -> DataFrame:
    old_value = col("old_value")
    new_value = col("new_value")
    kind = first_matching_label(
        {
            "scale_change": is_scale_shift(
                old_value, new_value, settings.scale_log_tolerance
            ),
            "tag_switch": col("concept") != col("old_concept"),
        },
        "revision",
    )
    incoming = (
        reports.select(*LIVE_FACT_KEY, *REPORT_COLUMNS)
        .distinct()
        .withColumnRenamed("value", "new_value")
    )
    return (
        join_null_safe(incoming, current_versions, LIVE_FACT_KEY, "inner")
        .filter(col("filed_date") > col("last_confirmed_date"))
        .filter(exceeds_tolerance(old_value, new_value, settings.tolerance))
        .transform(with_version_ids)
        .select(
            *_ALERT_COLUMNS,
            "ticker",
            "metric",
            "period_end",
            old_value,
            kind.alias("kind"),
        )
    )
