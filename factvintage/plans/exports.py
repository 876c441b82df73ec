"""Build and publish the three CSV exports used by the dashboard."""

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lag, lit

from factvintage.analyses.restatements import counts_by_metric
from factvintage.functions.logic import first_matching_label
from factvintage.functions.numbers import BILLION
from factvintage.models.screen import DEFAULT_SECTOR, SIGNALS, build_monthly_screen
from factvintage.operators.selection import sort_result
from factvintage.plans.concurrency import run_concurrently
from factvintage.session import resolve_hadoop_path, materialize
from factvintage.settings import Settings
from factvintage.sources.commits import new_label
from factvintage.sources.csv_files import csv_writer, read_csv
from factvintage.sources.inputs import TableSource
from factvintage.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Column headers expected by the dashboard.
COLUMN_HEADERS = {
    "ticker": "Ticker",
    "company": "Company",
    "sector": "Sector",
    "as_of_date": "As Of Date",
    "fiscal_year_end": "Fiscal Year End",
    "f_score": "F-Score",
    "signals_available": "Signals Available",
    "complete_score": "Complete Score",
    "gross_margin": "Gross Margin",
    "operating_margin": "Operating Margin",
    "net_margin": "Net Margin",
    "fcf_margin": "FCF Margin",
    "accruals_ratio": "Accruals Ratio",
    "total_debt_b": "Total Debt ($B)",
    "debt_source": "Debt Source",
    "debt_to_equity": "Debt to Equity",
    "revenue_b": "Revenue ($B)",
    "net_income_basis": "Net Income Basis",
    "f_score_change": "F-Score Change",
    "change_reason": "Change Reason",
    "metric": "Metric",
    "facts": "Facts",
    "facts_restated": "Facts Restated",
    "share_restated": "Share Restated",
    "genuine_revisions": "Genuine Revisions",
    "tag_switches": "Tag Switches",
    "scale_error_corrections": "Scale Error Corrections",
}


class PublishedExport(NamedTuple):
    """The path of a published export and summary statistics read back from it.

    The control total is the sum of ``f_score`` or ``facts_restated``, depending on the export.
    """

    path: str
    rows: int
    control_total: int
    latest_as_of_date: date | None


def screen_latest(screen: DataFrame) -> DataFrame:
    """Return the latest month-end screen, highest score first. Scans the input twice."""
    latest_df = screen.filter(
        col("as_of_date") == screen.select(F.max("as_of_date")).scalar()
    )
    return sort_result(latest_df.select(*_screen_columns()), desc("f_score"), "ticker")


def screen_history(screen: DataFrame) -> DataFrame:
    """Return all months with score changes and their reasons. Scans the input twice."""
    return _with_score_changes(screen.repartitionByRange("ticker"))


def screen_history_from_spans(named_spans: DataFrame, settings: Settings) -> DataFrame:
    """Build ``screen_history`` from spans, partitioned first to avoid shuffling monthly rows."""
    partitioned_df = materialize(named_spans).repartitionByRange("ticker")
    return _with_score_changes(build_monthly_screen(partitioned_df, settings))


def restatements_by_metric(versions: DataFrame, is_stored: bool = False) -> DataFrame:
    """Count restatements per metric, separating reporting artifacts from genuine revisions."""
    counts_df = counts_by_metric(versions, is_stored).select(
        "metric",
        "facts",
        "facts_restated",
        F.round(col("facts_restated") / col("facts"), 4).alias("share_restated"),
        "genuine_revisions",
        "tag_switches",
        "scale_error_corrections",
    )
    return sort_result(counts_df, desc("facts_restated"), "metric")


# Maps each export name to its transform function and source table.
EXPORTS = {
    "screen_latest": (screen_latest, "screening_monthly"),
    "screen_history": (screen_history, "screening_monthly"),
    "restatements_by_metric": (
        partial(restatements_by_metric, is_stored=True),
        "fact_versions",
    ),
}


def publish(
    df: DataFrame, warehouse: Warehouse, name: str, label: str | None = None
) -> PublishedExport:
    """Publish a sorted DataFrame as a new version of the export, replacing the previous one.

    Each version is a directory of CSV part files, each with a header. Reading them in file name
    order preserves the row order. Output is written to a staging path and moved to the export's
    fixed path once complete. The previous version is archived under ``editions``.
    """
    spark = warehouse.spark
    export_dir = warehouse.export_folder(name)
    renamed_df = df.toDF(*(COLUMN_HEADERS[column] for column in df.columns))
    staging_dir = f"{warehouse.root}/editions/{name}/{new_label()}"
    csv_writer(renamed_df).save(staging_dir)
    if label:
        file_system, marker = resolve_hadoop_path(spark, f"{staging_dir}/_RUN_{label}")
        file_system.createNewFile(marker)
    _promote_draft(spark, staging_dir, export_dir)
    published_df = read_csv(spark, export_dir, renamed_df.schema).toDF(*df.columns)
    total = F.sum("f_score" if "f_score" in df.columns else "facts_restated")
    latest_date = F.max("as_of_date") if "as_of_date" in df.columns else lit(None)
    export = PublishedExport(
        export_dir,
        *published_df.agg(count("*"), coalesce(total, lit(0)), latest_date).first(),
    )
    log.info("Exported %s: %s", name, export)
    return export


def publish_all(
    warehouse: Warehouse, label: str | None = None, tables: TableSource | None = None
) -> dict[str, PublishedExport]:
    """Publish exports not yet completed for this run label, reading stored tables by default."""
    spark = warehouse.spark
    source = warehouse if tables is None else tables

    def is_pending(name: str) -> bool:
        file_system, marker = resolve_hadoop_path(
            spark, f"{warehouse.export_folder(name)}/_RUN_{label}"
        )
        return not (label and file_system.exists(marker))

    def publish_export(name: str) -> PublishedExport:
        transform, table = EXPORTS[name]
        return publish(transform(source[table]), warehouse, name, label)

    pending = list(filter(is_pending, EXPORTS))
    return dict(
        zip(
            pending,
            run_concurrently(
                spark, *(partial(publish_export, name) for name in pending)
            ),
        )
    )


def _promote_draft(spark: SparkSession, staging_dir: str, export_dir: str) -> None:
    file_system, export_path = resolve_hadoop_path(spark, export_dir)
    staging_path, backup_path = (
        resolve_hadoop_path(spark, location)[1]
        for location in (staging_dir, f"{staging_dir}-superseded")
    )
    file_system.mkdirs(export_path.getParent())
    if file_system.exists(export_path) and not file_system.rename(
        export_path, backup_path
    ):
        raise OSError(f"Could not set the edition at {export_dir} aside")
    if not file_system.rename(staging_path, export_path):
        file_system.rename(backup_path, export_path)
        raise OSError(f"Could not move the edition at {staging_dir} to {export_dir}")


def _with_score_changes(screen: DataFrame) -> DataFrame:
    """Add score changes. Range partitioning by ticker lets the window and output share a sort."""
    ticker_window = Window.partitionBy("ticker").orderBy("as_of_date", "cik")
    change = col("f_score") - lag("f_score").over(ticker_window)
    is_new_fiscal_year = col("fiscal_year_end") != lag("fiscal_year_end").over(
        ticker_window
    )
    reason = first_matching_label(
        {
            "No change": coalesce(change, lit(0)) == 0,
            "New annual report": is_new_fiscal_year,
        },
        "Revised data for same fiscal year",
    )
    changes_df = screen.select(
        "cik",
        *_screen_columns(),
        change.alias("f_score_change"),
        reason.alias("change_reason"),
    )
    return changes_df.orderBy("ticker", "as_of_date", "cik").drop("cik")


def _screen_columns() -> list[Column | str]:
    signals_available = col("f_score_signals_available")
    return [
        "ticker",
        col("company_name").alias("company"),
        coalesce("sector", lit(DEFAULT_SECTOR)).alias("sector"),
        "as_of_date",
        "fiscal_year_end",
        "f_score",
        signals_available.alias("signals_available"),
        (signals_available == len(SIGNALS)).alias("complete_score"),
        F.round("gross_margin", 4).alias("gross_margin"),
        F.round("operating_margin", 4).alias("operating_margin"),
        F.round("net_margin", 4).alias("net_margin"),
        F.round("free_cash_flow_margin", 4).alias("fcf_margin"),
        F.round("accruals_ratio", 4).alias("accruals_ratio"),
        F.round(col("total_debt") / BILLION, 2).alias("total_debt_b"),
        col("total_debt_source").alias("debt_source"),
        F.round("debt_to_equity", 2).alias("debt_to_equity"),
        F.round(col("revenue") / BILLION, 2).alias("revenue_b"),
        "net_income_basis",
    ]
