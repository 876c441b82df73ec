"""Entry points for build, merge and export jobs on a directory of input tables.

Each job takes the warehouse root as ``output``, which defaults to a scratch directory. To resume
an interrupted job, rerun it with the same ``output``. Builds also need the same run ID.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factvintage.analyses.lookups import DEFAULT_AS_OF_DATE
from factvintage.models.lineage import Lineage
from factvintage.models.screen import clip_to_last_month, build_monthly_screen
from factvintage.operators.changes import count_changes
from factvintage.plans import exports
from factvintage.plans.build import BuildOptions, build_from_documents, build_warehouse
from factvintage.session import set_aside
from factvintage.settings import DEFAULTS, Settings
from factvintage.sources.inputs import Inputs
from factvintage.sources.warehouse import Warehouse

# Default calendar end date for jobs that read past the last full load.
EXTENDED_CALENDAR_END = date(2026, 6, 30)

POINT_IN_TIME_SQL = """
    SELECT
        version_id, ticker, fact_versions.cik, company_name, sector, metric, period_grain,
        period_start, period_end, value, valid_from, valid_to, is_scale_error
    FROM fact_versions LEFT JOIN dim_company USING (ticker)
    WHERE valid_from <= :as_of_date AND (valid_to IS NULL OR valid_to > :as_of_date)
        AND (:ticker IS NULL OR ticker = :ticker)
"""

_TABLES_BY_TICKER = ()
_EDITION_SCHEMA = """
    edition int, export_name string, calendar_end date, row_count bigint, control_total bigint,
    latest_as_of_date date
"""


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: BuildOptions | None = None,
) -> DataFrame:
    """Build and test the full warehouse, and return the row count of each table."""
    return build_warehouse(
        Inputs(spark, data_dir), Warehouse(spark, output), options
    ).row_counts()


def warehouse_tests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: BuildOptions | None = None,
    must_pass: bool = False,
) -> DataFrame:
    """Build the warehouse and return the violation count of each integrity test.

    Column tests also run. All results and violating rows are stored in the audit layer.
    If ``must_pass`` is set, any violation raises ``DataTestError``.
    """
    tests = build_warehouse(
        Inputs(spark, data_dir), Warehouse(spark, output), options
    ).tests
    if must_pass:
        tests.require_pass()
    integrity_df = tests.results.filter(col("column_name") == "")
    return integrity_df.select(
        col("rule").alias("test_name"), "rows_checked", "violations"
    )


def documents_to_screen(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: BuildOptions | None = None,
) -> DataFrame:
    """Build, test and export a warehouse from downloaded documents, and return the screen."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    options = options or BuildOptions(Settings(calendar_end=EXTENDED_CALENDAR_END))
    build_result = build_from_documents(
        inputs["filer_documents"], inputs, warehouse, options
    )
    if build_result.skipped:
        build_result.tests.require_pass()
    return build_result.tables["screening_monthly"]


def export_screen_latest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the latest month-end screen as CSV."""
    spans = clip_to_last_month(
        Lineage.read(spark, data_dir, settings).named_spans, settings
    )
    df = exports.screen_latest(build_monthly_screen(spans, settings))
    exports.publish(df, Warehouse(spark, output), "screen_latest")
    return df


def export_screen_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish every company's monthly scores, with the reason for each change, as CSV."""
    df = exports.screen_history_from_spans(
        Lineage.read(spark, data_dir, settings).named_spans, settings
    )
    exports.publish(df, Warehouse(spark, output), "screen_history")
    return df


def export_restatements_by_metric(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish restatement counts by metric and type as CSV."""
    df = exports.restatements_by_metric(
        Lineage.read(spark, data_dir, settings).fact_versions
    )
    exports.publish(df, Warehouse(spark, output), "restatements_by_metric")
    return df


def _get_or_build_warehouse(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[Inputs, Warehouse]:
    """Return the inputs and the warehouse, building it unless a previous build completed."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    if "dim_date" not in warehouse or "test_results" not in warehouse:
        build_warehouse(inputs, warehouse, BuildOptions(run_id="initial"))
    return inputs, warehouse
