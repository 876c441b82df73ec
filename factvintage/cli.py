"""Load, build, test, maintain and query a point-in-time warehouse.

The exit code is 1 if a data test finds a violation, and 2 if an input is missing.
"""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from factvintage.analyses.named import ANALYSES, run_analysis
from factvintage.analyses.tags import find_matching_tags
from factvintage.catalog import QUERIES
from factvintage.plans import build, exports, incremental
from factvintage.plans.calendar_end import resolve_calendar
from factvintage.quality.known_answers import KnownAnswer, wrong_answers
from factvintage.quality.suite import DataTestError, run_tests
from factvintage.session import build_session
from factvintage.settings import DEFAULTS, Settings
from factvintage.sources import documents, ingestion
from factvintage.sources.commits import new_label
from factvintage.sources.inputs import Inputs
from factvintage.sources.reference_lists import read_reference_lists
from factvintage.sources.warehouse import Warehouse
from factvintage.streaming.intake import watch_folder
from factvintage.streaming.sink import Sink

log = logging.getLogger(__name__)

_MERGES = {
    "staged_facts": incremental.StagedFactsMerge,
    "fact_versions": incremental.FactVersionsMerge,
    "fundamentals": incremental.FundamentalsMerge,
    "screening_monthly": incremental.ScreenRefresh,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(build_session(config=dict(args.conf)), args)
    except DataTestError as error:
        log.error("%s", error)
        return 1
    except FileNotFoundError as error:
        log.error("%s", error)
        return 2
    return 0


def _load_lists(spark: SparkSession, args: Namespace) -> None:
    """Load and test the three CSV reference lists."""
    build.load_reference_lists(
        args.lists, Warehouse(spark, args.warehouse)
    ).require_pass()


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of JSON documents into the raw table."""
    warehouse = Warehouse(spark, args.warehouse)
    documents_df = documents.read_document_folder(spark, args.documents)
    concept_map = warehouse["concept_map"]
    if args.keep_others:
        actions_df = ingestion.refresh_registrants(
            documents_df, concept_map, warehouse, new_label()
        )
        actions_df.groupBy("action").count().show()
    else:
        print(ingestion.load_documents(documents_df, concept_map, warehouse))


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Stream new JSON documents from a folder into the raw history, ingesting each once."""
    sink = Sink(Warehouse(spark, args.warehouse), args.interval)
    watch_folder(args.documents, sink.warehouse["concept_map"], sink).awaitTermination()


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build and test all tables from raw facts and reference lists."""
    warehouse = Warehouse(spark, args.warehouse)
    inputs = Inputs(spark, args.inputs) if args.inputs else warehouse
    result = build.build_warehouse(inputs, warehouse, _build_options(args))
    result.row_counts().show(truncate=False)
    result.tests.require_pass()


def _run(spark: SparkSession, args: Namespace) -> None:
    """Build, test and export a warehouse from JSON documents and CSV reference lists."""
    result = build.build_from_documents(
        documents.read_document_folder(spark, args.documents),
        read_reference_lists(spark, args.lists),
        Warehouse(spark, args.warehouse),
        _build_options(args),
    )
    result.row_counts().show(truncate=False)
    result.tests.require_pass()


def _test(spark: SparkSession, args: Namespace) -> None:
    """Run the data tests on the stored tables."""
    outcome = run_tests(
        Warehouse(spark, args.warehouse), settings=_build_settings(args)
    )
    outcome.results.orderBy("table_name", "rule").show(
        outcome.results.count(), truncate=False
    )
    outcome.require_pass()


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Validate the stored tables against manually computed expected values."""
    known_answers = [
        KnownAnswer(**entry) for entry in json.loads(args.answers.read_text())
    ]
    mismatches = wrong_answers(
        Warehouse(spark, args.warehouse), known_answers
    ).collect()
    if mismatches:
        raise DataTestError(f"Wrong answers: {[row.asDict() for row in mismatches]}")


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update one or all tables from the raw history and an optional new batch."""
    warehouse = Warehouse(spark, args.warehouse)
    inputs = Inputs(spark, args.inputs) if args.inputs else warehouse
    settings = _build_settings(args)
    follow_data = args.calendar_end is None
    if args.batch:
        warehouse.receive(spark.read.parquet(args.batch))
    if not args.table:
        incremental.update_warehouse(
            inputs, warehouse, settings, follow_data
        ).require_pass()
        return
    if args.table == "screening_monthly":
        history_df = warehouse.full_load(inputs).unionByName(warehouse.arrivals())
        settings = resolve_calendar(history_df, settings, follow_data)
    job = _MERGES[args.table](inputs, warehouse, settings)
    job.table.change_log(job.catch_up()).groupBy("merge_action").count().show()


def _export(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's CSV files."""
    for name, export in exports.publish_all(Warehouse(spark, args.warehouse)).items():
        print(f"{name}: {export.rows} rows in {export.path}")


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the stored tables."""
    result_df = Warehouse(spark, args.warehouse).sql(args.query, args.parameters)
    result_df.show(args.rows, truncate=False)


def _analysis(spark: SparkSession, args: Namespace) -> None:
    """Run a named analysis on the stored tables."""
    warehouse = Warehouse(spark, args.warehouse)
    report_df = run_analysis(args.name, warehouse, args.rows, **args.parameters)
    report_df.show(args.rows, truncate=False)


def _discover_tags(spark: SparkSession, args: Namespace) -> None:
    """Search JSON documents for tags, and show their latest annual values."""
    matching_tags_df = find_matching_tags(
        documents.parse_documents(
            documents.read_document_folder(spark, args.documents)
        ),
        read_reference_lists(spark, args.lists)["concept_map"],
        args.pattern,
        args.since,
        [ticker.upper() for ticker in args.tickers],
    )
    matching_tags_df.orderBy("ticker", "concept", "unit").show(
        args.rows, truncate=False
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a folder of input tables."""
    query = QUERIES[args.name]
    result_df = query(
        spark, args.inputs, **_parse_date_parameters(query, args.parameters)
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)


def _parse_date_parameters(query: Callable[..., DataFrame], parameters: dict) -> dict:
    """Parse the query's date-annotated parameters from ISO strings, as JSON has no date type."""
    annotations = inspect.get_annotations(query)
    return {
        name: (
            date.fromisoformat(value)
            if annotations.get(name) in (date, date | None)
            else value
        )
        for name, value in parameters.items()
    }


def _build_settings(args: Namespace) -> Settings:
    return Settings(
        tolerance=args.tolerance,
        scale_log_tolerance=args.scale_log_tolerance,
        calendar_end=args.calendar_end or DEFAULTS.calendar_end,
    )


def _build_options(args: Namespace) -> build.BuildOptions:
    return build.BuildOptions(
        _build_settings(args),
        args.run_id,
        args.stop_on_failure,
        follow_data=args.calendar_end is None,
    )


def _parse_date_or_latest(text: str) -> date | None:
    return None if text == "latest" else date.fromisoformat(text)


_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--documents": {"required": True, "help": "folder of JSON documents"},
    "--lists": {"required": True, "help": "folder of the three CSV reference lists"},
    "--inputs": {
        "help": "folder of Parquet input tables; by default the warehouse's own"
    },
    "--tolerance": {"type": float, "default": DEFAULTS.tolerance},
    "--scale-log-tolerance": {"type": float, "default": DEFAULTS.scale_log_tolerance},
    "--calendar-end": {
        "type": _parse_date_or_latest,
        "help": "a day, or 'latest' load (the default)",
    },
    "--run-id": {"help": "repeat the id of a stopped run to resume it"},
    "--stop-on-failure": {
        "action": "store_true",
        "help": "skip what depends on a failed test",
    },
    "--keep-others": {
        "action": "store_true",
        "help": "replace only the documents' registrants",
    },
    "--interval": {"help": "keep running at this interval, such as '5 minutes'"},
    "--answers": {
        "required": True,
        "type": Path,
        "help": "JSON file of a list of known answers",
    },
    "--table": {"choices": _MERGES, "help": "maintain only this table; by default all"},
    "--batch": {"help": "Parquet file or folder of newly arrived facts"},
    "--pattern": {"required": True, "help": "regular expression to find in tag names"},
    "--since": {
        "default": "2020-01-01",
        "help": "leave out tags last used before this day",
    },
    "--tickers": {"nargs": "+", "default": [], "help": "by default all"},
    "--parameters": {"type": json.loads, "default": {}, "help": "as a JSON object"},
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "--save": {
        "help": "write all rows to this new Parquet folder instead of showing some"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="factvintage", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda setting: setting.split("=", 1),
        metavar="KEY=VALUE",
        help="a Spark setting; it overrides the recommended one",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    settings_flags = ("--tolerance", "--scale-log-tolerance", "--calendar-end")
    build_flags = (*settings_flags, "--run-id", "--stop-on-failure")
    search_flags = ("--pattern", "--since", "--tickers", "--rows")
    add_command("run", _run, "--documents", "--lists", "--warehouse", *build_flags)
    add_command("load-lists", _load_lists, "--lists", "--warehouse")
    add_command("ingest", _ingest, "--documents", "--warehouse", "--keep-others")
    add_command("watch", _watch, "--documents", "--warehouse", "--interval")
    add_command("build", _build, "--warehouse", "--inputs", *build_flags)
    add_command("test", _test, "--warehouse", *settings_flags)
    add_command("verify", _verify, "--answers", "--warehouse")
    add_command(
        "merge",
        _merge,
        "--table",
        "--batch",
        "--warehouse",
        "--inputs",
        *settings_flags,
    )
    add_command("export", _export, "--warehouse")
    add_command("sql", _sql, "--warehouse", "--parameters", "--rows").add_argument(
        "query"
    )
    add_command(
        "discover-tags", _discover_tags, "--documents", "--lists", *search_flags
    )
    analysis_parser = add_command(
        "analysis", _analysis, "--warehouse", "--parameters", "--rows"
    )
    analysis_parser.add_argument("name", choices=ANALYSES)
    query_parser = add_command("query", _query, "--parameters", "--rows", "--save")
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--inputs", required=True, help="folder of Parquet input tables"
    )
    return parser
