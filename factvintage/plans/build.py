"""Full warehouse builds from CSV reference lists, raw facts and source documents."""

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from factvintage.models import annual, derived, dimensions, screen
from factvintage.models.fundamentals import build_fundamentals
from factvintage.models.lineage import Lineage
from factvintage.models.placement import (
    map_concepts_skew_aware,
    place,
    build_versions_skew_aware,
)
from factvintage.operators.joins import broadcast_if_small
from factvintage.operators.skew import SkewSplit
from factvintage.plans.calendar_end import resolve_calendar
from factvintage.plans.concurrency import submit
from factvintage.plans.exports import publish_all
from factvintage.quality.rules import Rule
from factvintage.quality.suite import (
    Outcome,
    TableCheck,
    check_table,
    record_checks,
    run_tests,
    table_rules,
)
from factvintage.session import materialize, set_aside
from factvintage.settings import DEFAULTS, Settings
from factvintage.sources.commits import new_label
from factvintage.sources.ingestion import load_documents
from factvintage.sources.inputs import TableSource
from factvintage.sources.reference_lists import LIST_KEYS, read_reference_lists
from factvintage.sources.validation import get_rejected_facts
from factvintage.sources.warehouse import LAYER_BY_TABLE, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildOptions:
    """Options for a warehouse build.

    Attributes:
        settings: Tolerance and calendar settings.
        run_id: Pass the id of an interrupted run to resume it, reusing its completed tables.
        stop_on_failure: Skip tables downstream of one that failed a data quality check.
        follow_data: End the calendar on the latest load date, overriding the settings.
    """

    settings: Settings = DEFAULTS
    run_id: str | None = None
    stop_on_failure: bool = False
    follow_data: bool = False

    @cached_property
    def label(self) -> str:
        """The commit label for this run's writes. Different settings count as a different run."""
        run_id = self.run_id or new_label()
        log.info("Building with run id %s", run_id)
        return f"{run_id}-{self.settings.digest}-{self.follow_data:d}"


@dataclass(frozen=True)
class BuildResult:
    """The stored tables, skipped table names and data quality results of a build."""

    tables: dict[str, DataFrame]
    skipped: tuple[str, ...]
    tests: Outcome

    def row_counts(self) -> DataFrame:
        """Return ``table_name``, ``layer`` and ``row_count`` for each table."""
        counts = (
            df.select(lit(name), lit(LAYER_BY_TABLE[name]), count("*"))
            for name, df in self.tables.items()
        )
        return reduce(DataFrame.union, counts).toDF("table_name", "layer", "row_count")


def load_reference_lists(directory: str, warehouse: Warehouse) -> Outcome:
    """Validate the three CSV reference lists and overwrite the stored tables only if all pass."""
    raw_lists = read_reference_lists(warehouse.spark, directory)
    reference_lists = {name: materialize(df) for name, df in raw_lists.items()}
    outcome = run_tests(warehouse, reference_lists)
    if outcome.passed:
        for name, df in reference_lists.items():
            warehouse.table(name).replace(df)
    return outcome


def build_warehouse(
    inputs: TableSource, warehouse: Warehouse, options: BuildOptions | None = None
) -> BuildResult:
    """Build and validate all tables from ``raw_facts`` and the three reference lists.

    Facts already ingested into the warehouse by a merge or a stream are also included.
    """
    return _BuildRun(inputs, warehouse, options or BuildOptions()).run()


def build_from_documents(
    documents: DataFrame,
    reference_lists: TableSource,
    warehouse: Warehouse,
    options: BuildOptions | None = None,
) -> BuildResult:
    """Load the documents, build and validate the warehouse, and publish the exports."""
    options = options or BuildOptions()
    if not warehouse.table("raw_facts").holds(options.label):
        load_documents(
            documents, reference_lists["concept_map"], warehouse, options.label
        )
    inputs = {
        "raw_facts": warehouse.full_load(warehouse),
        **{n: reference_lists[n] for n in LIST_KEYS},
    }
    result = build_warehouse(inputs, warehouse, options)
    if not result.skipped:
        publish_all(warehouse, options.label)
    return result


class _BuildRun:
    """A single build run. Tables are built from stored upstream tables, so it can resume at any.

    Each table build and each table's quality checks run in their own thread and wait on their
    dependencies, so Spark processes independent tables concurrently.
    """

    def __init__(
        self, inputs: TableSource, warehouse: Warehouse, options: BuildOptions
    ):
        self.full_load = warehouse.full_load(inputs)
        position = warehouse.position()
        raw_facts = self.full_load
        if any(position):
            raw_facts = raw_facts.unionByName(warehouse.arrivals(until=position))
        self.inputs = {
            "raw_facts": raw_facts,
            **{name: inputs[name] for name in LIST_KEYS},
        }
        self.warehouse = warehouse
        self.settings = resolve_calendar(
            raw_facts, options.settings, options.follow_data
        )
        self.label = position.marking(options.label)
        self.stop_on_failure = options.stop_on_failure
        self.tables: dict[str, Future[DataFrame | None]] = {}
        self.checks: dict[str, Future[TableCheck | None]] = {}
        self._spans: DataFrame | None = None
        self._spans_lock = Lock()

    def steps(self) -> list[tuple]:
        """Return a ``(name, build_fn, *dependencies)`` tuple per table, in dependency order."""
        return [
            *((name, partial(self.inputs.__getitem__, name)) for name in LIST_KEYS),
            ("staged_facts", self._staged_facts, "predecessor_ciks"),
            ("mapped_facts", self._mapped_facts, "staged_facts", "concept_map"),
            ("fact_versions", self._fact_versions, "mapped_facts"),
            (
                "q4_derived_versions",
                derived.fourth_quarters,
                "fact_versions",
                "concept_map",
            ),
            ("dim_date", self._dim_date),
            ("dim_company", self._dim_company, "staged_facts", "company_universe"),
            (
                "fundamentals",
                build_fundamentals,
                "fact_versions",
                "q4_derived_versions",
            ),
            ("annual_fundamentals_monthly", self._annual_monthly, "fundamentals"),
            (
                "screening_monthly",
                self._screening_monthly,
                "fundamentals",
                "dim_company",
            ),
        ]

    def run(self) -> BuildResult:
        steps = self.steps()
        rules = table_rules(self.settings)
        with ThreadPoolExecutor(2 * len(steps)) as pool:
            submit_task = partial(submit, pool, self.warehouse.spark)
            quarantine_future = submit_task(
                self._store, "rejected_facts", self._rejected_facts
            )
            for name, *build_args in steps:
                self.tables[name] = submit_task(self._store, name, *build_args)
                if name in rules:
                    self.checks[name] = submit_task(self._check, name, rules[name])
        quarantine_future.result()
        built_tables = self._finished(self.tables)
        checks = [
            future.result()
            for name, future in self.checks.items()
            if name in built_tables
        ]
        skipped = tuple(name for name in self.tables if name not in built_tables)
        return BuildResult(built_tables, skipped, record_checks(self.warehouse, checks))

    def _store(
        self, name: str, build_fn: Callable[..., DataFrame], *dependencies: str
    ) -> DataFrame | None:
        if any(self._blocks(dependency) for dependency in dependencies):
            log.warning("Skipping %s: it depends on a table that failed a test", name)
            return None
        table = self.warehouse.table(name)
        if table.holds(self.label):
            return table.read()
        return table.replace(
            build_fn(*self._finished(dependencies).values()), self.label
        )

    def _check(self, name: str, rules: Sequence[Rule]) -> TableCheck | None:
        df = self.tables[name].result()
        if df is None:
            return None
        parents = self._finished(rule.parent for rule in rules if rule.parent)
        checked, violations = check_table(name, df, rules, parents)
        return TableCheck(checked, materialize(violations))

    def _blocks(self, name: str) -> bool:
        if self.tables[name].result() is None:
            return True
        must_pass_checks = self.stop_on_failure and name in self.checks
        return must_pass_checks and not self.checks[name].result().violations.isEmpty()

    def _finished(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Wait for the named tables and return those that were not skipped."""
        return {
            name: df for name in names if (df := self.tables[name].result()) is not None
        }

    @cached_property
    def _lineage(self) -> Lineage:
        return Lineage.of(self.inputs, self.settings)

    def _rejected_facts(self) -> DataFrame:
        return get_rejected_facts(self.full_load)

    def _staged_facts(self, _predecessors: DataFrame) -> DataFrame:
        return self._lineage.staged_facts

    def _mapped_facts(self, staged: DataFrame, concept_map: DataFrame) -> DataFrame:
        return map_concepts_skew_aware(
            self._place(staged), broadcast_if_small(concept_map)
        ).union()

    def _fact_versions(self, mapped: DataFrame) -> DataFrame:
        return build_versions_skew_aware(self._place(mapped), self.settings).union()

    def _place(self, facts: DataFrame) -> SkewSplit:
        return place(facts, self._lineage.hot_ciks, self._lineage.work_rows)

    def _dim_date(self) -> DataFrame:
        return dimensions.build_date_dimension(self.warehouse.spark, self.settings)

    def _dim_company(self, staged: DataFrame, universe: DataFrame) -> DataFrame:
        return dimensions.build_company_dimension(
            dimensions.names_used(staged), universe
        )

    def _annual_monthly(self, fundamentals: DataFrame) -> DataFrame:
        return annual.build_monthly_annuals(
            self._year_spans(fundamentals), self.settings
        )

    def _screening_monthly(
        self, fundamentals: DataFrame, companies: DataFrame
    ) -> DataFrame:
        spans = screen.screen_spans(
            self._year_spans(fundamentals), fundamentals.count()
        )
        return screen.build_monthly_screen(
            screen.with_company(spans, companies), self.settings
        )

    def _year_spans(self, fundamentals: DataFrame) -> DataFrame:
        """Return the year spans shared by both monthly tables, computing them on first use."""
        with self._spans_lock:
            if self._spans is None:
                self._spans = set_aside(
                    annual.build_year_spans_from_stored(fundamentals, self.settings)
                )
        return self._spans
