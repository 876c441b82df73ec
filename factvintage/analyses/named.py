"""Registry of standard read-only warehouse reports that can be run by name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc, row_number

from factvintage.analyses import coverage, lookups, rereports, restatements
from factvintage.models.lineage import Lineage
from factvintage.models.mapping import FACT_KEY_COLUMNS
from factvintage.operators.selection import sort_result
from factvintage.operators.skew import SkewSplit
from factvintage.sources.inputs import TableSource


class Analysis(NamedTuple):
    """Report definition: build function, input tables and sort order ('-' prefix for descending)."""

    build: Callable[..., DataFrame]
    tables: tuple[str, ...]
    order: tuple[str, ...] = ()
    is_ranking: bool = False


ANALYSES = {
    "as_of_lookup": Analysis(
        lookups.annual_figures_on,
        ("fact_versions",),
        ("ticker", "metric", "-period_end", "version_id"),
    ),
    "commercial_paper_check": Analysis(
        coverage.commercial_paper_patterns, ("fundamentals",), ("ticker", "pattern")
    ),
    "concept_switches": Analysis(
        restatements.tag_switch_effects,
        ("fact_versions",),
        ("-tag_switches", "-restatements", "metric"),
    ),
    "coverage_by_company": Analysis(
        coverage.latest_year_coverage, ("fundamentals", "dim_company"), ("ticker",)
    ),
    "largest_restatements": Analysis(
        rereports.changed_reports,
        ("mapped_facts",),
        ("-relative_change", "metric_fact_id"),
        is_ranking=True,
    ),
    "restatement_summary": Analysis(rereports.report_totals, ("mapped_facts",)),
    "restatements_by_metric": Analysis(
        rereports.changes_by_metric, ("mapped_facts",), ("-changed_values", "metric")
    ),
    "version_summary": Analysis(
        restatements.history_totals, ("fact_versions",), ("metric",)
    ),
}


def find_analysis(name: str) -> Analysis:
    """Look up an analysis by name, raising ``ValueError`` if it is unknown."""
    if name not in ANALYSES:
        raise ValueError(
            f"There is no analysis {name!r}; choose from {', '.join(ANALYSES)}"
        )
    return ANALYSES[name]


def run_analysis(
    name: str, tables: TableSource, rows: int | None = None, **parameters: object
) -> DataFrame:
    """Run an analysis and return its result in display order, limited to ``rows`` if given.

    Rankings with a row limit also get a 1-based ``position`` column.
    """
    analysis = find_analysis(name)
    result = analysis.build(
        *(_load_table(tables, table) for table in analysis.tables), **parameters
    )
    sort_keys = [_sort_key(column) for column in analysis.order]
    if not sort_keys:
        return result if rows is None else result.limit(rows)
    if rows is None:
        return sort_result(result, *sort_keys)
    top_rows = result.orderBy(*sort_keys).limit(rows)
    if not analysis.is_ranking:
        return top_rows
    position = row_number().over(Window.orderBy(*sort_keys)).alias("position")
    return top_rows.select(position, "*").orderBy("position")


def _load_table(tables: TableSource, name: str) -> DataFrame | SkewSplit:
    """Load a table, splitting ``mapped_facts`` by group size since analyses scan all rows per fact key."""
    if name != "mapped_facts":
        return tables[name]
    return (
        tables.reports
        if isinstance(tables, Lineage)
        else SkewSplit.measure(tables[name], FACT_KEY_COLUMNS)
    )


def _sort_key(column: str) -> Column:
    return desc(column.removeprefix("-")) if column.startswith("-") else asc(column)
