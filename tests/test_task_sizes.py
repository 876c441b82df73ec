"""Tests that task sizes stay bounded as the input grows. All companies and values are synthetic."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from factvintage.analyses import tags
from factvintage.models.annual import build_year_spans_from_stored
from factvintage.models.lineage import Lineage
from factvintage.models.queries import annual_fundamentals_monthly
from factvintage.operators.skew import TASK_ROWS_SETTING
from factvintage.quality import history
from factvintage.quality.raw_facts import find_conflicting_duplicates
from tests.builders import make_fact, write_inputs, make_df, make_inputs, collect_tuples

TASK_ROWS = 20
FACTS = [make_fact(ticker=f"T{cik}", cik=f"{cik:010d}") for cik in range(600)]


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, str(TASK_ROWS))
    return session


def partition_sizes(rows):
    return [size for _, size in rows.groupBy(spark_partition_id()).count().collect()]


def test_partition_count_scales_with_fact_count(small_tasks):
    sizes = partition_sizes(Lineage.of(make_inputs(small_tasks, FACTS)).fact_versions)
    assert sum(sizes) == len(FACTS) and max(sizes) < 2 * TASK_ROWS


def test_partition_count_scales_with_draft_map_count(small_tasks):
    drafts = [
        (name, tag, "revenue", priority, "USD", "duration")
        for name in ("one", "two")
        for priority, tag in enumerate(("revenue", name))
    ]
    lineage = Lineage.of(make_inputs(small_tasks, FACTS[:300]))
    with patch.object(
        tags, "counts_by_metric", wraps=tags.counts_by_metric
    ) as counts_spy:
        tags.compute_draft_map_impact(
            lineage, make_df(small_tasks, "concept_map_drafts", drafts)
        )
    sizes = partition_sizes(counts_spy.call_args.args[0])
    assert sum(sizes) == 900 and sum(sizes) / len(sizes) < 1.5 * TASK_ROWS


def test_duplicates_are_compared_in_bounded_partitions(small_tasks, capsys):
    duplicated_facts = [*FACTS, *({**row, "value": 1.0} for row in FACTS)]
    conflicts_df = find_conflicting_duplicates(
        make_df(small_tasks, "raw_facts", duplicated_facts)
    )
    conflicts_df.explain()
    assert "Aggregate" not in capsys.readouterr().out.partition("Exchange")[2]
    sizes = partition_sizes(conflicts_df)
    assert sum(sizes) == len(FACTS) and max(sizes) < 2 * TASK_ROWS


def test_annual_fundamentals_sort_partitions_are_sized_by_monthly_row_count(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "600")
    stored_df = annual_fundamentals_monthly(session, write_inputs(tmp_path, FACTS))
    sizes = [pq.read_table(file).num_rows for file in stored_df.inputFiles()]
    assert sum(sizes) == 23 * len(FACTS) and max(sizes) < 2 * 600


def test_year_and_screen_span_partition_counts_scale_with_company_count(small_tasks):
    lineage = Lineage.of(make_inputs(small_tasks, FACTS))
    years_df = build_year_spans_from_stored(lineage.reusable_versions, lineage.settings)
    for sizes in map(partition_sizes, (years_df, lineage.screen_spans)):
        assert sum(sizes) == len(FACTS) and max(sizes) < 2 * TASK_ROWS


@pytest.mark.parametrize(
    "doubtful", [history.possibly_broken, history.possibly_ambiguous]
)
def test_timeline_check_partition_count_scales_with_version_count(
    small_tasks, doubtful
):
    versions_df = small_tasks.range(600).selectExpr(
        "string(id % 599) AS fact_key",
        "1 AS version_number",
        "true AS is_current",
        "DATE '2020-01-01' AS valid_from",
        "date(NULL) AS valid_to",
    )
    with patch.object(
        history, "suspect_rows", wraps=history.suspect_rows
    ) as suspect_rows_spy:
        assert collect_tuples(doubtful(versions_df), "fact_key") == [("0",), ("0",)]
    assert suspect_rows_spy.call_args.args[2].rdd.getNumPartitions() >= 600 / TASK_ROWS
