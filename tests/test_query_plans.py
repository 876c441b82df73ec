"""Tests for the physical plan properties that determine performance at scale."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from factvintage.analyses.queries import as_of_lookup, tag_pair_agreement
from factvintage.models import lineage as lineage_module
from factvintage.models.lineage import Lineage
from factvintage.models.queries import (
    annual_fundamentals_monthly,
    trailing_year_versions,
)
from factvintage.operators import selection
from factvintage.operators.intervals import split_at_changes
from factvintage.plans.queries import export_screen_history
from tests.builders import make_fact, write_inputs, collect_tuples
from tests.comparison import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_non_skewed_companies_need_one_shuffle_through_year_spans(
    spark, sample_dir, plan_of
):
    lineage = Lineage.read(spark, sample_dir)
    assert plan_of(lineage.fact_versions).count("Exchange hashpartitioning") == 1
    assert plan_of(lineage.year_spans).count("Exchange hashpartitioning") == 1
    scores_plan = plan_of(lineage.monthly_scores)
    assert scores_plan.count("Exchange hashpartitioning") == 2
    for unscalable_op in ("Cartesian", "NestedLoop", "Python", "SinglePartition"):
        assert unscalable_op not in scores_plan


def test_scores_and_company_names_share_one_fact_scan(spark, sample_dir, plan_of):
    screen_df = Lineage.read(spark, sample_dir).screening_monthly
    screen_df.toArrow()
    final_plan = plan_of(screen_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \S*entity_name", final_plan)) == 1
    assert re.search(
        r"ReusedExchange .* hashpartitioning\(cik#\d+, period_end", final_plan
    )


@pytest.mark.parametrize("table", ["daily_reports"])
def test_hot_key_facts_are_deduplicated_before_each_shuffle(
    spark, strained, awkward_dir, plan_of, table
):
    hot_ciks = Lineage.read(strained, awkward_dir).hot_ciks
    assert "0000000001" in hot_ciks
    lineage = replace(Lineage.read(spark, awkward_dir), hot_ciks=hot_ciks)
    plan = re.sub(r"#\d+", "", plan_of(lineage[table]))
    assert set(re.findall(r"WindowGroupLimit \[(.*?)\].*, Partial", plan)) == {
        "cik, concept, unit, period_start, period_end, accession_number",
        "cik, metric, period_start, period_end, accession_number",
        "cik, metric, period_start, period_end, filed_date",
    }


def test_validation_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    Lineage.read(spark, sample_dir).staged_facts.explain("formatted")
    assert "In(form, [10-K,10-K/A,10-Q,10-Q/A])" in capsys.readouterr().out


def test_concept_map_too_large_for_pushdown_returns_same_rows(
    spark, awkward_dir, monkeypatch
):
    pushdown_df = Lineage.read(spark, awkward_dir).fact_versions
    monkeypatch.setattr(lineage_module, "_SHORT_LIST", 1)
    assert_same_rows(Lineage.read(spark, awkward_dir).fact_versions, pushdown_df)


def test_as_of_lookup_scans_only_tickers_of_one_cik(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(selection, "materialize", lambda df: df)
    facts = [
        make_fact(1, "2023-01-10", ticker="B"),
        make_fact(2, "2023-02-10", ticker="A"),
        make_fact(ticker="OTHER", cik="0000000011"),
    ]
    result_df = as_of_lookup(spark, write_inputs(tmp_path, facts), ticker="A")
    result_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*In\(ticker, \[(A,B|B,A)]", capsys.readouterr().out
    )
    assert collect_tuples(result_df, "value", "version_number") == [(2, 2)]


def test_trailing_years_reuse_materialized_quarters(spark, awkward_dir, plan_of):
    plan = plan_of(trailing_year_versions(spark, awkward_dir))
    assert plan.count("Scan ExistingRDD") == 4 and "Window" not in plan


def test_splitting_long_timeline_does_not_collect_boundaries_into_array(spark, plan_of):
    intervals_df = spark.range(20_000).selectExpr(
        "1 AS key",
        "date_from_unix_date(int(id)) AS valid_from",
        "date_from_unix_date(int(id) + 2) AS valid_to",
    )
    segments_df = split_at_changes(intervals_df, ["key"])
    assert "collect_" not in plan_of(segments_df)
    assert segments_df.filter("datediff(valid_to, valid_from) = 1").count() == 40_000


def test_tag_pairs_use_partial_aggregation_without_collecting_arrays(
    spark, awkward_dir, plan_of
):
    plan = plan_of(tag_pair_agreement(spark, awkward_dir))
    assert "partial_count" in plan
    for unscalable_op in ("collect_", "Cartesian", "NestedLoop"):
        assert unscalable_op not in plan


def test_history_export_is_sorted_without_shuffle_after_explode(
    strained, awkward_dir, plan_of
):
    history_df = export_screen_history(strained, awkward_dir)
    post_explode_plan, _, pre_explode_plan = plan_of(history_df).partition(
        "Generate explode"
    )
    assert (
        post_explode_plan.count("Exchange"),
        pre_explode_plan.count("Exchange"),
    ) == (0, 1)
    sort_keys = [(row.ticker, row.as_of_date) for row in history_df.collect()]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_annual_fundamentals_monthly_files_are_sorted_by_month(spark, awkward_dir):
    files = annual_fundamentals_monthly(spark, awkward_dir).inputFiles()
    months_per_file = [pq.read_table(file)["as_of_date"].to_pylist() for file in files]
    assert any(months_per_file) and months_per_file == list(
        map(sorted, months_per_file)
    )
