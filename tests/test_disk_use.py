"""Tests for the disk usage and shuffle behaviour of jobs. All rows are synthetic."""

import re
import time
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from factvintage.analyses import equivalence
from factvintage.analyses.lookups import lookup_as_of
from factvintage.models import strict
from factvintage.models.lineage import Lineage
from factvintage.operators.changes import RecomputeScope, count_changes
from factvintage.quality.rules import find_duplicate_keys
from factvintage.session import SHUFFLE_CLEANUP_SETTING, releasing_shuffles
from factvintage.sources.stored_table import StoredTable
from tests.builders import day, make_fact, make_df, make_inputs, collect_tuples
from tests.comparison import assert_same_rows

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), ["key"])


@pytest.fixture
def shuffled(capsys):
    def get_columns_per_shuffle(df):
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput.*?: (.*)", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    return get_columns_per_shuffle


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).glob("*/shuffle_*")
    }


def stored_bytes(df):
    return sum(
        Path(re.sub("^file:/+", "/", file)).stat().st_size for file in df.inputFiles()
    )


def test_hex_ids_compress_to_under_20_bytes_each(spark, table):
    stored_df = table.replace(spark.range(20_000).selectExpr("md5(string(id)) AS key"))
    assert stored_bytes(stored_df) < 20_000 * 20


def test_shuffle_files_are_cleaned_up_after_write(spark, table):
    existing_files = list_shuffle_files(spark)
    table.replace(spark.range(100).selectExpr("id AS key").repartition(3))
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files


def test_shuffle_cleanup_preserves_session_config(spark):
    session = spark.newSession()
    with releasing_shuffles(session):
        with releasing_shuffles(session):
            pass
        assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    session.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
    with releasing_shuffles(session):
        assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_reading_merge_actions_shuffles_values_once(strained, tmp_path, shuffled):
    table = StoredTable(strained, str(tmp_path / "table"), ["key"])
    table.replace(make_df(strained, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)]))
    table.upsert(make_df(strained, KEY_VALUE_SCHEMA, [("b", 3)]), "first")
    merged_df = table.read_with_actions("first")
    assert sum("value" in columns for columns in shuffled(merged_df)) == 1
    assert collect_tuples(merged_df) == [("a", 1, None), ("b", 3, "upserted")]
    table.upsert(make_df(strained, KEY_VALUE_SCHEMA, [("a", 4), ("b", 5)]), "second")
    assert collect_tuples(table.read_with_actions("first")) == [
        ("a", 4, None),
        ("b", 5, "upserted"),
    ]


def test_reusable_versions_are_stored_as_parquet_without_ids(spark):
    lineage = Lineage.of(
        make_inputs(spark, [make_fact(1, "2023-02-01"), make_fact(2, "2023-03-01")])
    )
    reusable_df = lineage.reusable_versions
    columns = {
        name
        for file in reusable_df.inputFiles()
        for name in pq.read_table(file).column_names
    }
    assert "value" in columns and not columns & {"version_id", "fact_key"}
    assert_same_rows(reusable_df, lineage.fact_versions.select(*reusable_df.columns))


def test_scope_filter_is_applied_before_merge_join(spark, table, capsys):
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1), ("c", 2)]))
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2), ("d", 1)]), "batch")
    scoped_df = table.read_scope(
        RecomputeScope.of(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), ["value"])
    )
    scoped_df.explain()
    last_join, first_join = re.findall(r"Join \[.*", capsys.readouterr().out)
    assert "_group" in first_join and "_group" not in last_join
    assert collect_tuples(scoped_df) == [("a", 1), ("d", 1)]


def test_duplicate_check_does_not_shuffle_unique_keys(spark, shuffled):
    assert (
        shuffled(
            find_duplicate_keys(
                spark.range(50).selectExpr("md5(string(id)) AS key"), ["key"]
            )
        )
        == []
    )


def test_hash_collisions_are_not_reported_as_duplicates(strained):
    keys_df = make_df(
        strained, "key array<int>", [([1, None],), ([None, 1],), ([2],), ([2],)]
    )
    assert keys_df.selectExpr("xxhash64(key)").distinct().count() == 2
    assert collect_tuples(find_duplicate_keys(keys_df, ["key"])) == [([2], 2)]


def test_changes_are_counted_without_shuffling_whole_rows(spark, shuffled):
    schema = "key string, a double, b double"
    nan = float("nan")
    before = [("x", 1.0, None), ("x", 1.0, None), ("x", nan, 0.0), (None, None, None)]
    after = [("x", None, 1.0), ("x", nan, -0.0), (None, None, None), ("y", 1.0, None)]
    counts_df = count_changes(
        make_df(spark, schema, before), make_df(spark, schema, after), "key"
    )
    assert not set.union(*shuffled(counts_df)) & {"a", "b"}
    assert collect_tuples(counts_df) == [
        (None, 1, 1, 0),
        ("x", 3, 2, 2),
        ("y", 0, 1, 0),
    ]


def test_versions_are_shuffled_once_for_exact_and_latest_period_lookups(
    strained, shuffled
):
    schema = """
        ticker string, metric string, period_grain string, period_end date, version_id string,
        value double, valid_from date, valid_to date, is_derived boolean, is_scale_error boolean
    """
    series_key = ("ACME", None, "annual")
    versions = [
        (*series_key, day(n), f"v{n}", 1.0, day(n + 5), None, False, False)
        for n in (0, 10)
    ]
    requests = [
        (n, *series_key, end, day(20)) for n, end in enumerate((day(0), None, day(1)))
    ]
    result_df = lookup_as_of(
        make_df(strained, "lookup_requests", requests),
        make_df(strained, schema, versions),
    )
    version_shuffles = [
        columns
        for columns in shuffled(result_df)
        if {"version_id", "valid_to"} <= columns
    ]
    assert len(version_shuffles) == 1 and "asked_period" not in version_shuffles[0]
    assert collect_tuples(result_df, "request_id", "version_id") == [
        (0, "v0"),
        (1, "v10"),
        (2, None),
    ]


def test_only_values_of_similar_magnitude_are_pair_candidates(spark):
    amounts = {"a": 100, "b": -100.001, "c": 100.002, "d": 5, "e": 900, "f": 0}
    inputs = make_inputs(
        spark, [make_fact(value, concept=tag) for tag, value in amounts.items()]
    )
    staged_df = Lineage.of(inputs).staged_facts
    with patch.object(
        equivalence, "_agreeing", wraps=equivalence._agreeing
    ) as pairing_spy:
        pairs_df = equivalence.compute_pair_agreement(
            staged_df, inputs["concept_map"], 0.0001
        )
    assert collect_tuples(pairing_spy.call_args.args[0], "concept") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert collect_tuples(pairs_df) == [("a", "c", False, 1, 1, 1)]


def test_strict_version_ids_are_computed_after_shuffles(strained, shuffled):
    lineage = Lineage.of(
        make_inputs(strained, [make_fact(1, "2023-02-01"), make_fact(2, "2023-03-01")])
    )
    versions_df = lineage.fact_versions
    staged_df = lineage.staged_facts
    with patch.object(strict, "set_aside", wraps=strict.set_aside) as materialize_spy:
        strict_df = strict.strict_fundamentals(
            versions_df, staged_df, lineage.concept_map, lineage.settings
        )
    assert not set.union(*shuffled(materialize_spy.call_args.args[0])) & {
        "version_id",
        "fact_key",
    }
    assert collect_tuples(strict_df, "version_id", "fact_key") == collect_tuples(
        versions_df, "version_id", "fact_key"
    )


def test_entity_names_are_extracted_without_shuffling_facts(spark, shuffled):
    names_df = Lineage.of(
        make_inputs(spark, [make_fact(), make_fact(concept="capex")])
    ).names_used
    assert not any("concept" in columns for columns in shuffled(names_df))
    assert collect_tuples(names_df, "entity_name") == [("Acme",)]


def test_excludes_entity_names_found_only_on_dropped_duplicates(spark):
    facts = [
        make_fact(frame="CY2022"),
        make_fact(entity_name="Dropped"),
        make_fact(concept="capex", entity_name=None),
        make_fact(filed_date="2023-05-01", entity_name="Later"),
    ]
    names_df = Lineage.of(make_inputs(spark, facts)).names_used
    assert collect_tuples(names_df, "entity_name") == [(None,), ("Acme",), ("Later",)]


def test_table_is_bucketed_only_when_read_can_prune_buckets(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"], "key")
    df = table.replace(spark.range(200).selectExpr("id AS key"))
    assert table.read_scope(RecomputeScope.of(df, ["key"])).count() == 200
    assert not list(tmp_path.glob("*.compaction.*"))
    assert collect_tuples(
        table.read_scope(RecomputeScope.of(df.filter("key = 7"), ["key"]))
    ) == [(7,)]
    assert list(tmp_path.glob("*.compaction.*"))


def test_band_join_finds_all_matches_with_limited_replication(spark):
    key_exprs = [f"id AS {name}" for name in equivalence._STATEMENT_KEY]
    stack_expr = "stack(2, 'a', exp(id / 77), 'b', exp(id / 77) * if(id % 2 = 0, 1.00009, 0.99991))"
    values_df = spark.range(1000).selectExpr(
        *key_exprs, f"{stack_expr} AS (concept, value)"
    )
    with patch.object(
        equivalence, "join_null_safe", wraps=equivalence.join_null_safe
    ) as join_spy:
        assert equivalence._agreeing(values_df, 0.0001).count() == 1000
    assert join_spy.call_args.args[1].count() < 1.5 * 2000


def test_q4_version_ids_are_computed_after_last_shuffle(strained, shuffled):
    facts = [
        make_fact(100),
        make_fact(70, "2022-11-01", period_end="2022-09-30", form="10-Q"),
    ]
    lineage = Lineage.of(make_inputs(strained, facts))
    q4_df = lineage.q4_derived_versions
    assert not any(
        "version_id" in name for columns in shuffled(q4_df) for name in columns
    )
    version_id_by_value = dict(
        collect_tuples(lineage.reusable_versions, "value", "version_id")
    )
    assert collect_tuples(
        q4_df, "value", "annual_version_id", "nine_month_version_id"
    ) == [(30, version_id_by_value[100], version_id_by_value[70])]
