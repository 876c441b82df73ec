from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from factvintage.operators.changes import RecomputeScope
from factvintage.session import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    get_shared_folder,
)
from factvintage.sources import stored_table
from factvintage.sources.stored_table import StoredTable
from tests.builders import make_df, collect_tuples


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, "key string, value int", pairs)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), ["key"])


def test_failed_write_preserves_previous_snapshot(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    stored_df = table.replace(rows(("a", 1), ("b", 2)))
    with pytest.raises(SparkRuntimeException):
        table.replace(stored_df.filter(assert_true(col("value") < 2).isNull()))
    assert collect_tuples(table.read()) == [("a", 1), ("b", 2)]
    table.replace(rows(("c", 3)))
    assert collect_tuples(table.read()) == [("c", 3)]
    assert collect_tuples(stored_df) == [("a", 1), ("b", 2)]


def test_append_is_idempotent_per_label(table, rows):
    for label in ("first", "second", "first"):
        table.append(rows((label, 1)), label)
    assert collect_tuples(table.read()) == [("first", 1), ("second", 1)]
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "../elsewhere")


def test_upsert_replaces_all_rows_with_matching_keys(table, rows):
    table.replace(rows(("a", 1), ("a", 2), (None, 3), ("b", 4)))
    table.upsert(rows(("a", 5), (None, 6), (None, 6)), "batch")
    assert collect_tuples(table.read()) == [(None, 6), (None, 6), ("a", 5), ("b", 4)]
    assert collect_tuples(table.read(before="batch")) == [
        (None, 3),
        ("a", 1),
        ("a", 2),
        ("b", 4),
    ]


def test_replace_scope_logs_only_changed_rows(table, rows):
    table.replace(rows(("same", 1), ("changed", 2), ("gone", 3), ("outside", 4)))
    new_df = rows(("same", 1), ("changed", 5), ("new", 6))
    table.replace_scope(
        RecomputeScope.of(new_df.union(rows(("gone", 0))), ["key"]), new_df, "batch"
    )
    assert collect_tuples(table.read()) == [
        ("changed", 5),
        ("new", 6),
        ("outside", 4),
        ("same", 1),
    ]
    assert collect_tuples(table.change_log("batch")) == [
        ("changed", 5, "updated"),
        ("gone", 3, "deleted"),
        ("new", 6, "inserted"),
    ]


def test_compaction_preserves_rows_and_labels(table, rows, monkeypatch):
    monkeypatch.setattr(stored_table, "BATCHES_PER_COMPACTION", 2)
    for batch_id in (0, 1, 2, 3, 1):
        table.upsert(
            rows(("shared", batch_id), (f"own-{batch_id}", batch_id)),
            f"batch-{batch_id}",
        )
    assert list(Path(table.location).glob("*.compaction.*"))
    reopened = StoredTable(table.spark, table.location, table.keys)
    assert collect_tuples(reopened.read()) == [
        *((f"own-{n}", n) for n in range(4)),
        ("shared", 3),
    ]


def test_appends_are_compacted_into_buckets(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(stored_table, "BATCHES_PER_COMPACTION", 1)
    table = StoredTable(spark, str(tmp_path / "table"), company="key")
    for batch_id in (0, 1, 2, 0):
        table.append(
            rows(*((f"key-{n}", batch_id) for n in range(40))), f"batch-{batch_id}"
        )
    scope = RecomputeScope.of(rows(("key-7", 0)), ["key"])
    assert collect_tuples(table.read_scope(scope)) == [
        ("key-7", 0),
        ("key-7", 1),
        ("key-7", 2),
    ]
    assert table.read_buckets(scope.buckets).count() < table.read().count() / 2 == 60


def test_scratch_folder_is_created_in_configured_checkpoint_directory(spark, tmp_path):
    get_shared_folder(spark)
    conf = {CHECKPOINT_SETTING: str(tmp_path)}
    stub_session = SimpleNamespace(
        conf=conf, sparkContext=spark.sparkContext, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert Path(create_scratch_folder(stub_session)).parent == tmp_path


def test_cluster_requires_shared_checkpoint_directory():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
