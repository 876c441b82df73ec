"""Tests for the skew-handling operators against pure Python reference results."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from factvintage.operators.changes import RecomputeScope, diff_rows
from factvintage.operators.distributions import (
    compute_medians,
    cumulative_share,
    compute_value_distribution,
)
from factvintage.operators.joins import fits_broadcast, lookup_join
from factvintage.operators.sequences import with_neighbours
from factvintage.operators.skew import SkewSplit, flag_groups, find_hot_keys
from tests.builders import make_df, sort_tuples, collect_tuples

SCHEMA = "key string, id int, value double"
_rng = random.Random(3)
ROWS = [
    (
        _rng.choice(("hot", None, f"key-{_rng.randrange(30)}")),
        row_id,
        _rng.choice((None, 0.0, *(float(_rng.randrange(150)) for _ in range(4)))),
    )
    for row_id in _rng.sample(range(900), 600)
]


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def groups():
    rows_by_key = defaultdict(list)
    for key, row_id, value in sorted(ROWS, key=lambda row: row[1]):
        rows_by_key[key].append((row_id, value))
    return rows_by_key


def test_only_keys_exceeding_partition_size_are_hot(spark, strained):
    assert set(find_hot_keys(make_df(strained, SCHEMA, ROWS), col("key"))) == {
        "hot",
        None,
    }
    assert find_hot_keys(make_df(spark, SCHEMA, ROWS), col("key")) == []
    assert find_hot_keys(make_df(strained, SCHEMA, []), col("key")) == []


def test_lag_lead_and_row_number_are_correct_across_slices(session):
    expected = []
    for key, group_rows in groups().items():
        padded = [None, *(value for _, value in group_rows), None]
        for row_number, (row_id, value) in enumerate(group_rows, 1):
            expected.append(
                (
                    key,
                    row_id,
                    value,
                    row_number,
                    padded[row_number - 1],
                    padded[row_number + 1],
                )
            )
    split = SkewSplit.measure(make_df(session, SCHEMA, ROWS), ["key"])
    assert collect_tuples(
        with_neighbours(split, ["key"], ["id"], "value")
    ) == sort_tuples(expected)


def test_medians_and_percentiles_are_exact(session):
    non_null_values = {
        key: [v for _, v in group_rows if v is not None]
        for key, group_rows in groups().items()
    }
    distribution_df = compute_value_distribution(
        make_df(session, SCHEMA, ROWS), ["key"]
    )
    assert dict(collect_tuples(compute_medians(distribution_df, ["key"]))) == {
        key: statistics.median(values)
        for key, values in non_null_values.items()
        if values
    }
    assert collect_tuples(
        distribution_df.select("key", "value", cumulative_share())
    ) == sort_tuples(
        (key, value, sum(other <= value for other in values) / len(values))
        for key, values in non_null_values.items()
        for value in set(values)
    )


def test_flag_propagates_to_all_rows_in_group(strained):
    flagged_keys = {key for key, row_id, _ in ROWS if row_id < 20}
    result_df = flag_groups(
        make_df(strained, SCHEMA, ROWS), ["key"], "flag", col("id") < 20, ["id"]
    )
    assert collect_tuples(result_df) == sort_tuples(
        (*row, row[0] in flagged_keys) for row in ROWS
    )


def test_broadcast_and_salted_lookup_joins_return_same_rows(session, strained):
    names = {"hot": "large", "key-1": "small", "absent": "unused"}
    lookup_df = make_df(session, "key string, name string", names.items())
    assert fits_broadcast(lookup_df) == (session is not strained)
    joined_df = lookup_join(
        make_df(session, SCHEMA, ROWS), lookup_df, ["key"], spread_by=["id"]
    )
    assert collect_tuples(joined_df) == sort_tuples(
        (*row, names.get(row[0])) for row in ROWS
    )


def test_recompute_scopes_select_whole_groups(session):
    key_scope = RecomputeScope.of(
        make_df(session, "key string", [(None,), ("key-2",), ("key-2",)]), ["key"]
    )
    id_scope = RecomputeScope.of(make_df(session, "id int", [(ROWS[0][1],)]), ["id"])
    assert collect_tuples(
        (key_scope | id_scope).select(make_df(session, SCHEMA, ROWS))
    ) == sort_tuples(row for row in ROWS if row[0] in (None, "key-2") or row == ROWS[0])


def test_diff_rows_treats_nulls_as_equal(spark):
    stored_df = make_df(spark, SCHEMA, [(None, 1, None), ("b", 2, 2.0), ("c", 3, 3.0)])
    new_df = make_df(spark, SCHEMA, [(None, 1, None), ("b", 2, None), ("d", 4, 4.0)])
    assert collect_tuples(diff_rows(stored_df, new_df, ["key"])) == [
        ("b", 2, None, "updated"),
        ("c", 3, 3.0, "deleted"),
        ("d", 4, 4.0, "inserted"),
    ]
