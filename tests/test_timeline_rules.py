import json
import random
from datetime import date

import pytest

from factvintage.operators.skew import SkewSplit
from factvintage.quality.history import (
    find_ambiguous_windows,
    possibly_ambiguous,
    possibly_broken,
    build_timeline_rules,
)
from factvintage.quality.rules import find_violations
from tests.builders import make_df, collect_tuples

SCHEMA = """
    row_id int, fact_key string, version_number int, valid_from date, valid_to date,
    is_current boolean
"""
JANUARY, MARCH, MAY = (date(2020, month, 1) for month in (1, 3, 5))
VERSIONS = [
    (1, "sound", 1, JANUARY, MARCH, False),
    (2, "sound", 2, MARCH, None, True),
    (3, "two current", 1, JANUARY, MARCH, True),
    (4, "two current", 2, MARCH, None, True),
    (5, "none current, gap", 1, JANUARY, MARCH, False),
    (6, "none current, gap", 2, MAY, None, None),
    (7, "misnumbered", 2, JANUARY, None, True),
]


def violations(spark, small_facts):
    rules = build_timeline_rules("row_id", small_facts)
    return find_violations(spark.createDataFrame(VERSIONS, SCHEMA), rules, {})


@pytest.mark.parametrize("small_facts", [True, False])
def test_each_violation_is_reported_once(strained, small_facts):
    violation_rows = violations(strained, small_facts).collect()
    assert sorted(
        (row.rule, json.loads(row.found)["fact_key"]) for row in violation_rows
    ) == [
        ("contiguous", "misnumbered"),
        ("contiguous", "none current, gap"),
        ("one_current", "none current, gap"),
        ("one_current", "two current"),
    ]


def test_small_facts_are_shuffled_once_for_both_rules(spark, capsys):
    violations(spark, small_facts=True).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_prefilters_exclude_valid_facts_without_using_row_ids(spark):
    history = make_df(spark, SCHEMA, VERSIONS)
    assert collect_tuples(possibly_broken(history), "row_id") == [
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]
    assert possibly_ambiguous(history).isEmpty()


def test_hash_collision_does_not_hide_invalid_facts(spark):
    colliding_rows = [
        (1, [7, None], 1, JANUARY, MARCH, False),
        (2, [None, 7], 2, MARCH, None, True),
    ]
    history = make_df(spark, SCHEMA.replace("string", "array<int>"), colliding_rows)
    assert history.selectExpr("xxhash64(fact_key)").distinct().count() == 1
    assert possibly_broken(history).count() == 2


def test_prefiltering_preserves_all_violations(strained):
    # Start from valid histories and inject synthetic corruption.
    rng = random.Random(7)
    days = (JANUARY, MARCH, MAY, None)
    rows = []
    for fact_id in range(400):
        for valid_row in VERSIONS[:2] if fact_id % 2 else [(0, "", 1, MAY, None, True)]:
            fields = zip(
                (str(fact_id), *valid_row[2:]),
                (("0", None), (1, 2, None), days, days, (0, 1)),
            )
            key, version_number, start, end, is_current = (
                rng.choice(replacements) if rng.random() < 0.15 else original
                for original, replacements in fields
            )
            rows.append((len(rows), key, version_number, start, end, bool(is_current)))
    history = make_df(strained, SCHEMA, rows)
    baseline, prefiltered = (
        collect_tuples(
            find_violations(
                history, build_timeline_rules("row_id", True, use_prefilter), {}
            )
        )
        for use_prefilter in (False, True)
    )
    assert baseline and prefiltered == baseline
    baseline, prefiltered = (
        collect_tuples(find_ambiguous_windows(SkewSplit(df), "row_id"))
        for df in (history, possibly_ambiguous(history))
    )
    assert baseline and prefiltered == baseline
