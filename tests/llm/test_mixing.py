import random
from collections import Counter

import pytest

from factvintage.llm.mixing import mix_sources
from tests.llm.corpus import collect_row_counts, table

SCHEMA = "doc_id long, text string, source string"

# With weights 5, 2, 1, 5, 2 and 9,000 words, "B" is capped first and "é" after redistribution.
SIZES = {"B": 100, "a": 5000, "z": 1000, "é": 1100, None: 1800}
TARGETS = {"B": 300, "a": 2160, "z": 1080, "é": 3300, None: 2160}


@pytest.fixture(scope="module")
def rows():
    rng, records = random.Random(4), []
    for source, size in SIZES.items():
        for _ in range(size // 20):
            split = rng.randrange(1, 20)
            records += [("w " * split, source), ("w\n" * (20 - split), source)]
    records = [(doc_id, *row) for doc_id, row in enumerate(records)]
    records[22:24] = records[20:22]
    return [*records[1:], (None, *records[0][1:]), (-1, None, "a"), (-2, " ", "z")]


@pytest.fixture(scope="module")
def mix(strained, rows):
    return mix_sources(table(strained, rows, SCHEMA), (5, 2, 1))


def test_sources_reach_their_capped_targets(mix, rows):
    usage = mix.usage().collect()
    assert Counter(row.doc_id for row in usage) == Counter(row[0] for row in rows)
    assert {row.source: row.source_size for row in usage} == SIZES
    assert {row.source: row.target for row in usage} == pytest.approx(TARGETS)
    for source, target in TARGETS.items():
        source_rows = [row for row in usage if row.source == source and row.size]
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=30)
        epochs = target // SIZES[source]
        assert {row.taken / row.size for row in source_rows} <= {
            epochs,
            min(epochs + 1, 3),
        }
    assert 9000 <= sum(row.taken for row in usage) < 9020


def test_documents_are_scheduled_by_finish_time(mix):
    schedule = mix.schedule.orderBy("position").collect()
    words_by_source = Counter()
    for entry in schedule:
        words_by_source[entry.source] += entry.size
        assert entry.finish == pytest.approx(
            words_by_source[entry.source] / TARGETS[entry.source]
        )
        assert entry.position == words_by_source.total()
    assert [entry.finish for entry in schedule] == sorted(
        entry.finish for entry in schedule
    )
    mixed_df = mix.documents()
    assert mixed_df.columns == mix.docs.columns
    actual_order = [(row.source, len(row.text.split())) for row in mixed_df.collect()]
    assert actual_order == [(entry.source, entry.size) for entry in schedule]


def test_result_is_independent_of_input_order(spark, mix, rows):
    reversed_mix = mix_sources(table(spark, rows[::-1], SCHEMA), (5, 2, 1))
    assert collect_row_counts(
        reversed_mix.usage(), "doc_id", "taken"
    ) == collect_row_counts(mix.usage(), "doc_id", "taken")


def test_named_weights_exclude_unlisted_sources_even_when_under_budget(spark):
    docs = table(
        spark, [(1, "a b", "x"), (2, "c", None), (3, "long " * 200_000, "y")], SCHEMA
    )
    usage = mix_sources(docs, {"x": 1, None: 1}).usage()
    actual = collect_row_counts(usage, "size", "target", "taken")
    assert actual.keys() == {(2, 6, 6), (1, 3, 3), (200_000, 0, 0)}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, [], SCHEMA), (1,)).usage().collect() == []
