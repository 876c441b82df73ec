import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from factvintage.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_simhash_components,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    brute_force_components,
    min_ids_by_label,
    table,
    words,
)


def reference_simhash(text):
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(s), 42).intdigest() for s in shingles], np.uint64
    )
    bits = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def are_close(one, other):
    return ((one ^ other) % 2**64).bit_count() <= 3


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, "Shout It Out", "shout  it\nout", "É a b", "é a b"]
    texts += [" ".join(words(rng, 120_000)), *["a copy of a copy"] * 250]
    for _ in range(6):
        tokens = words(rng, 400)
        for _ in range(15):
            tokens[rng.randrange(400)] = "edit"
            texts.append(" ".join(tokens))
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (0, texts[0]),
        (1, "same id"),
        (None, "one"),
        (None, "no id at all"),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    labels = brute_force_components(fingerprints, are_close)
    assert len(set(labels)) < len(set(fingerprints)) - 20
    return list(zip(ids, fingerprints, min_ids_by_label(ids, labels), labels))


def test_components_match_brute_force(spark, rows, expected):
    result_df = find_simhash_components(table(spark, rows))
    assert collect_row_counts(result_df, *result_df.columns) == Counter(
        row[:3] for row in expected
    )


def test_keeps_one_row_per_component(spark, rows, expected):
    docs = table(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_row_counts(deduped_df, "doc_id") == Counter(
        row[:1] for row in {row[2:] for row in expected}
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(3)
    variable_bits = rng.sample(range(63), 26)
    bit_samples = [rng.sample(variable_bits, 4) for _ in range(150)]
    fingerprints = sorted(
        {sum(1 << bit for bit in bits) - 2**63 for bits in bit_samples}
    )
    nodes = spark.createDataFrame(
        [(value,) for value in fingerprints], "node long"
    ).cache()
    edges = set(map(frozenset, find_hamming_edges(nodes, 3, bucket_size=12).collect()))
    actual = brute_force_components(
        fingerprints, lambda *pair: frozenset(pair) in edges
    )
    assert actual == brute_force_components(fingerprints, are_close)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
