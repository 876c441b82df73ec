import math
from collections import Counter

import numpy as np

from factvintage.llm.embeddings import find_embedding_components, find_nearby_blocks
from tests.llm.corpus import (
    collect_row_counts,
    brute_force_components,
    min_ids_by_label,
    table,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vector(vector):
    if (
        vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    ):
        return [x / math.hypot(*vector) for x in vector]
    return None


def are_linked(one, other):
    (a, label), (b, other_label) = one, other
    comparable = (
        one is not other and a and b and label is not None and label == other_label
    )
    return bool(comparable) and len(a) == len(b) and np.dot(a, b) >= 0.93


def brute_force_dedup(rows):
    items = [(normalize_vector(vector), label) for _, vector, label in rows]
    ids = [row[0] for row in rows]
    degrees = [sum(are_linked(item, other) for other in items) for item in items]
    components = min_ids_by_label(ids, brute_force_components(items, are_linked))
    return Counter(
        (i, n, c, i is not None and i == c) for i, n, c in zip(ids, degrees, components)
    )


def test_degrees_and_components_match_brute_force_across_blocks(strained):
    rng = np.random.default_rng(10)
    vectors = [(rng.normal(size=6).tolist(), n % 2) for n in range(500)]
    vectors += [((np.ones(40) + rng.normal(0, 0.3, 40)).tolist(), 0) for _ in range(60)]
    vectors += [([1.0, 2.0], 1)] * 250 + [
        ([1e300, 2e300], 1),
        ([1.0, 2.0], None),
        ([1.0, 2.0], 7),
    ]
    for invalid_vector in (
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ):
        vectors += [(invalid_vector, 1)] * 2
    rows = [
        (int(n), *vector) for n, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    rows += [rows[0], rows[-1], (rows[1][0], [2.0, 4.1], 1)]
    rows += [(None, [1.0, 2.1], 1), (None, [1.0], 1)]
    result_df = find_embedding_components(table(strained, rows, SCHEMA), block_size=16)
    assert collect_row_counts(result_df, *result_df.columns) == brute_force_dedup(rows)


def test_recursion_within_block_finds_all_edges(spark):
    angles = np.random.default_rng(11).uniform(0, 2 * math.pi, 900).tolist()
    rows = [
        (n, [math.cos(angle), math.sin(angle)], 0) for n, angle in enumerate(angles)
    ]
    adjacency = np.cos(np.subtract.outer(angles, angles)) >= 0.93
    actual = (
        find_embedding_components(table(spark, rows, SCHEMA))
        .orderBy("vec_id")
        .collect()
    )
    assert [row.n_links for row in actual] == (adjacency.sum(axis=1) - 1).tolist()


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(12)
    at_threshold = np.outer(rng.uniform(1, 9, 300), [0.93, math.sqrt(1 - 0.93**2)])
    vectors = (
        np.vstack([[1, 0], at_threshold, -at_threshold]).astype(np.float32).tolist()
    )
    rows = [
        (n, vector, 0)
        for n, vector in enumerate([*vectors, [math.inf, 1.0], [1.0, None]])
    ]
    result_df = find_embedding_components(
        table(spark, rows, SCHEMA.replace("double", "float"))
    )
    assert collect_row_counts(result_df, *result_df.columns) == brute_force_dedup(rows)


def test_distant_blocks_are_never_paired(spark):
    blocks_df = spark.range(100).selectExpr(
        "0L AS space",
        "id AS address",
        "array(id + 0D) AS low",
        "array(id + 0.9D) AS high",
    )
    pairs = collect_row_counts(
        find_nearby_blocks(blocks_df, 100, epsilon=0.5), "one", "other"
    )
    assert pairs == Counter((a, b) for a in range(100) for b in (a, a + 1) if b < 100)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_components(table(spark, [], SCHEMA)).collect() == []
