import random

import pytest
from pyspark.sql.functions import array, collect_list, reduce

from factvintage.llm import sketches
from tests.llm.corpus import table, words

K = 256


def collect_estimates(spark, pairs):
    pairs_df = table(spark, pairs, "a string, b string")
    sketches_df = pairs_df.select(
        *(sketches.compute_sketch(name, K).alias(name) for name in "ab")
    )
    metrics = (sketches.resemblance, sketches.containment)
    distinct_count = sketches.estimate_distinct_shingles("a", K)
    return sketches_df.select(
        *(metric("a", "b", K) for metric in metrics), distinct_count
    ).collect()


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    cases = {
        (None, ""): (1, 1, 0),
        ("", "a"): (0, 1, 0),
        ("a", None): (0, 0, 1),
        ("a b", "a\n b"): (1, 1, 1),
        ("a b c d e f", "a b c d e f g h"): (0.5, 1, 2),
        ("x " * 1000, "x x x x x y"): (0.5, 1, 1),
    }
    assert collect_estimates(spark, cases) == list(cases.values())
    assert collect_estimates(spark, []) == []


def test_estimates_are_within_sampling_error_for_long_texts(spark):
    tokens = words(random.Random(8), 150_000)
    ((resemblance, containment, distinct_count),) = collect_estimates(
        spark, [(" ".join(tokens[:100_000]), " ".join(tokens[25_000:]))]
    )
    assert (resemblance, containment) == pytest.approx((0.5, 0.75), abs=0.1)
    assert distinct_count == pytest.approx(100_000, rel=0.2)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    tokens = words(random.Random(9), 90_000)
    chunks = [
        (1, " ".join(tokens[start : start + 30_004]))
        for start in range(0, 90_000, 30_000)
    ]
    docs = table(spark, [*chunks, chunks[0], (2, " ".join(tokens)), (None, None)])
    sketches_df = docs.withColumn("sketch", sketches.compute_sketch("text")).cache()
    merged = dict(sketches.merge_sketches(sketches_df, ["doc_id"], "sketch").collect())
    assert (
        merged[1] == merged[2]
        and len(merged[1]) == sketches.DEFAULT_K
        and merged[None] == []
    )
    chunk_sketches_df = sketches_df.filter("doc_id = 1").agg(
        collect_list("sketch").alias("parts")
    )
    pairwise_merged = reduce(
        "parts", array().cast("array<long>"), lambda a, b: sketches.merge(a, b)
    )
    actual = chunk_sketches_df.select(sketches.sketch_to_hex(pairwise_merged)).first()[
        0
    ]
    assert actual == "".join(f"{value % 2**64:016x}" for value in merged[2])
