"""Document fingerprints as bottom-k sketches: the ``k`` smallest distinct word shingle hashes.

A sketch is an ascending array of signed longs. A sketch with fewer than ``k`` hashes contains the
entire set, so its estimates are exact. Otherwise the relative error is about ``1 / sqrt(k)``.
Pass every function the ``k`` used to build the sketches. A null sketch yields null.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from factvintage.llm.words import hash_shingles, to_utf8_bytes

DEFAULT_K = 64

_LARGEST_HASH = 2**63 - 1


def compute_sketch(
    text: Column | str, k: int = DEFAULT_K, shingle_words: int = 5
) -> Column:
    """Compute a deterministic sketch of a text. It is empty if the text is null or has no words.

    A text shorter than ``shingle_words`` is treated as one shingle. Long texts are sketched in
    chunks, which are then merged.
    """

    def sketch_text(text: bytes) -> np.ndarray:
        bottom_k = np.empty(0, np.int64)
        for hashes in hash_shingles(text, shingle_words):
            merged = np.sort(np.concatenate([bottom_k, hashes.view(np.int64)]))
            bottom_k = merged[np.append(True, merged[1:] != merged[:-1])][:k].copy()
        return bottom_k

    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [sketch_text(text.as_py()) for text in texts], pa.list_(pa.int64())
        )

    return arrow_udf(sketch_batch, "array<long>")(to_utf8_bytes(text))


def merge(one: Column | str, other: Column | str, k: int = DEFAULT_K) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(sort_array(array_union(one, other)), 1, k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], sketch_col: str, k: int = DEFAULT_K
) -> DataFrame:
    """Merge the sketches in ``sketch_col``, grouped by ``keys``. Null sketches count as empty.

    Each task emits at most ``k`` hashes per key, so a key can have any number of sketches.
    """
    hashes = df.select(
        struct(*keys).alias("key"), explode_outer(sketch_col).alias("hash")
    )
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    bottom_k = hashes.distinct().withColumn("rank", rank).filter(col("rank") <= k)
    merged = bottom_k.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("hashes")
    )
    return merged.select("key.*", col("hashes").alias(sketch_col))


def estimate_distinct_shingles(sketch: Column | str, k: int = DEFAULT_K) -> Column:
    """Estimate the number of distinct shingles from the ``k``-th smallest hash."""
    covered_fraction = get(sketch, k - 1).cast("double") / 2.0**64 + 0.5
    return coalesce(
        try_divide(lit(k - 1), covered_fraction), array_size(sketch).cast("double")
    )


def resemblance(one: Column | str, other: Column | str, k: int = DEFAULT_K) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
    intersection_size = array_size(array_intersect(one, other))
    union_size = (
        _count_comparable_hashes(one, other, k)
        + _count_comparable_hashes(other, one, k)
        - intersection_size
    )
    return when(union_size == 0, 1.0).otherwise(intersection_size / union_size)


def containment(one: Column | str, other: Column | str, k: int = DEFAULT_K) -> Column:
    """Estimate the fraction of the first text's shingles that also occur in the second.

    Returns 1 if the first text is empty, and null if the second is so much longer that its
    sketch's hash range covers none of the first text's hashes.
    """
    fraction = try_divide(
        array_size(array_intersect(one, other)), _count_comparable_hashes(one, other, k)
    )
    return when(array_size(one) == 0, 1.0).otherwise(fraction)


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda one: lpad(F.hex(one), 16, "0")), "")
    )


def _count_comparable_hashes(one: Column | str, other: Column | str, k: int) -> Column:
    """Count the hashes in ``one`` that fall within the range fully covered by ``other``."""
    upper_bound = coalesce(get(other, k - 1), lit(_LARGEST_HASH))
    return array_size(F.filter(one, lambda value: value <= upper_bound))
