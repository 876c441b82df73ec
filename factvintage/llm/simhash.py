"""Near-duplicate detection with SimHash, using pigeonhole blocking to find candidate pairs.

When split into ``b`` blocks, two fingerprints that differ in at most ``d`` bits match on at least
``b - d`` blocks (Manku, Jain and Das Sarma, 2007). Fingerprints are therefore bucketed by each
combination of that many blocks, and Hamming distances are computed only within buckets.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, explode, lit, struct

from factvintage.llm.batches import rebatch_by_group
from factvintage.llm.components import LINK_SCHEMA, contract_edges, with_component_ids
from factvintage.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    join_with_skew_handling,
    materialize,
)
from factvintage.llm.words import hash_shingles, to_utf8_bytes

_BUCKET_KEY = ["mask", "masked"]


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text, as a signed long.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lowercased
    first. Returns zero if the text is null or has no words.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return arrow_udf(simhash_batch, "long")(to_utf8_bytes(text))


def find_simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, transitively.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Null and empty texts have fingerprint zero and are matched like any other. Rows that share an
    id are each evaluated on their own text. ``bucket_size`` limits the number of fingerprints
    compared in one bucket and does not affect the result.
    """
    assignments = _assign_components(docs, shingle_words, max_distance, bucket_size)
    return assignments.select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Keep one row, with all its columns, per component of ``find_simhash_components``.

    The row with the smallest id is kept, with ties broken by text hash. Among rows with the same
    id and text, an arbitrary one is kept.
    """
    assignments = _assign_components(docs, shingle_words, max_distance, bucket_size)
    candidates = assignments.filter(col("doc_id").eqNullSafe(col("component_id")))
    representatives = candidates.groupBy("root").agg(
        F.min(struct(*DOCUMENT_KEY)).alias("key")
    )
    keyed_docs = docs.select(*document_key(), struct("*").alias("row"))
    keyed_docs = keyed_docs.dropDuplicates(list(DOCUMENT_KEY))
    return keyed_docs.join(representatives.select("key.*"), list(DOCUMENT_KEY)).select(
        "row.*"
    )


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node``.

    The edges yield the same connected components as all pairs within ``max_distance`` would.
    Buckets with more than ``bucket_size`` fingerprints are split by applying the pigeonhole
    principle to their unmasked bits, until all fit. This terminates because a few unmasked bits
    allow only a few distinct fingerprints.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    capacity = min(max(bucket_size, 2**max_distance), 2**62)
    initial_masks = array(
        *(lit(mask).cast("long") for mask in _refine_mask(0, max_distance, 3))
    )
    members = _assign_buckets(nodes, initial_masks)
    candidates = None
    while True:
        bucket_counts = members.groupBy(*_BUCKET_KEY).agg(count("*").alias("n_rows"))
        shared_buckets = materialize(bucket_counts.filter(col("n_rows") > 1))
        oversized_buckets = shared_buckets.filter(col("n_rows") > capacity)
        within_capacity = join_with_skew_handling(
            members, shared_buckets, _BUCKET_KEY
        ).filter(col("n_rows") <= capacity)
        candidates = (
            within_capacity
            if candidates is None
            else candidates.unionByName(within_capacity)
        )
        if oversized_buckets.isEmpty():
            break
        overflow = join_with_skew_handling(members, oversized_buckets, _BUCKET_KEY)
        members = materialize(
            _assign_buckets(overflow, _split_masks("mask", max_distance))
        )
    buckets = (
        candidates.select(*_BUCKET_KEY, "node")
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
    )
    return buckets.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), LINK_SCHEMA
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each row's key and component. Fingerprints are deduplicated before the search."""
    fingerprint = simhash("text", shingle_words).alias("node")
    hashed_docs = materialize(
        docs.select(col("doc_id").cast("long"), *document_key(), fingerprint)
    )
    nodes = materialize(
        hashed_docs.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
        )
    )
    components = with_component_ids(
        nodes, find_hamming_edges(nodes, max_distance, bucket_size)
    )
    return join_with_skew_handling(hashed_docs, components, ["node"])


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in hash_shingles(text.lower(), shingle_words):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _refine_mask(mask: int, max_distance: int, n_matching: int) -> list[int]:
    """Extend a mask by each combination of ``n_matching`` unmasked blocks, as signed longs."""
    unmasked_bits = [bit for bit in range(64) if not mask >> bit & 1]
    blocks = np.array_split(
        np.array(unmasked_bits, np.int64), max_distance + n_matching
    )
    block_masks = [sum(1 << bit for bit in block.tolist()) for block in blocks]
    refined_masks = {
        (mask | sum(selected)) % 2**64
        for selected in combinations(block_masks, n_matching)
    }
    return np.array(sorted(refined_masks), np.uint64).view(np.int64).tolist()


def _split_masks(mask_col: str, max_distance: int) -> Column:
    def refine_batch(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined_masks = [
            _refine_mask(mask, max_distance, 1)
            for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined_masks, pa.list_(pa.int64())).take(encoded.indices)

    return arrow_udf(refine_batch, "array<long>")(mask_col)


def _assign_buckets(nodes: DataFrame, masks: Column) -> DataFrame:
    members = nodes.select("node", explode(masks).alias("mask"))
    return members.withColumn("masked", col("node").bitwiseAND(col("mask")))


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within sorted buckets, vectorized across buckets per row offset."""

    def find_matching_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch, bucket_ids in rebatch_by_group(batches, _BUCKET_KEY):
            nodes = batch["node"].to_numpy()
            bucket_ends = np.searchsorted(bucket_ids, bucket_ids, "right")
            indices, offset = np.arange(len(nodes)), 1
            while len(indices := indices[indices + offset < bucket_ends[indices]]):
                left = nodes[indices]
                right = nodes[indices + offset]
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                yield left[is_match], right[is_match]
                offset += 1

    return contract_edges(find_matching_pairs())
