"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Packing needs no shuffle. A few hundred chunks are enough to fill sequences almost completely, so
each task packs its own partition in groups of that size, and token ids never cross the network.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, islice, pairwise
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from factvintage.llm.batches import split_batches
from factvintage.llm.tokens import BatchEncoder

_INTEGER_FIELDS = ("doc_id", "row_id", "start", "length", "doc_tokens")
_CHUNK_TYPE = pa.struct(
    {
        **dict.fromkeys(_INTEGER_FIELDS, "int64"),
        "ids": "binary",
        "sequence_id": "int64",
        "offset": "int64",
    }
)
_ENCODE_BYTES = 16 << 20
_CHUNKS_PER_BATCH = 1024
_SEQUENCES_PER_TASK = 1 << 33


class TokenChunk(NamedTuple):
    """Consecutive token ids from one document, stored as little-endian uint32 values."""

    doc_id: int | None
    row_id: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 1024,
    end_id: int = 0,
    group_size: int = 384,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack into sequences of ``capacity`` tokens.

    Returns one row per ``TokenChunk``, with its ``sequence_id`` and ``offset`` in that sequence.
    Each document is split into as many full-length chunks as possible, then at most one half-length
    chunk and a remainder. Shorter chunks are packed in groups of ``group_size``. Sequence ids are
    unique but not consecutive and, like ``row_id``, depend on the input partitioning.

    Null or empty text produces only ``end_id``. Rows with null or duplicate ids are packed normally
    and distinguished by ``row_id``. The tokenizer file is read once and broadcast.
    """
    if capacity < 1 or group_size < 1:
        raise ValueError("capacity and group_size must be at least 1")
    tokenizer_definition = Path(tokenizer_file).read_text("utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers retain broadcast values between tasks, so the encoder and its cache are reused.
        worker_cache = tokenizer_broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = BatchEncoder(worker_cache["definition"])
        chunks = _tokenize_into_chunks(
            batches, worker_cache["encoder"], capacity, end_id
        )
        rows = _assign_sequence_offsets(_pack_sequences(chunks, capacity, group_size))
        while batch_rows := list(islice(rows, _CHUNKS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, _CHUNK_TYPE))

    texts = docs.select(
        "doc_id",
        monotonically_increasing_id().alias("row_id"),
        coalesce("text", lit("")).alias("text"),
    )
    return texts.mapInArrow(pack_partition, from_arrow_schema(pa.schema(_CHUNK_TYPE)))


def build_padded_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids`` padded to ``capacity`` and chunk ``lengths``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "parts"
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks)
    lengths = col("parts.length")
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), lengths.alias("lengths")
    )


def balance_bins(
    lengths: Sequence[int], n_bins: int
) -> list[tuple[int, tuple[int, ...]]]:
    """Balance items across bins and return ``(load, item indices)`` pairs by descending load.

    Each item starts as its own partition. The two partitions with the largest load spread are
    repeatedly merged, pairing the most loaded bins of one with the least loaded of the other.
    Empty bins are omitted.
    """
    heap = [
        (-length, index, [(length, (index,))]) for index, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        left_split = n_bins - len(right)
        right_split = n_bins - len(left)
        bin_pairs = zip(left[left_split:], reversed(right[right_split:]))
        merged = (
            left[:left_split]
            + right[:right_split]
            + [(a + b, x + y) for (a, x), (b, y) in bin_pairs]
        )
        merged.sort(key=itemgetter(0), reverse=True)
        min_load = merged[-1][0] if len(merged) == n_bins else 0
        heapq.heappush(heap, (min_load - merged[0][0], tiebreaker, merged))
    return heap[0][2] if heap else []


def pack_bins(lengths: Sequence[int], capacity: int) -> list[tuple[int, ...]]:
    """Pack items, increasing the bin count from its lower bound until no bin exceeds ``capacity``."""
    if max(lengths, default=0) > capacity:
        raise ValueError("An item is longer than a window")
    for n_bins in count(max(1, -(-sum(lengths) // capacity))):
        bins = balance_bins(lengths, n_bins)
        if all(load <= capacity for load, _ in bins):
            return [indices for _, indices in bins]


def _tokenize_into_chunks(
    batches: Iterable[pa.RecordBatch], encoder: BatchEncoder, capacity: int, end_id: int
) -> Iterator[TokenChunk]:
    for batch in split_batches(batches, _ENCODE_BYTES):
        row_keys = zip(batch["doc_id"].to_pylist(), batch["row_id"].to_pylist())
        for row_key, text_ids in zip(row_keys, encoder.encode(batch["text"])):
            ids = np.append(text_ids, np.array([end_id], "<u4"))
            remainder_start = len(ids) - len(ids) % capacity
            boundaries = {
                *range(0, remainder_start + 1, capacity),
                min(remainder_start + capacity // 2, len(ids)),
            }
            for start, end in pairwise(sorted(boundaries | {len(ids)})):
                yield TokenChunk(
                    *row_key, start, end - start, len(ids), ids[start:end].tobytes()
                )


def _pack_sequences(
    chunks: Iterable[TokenChunk], capacity: int, group_size: int
) -> Iterator[list[TokenChunk]]:
    def pack_group(group: list[TokenChunk]) -> Iterator[list[TokenChunk]]:
        for indices in pack_bins([chunk.length for chunk in group], capacity):
            yield [group[index] for index in sorted(indices)]

    group = []
    for chunk in chunks:
        if chunk.length == capacity:
            yield [chunk]
            continue
        group.append(chunk)
        if len(group) == group_size:
            yield from pack_group(group)
            group = []
    yield from pack_group(group)


def _assign_sequence_offsets(sequences: Iterable[list[TokenChunk]]) -> Iterator[tuple]:
    first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
    for sequence_id, chunks in enumerate(sequences, first_id):
        offset = 0
        for chunk in chunks:
            yield (*chunk, sequence_id, offset)
            offset += chunk.length
