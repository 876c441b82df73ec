"""Substring deduplication: remove long passages that occur in an earlier document.

Recompression assigns each window of words an anchor symbol, which identical windows share.
Consecutive windows with the same anchor form a *segment*, and only segments are shuffled: about one
per twenty words. An anchor shared by two documents marks a candidate duplicate. Candidates are
verified by word digests: in one step if an earlier document contains the whole segment, and
otherwise window by window.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, count, struct

from factvintage.llm.batches import is_run_start, split_batches
from factvintage.llm.recompression import compute_window_anchors
from factvintage.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    flag_later_duplicates,
    join_with_skew_handling,
    materialize,
    with_fields,
)
from factvintage.llm.words import to_utf8_bytes

_KEY = list(DOCUMENT_KEY)
_SEGMENT_SCHEMA = (
    "doc_rank long, text_hash long, start long, end long, anchor long, digest long"
)
_REMOVAL_RESULT_SCHEMA = "text binary, n_words long, n_removed long, spans array<struct<start:long,end:long>>"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_words": "int64",
        "n_removed": "int64",
        "spans": pa.list_(_SPAN_TYPE),
    }
)
_WORD_WITH_SPACE = re.compile(rb"(?:\A\s+)?\S+\s*")


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, keep_layout: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns every row with its ``text`` deduplicated, and adds ``n_words``, ``n_removed`` and
    ``removed_spans`` (half-open ranges of word positions). Windows are matched against the original
    input. Retained words keep their trailing whitespace; if ``keep_layout`` is false, they are
    joined with single spaces.

    Null texts become empty, and no words are removed from texts shorter than the window. Duplicates
    within a document, or between rows that share an id, are kept. Null ids sort last.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    # Repartition once so that both joins against the texts reuse the same shuffle.
    partitioned_docs = docs.select(
        *document_key(), struct("*").alias("row")
    ).repartition(*_KEY)
    segments = _find_shared_segments(docs, window)
    unresolved = segments.filter(col("has_variants") & ~col("is_later"))
    windows = flag_later_duplicates(
        _expand_to_windows(partitioned_docs, unresolved, window),
        ["digest", "anchor"],
        ["doc_rank"],
    )
    duplicates = segments.drop("has_variants").unionByName(windows).filter("is_later")
    spans = duplicates.groupBy(*_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    deduplicated = partitioned_docs.join(spans, _KEY, "left").select(
        "row", _remove_spans(keep_layout).alias("cut")
    )
    output_fields = {
        "text": col("cut.text").cast("string"),
        "n_words": col("cut.n_words"),
        "n_removed": col("cut.n_removed"),
        "removed_spans": col("cut.spans"),
    }
    return deduplicated.select(with_fields("row", output_fields)).select("row.*")


class _TokenizedBatch:
    """The words of a batch of documents, indexed consecutively across the batch."""

    def __init__(self, batch: pa.RecordBatch):
        words_per_doc = [text.split() for text in batch["text"].to_pylist()]
        self.words = list(chain.from_iterable(words_per_doc))
        self.bounds = np.cumsum([0, *map(len, words_per_doc)])
        self._keys = batch.select(_KEY)
        self._spaced = b" ".join([b"", *self.words, b""])
        self._gaps = np.flatnonzero(np.frombuffer(self._spaced, np.uint8) == ord(" "))

    def stretches(
        self, start: np.ndarray, end: np.ndarray, anchors: np.ndarray
    ) -> pa.RecordBatch:
        """Build one segment row per word range, with its digest and position in the document."""
        doc_indices = np.searchsorted(self.bounds, start, "right") - 1
        byte_slices = map(slice, self._gaps[start].tolist(), self._gaps[end].tolist())
        digests = map(
            xxhash.xxh3_64_intdigest, map(self._spaced.__getitem__, byte_slices)
        )
        columns = {
            **{name: self._keys[name].take(doc_indices) for name in _KEY},
            "start": start - self.bounds[doc_indices],
            "end": end - self.bounds[doc_indices],
            "anchor": anchors.view(np.int64),
            "digest": np.fromiter(digests, np.uint64, len(doc_indices)).view(np.int64),
        }
        return pa.record_batch(columns)


def _find_shared_segments(docs: DataFrame, window: int) -> DataFrame:
    """Find segments whose anchor is in multiple documents; ``is_later`` flags exact duplicates."""
    texts = docs.select(*document_key(), to_utf8_bytes("text").alias("text"))
    segments = materialize(
        texts.mapInArrow(partial(_extract_segments, window=window), _SEGMENT_SCHEMA)
    )
    anchor_stats = segments.groupBy("anchor").agg(
        count("*").alias("n_rows"),
        (F.min("doc_rank") < F.max("doc_rank")).alias("is_shared"),
        (F.min("digest") < F.max("digest")).alias("has_variants"),
    )
    shared_anchors = materialize(anchor_stats.filter("is_shared").drop("is_shared"))
    candidates = join_with_skew_handling(segments, shared_anchors, ["anchor"]).drop(
        "n_rows"
    )
    return materialize(
        flag_later_duplicates(candidates, ["digest", "anchor"], ["doc_rank"])
    )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for tokenized in map(_TokenizedBatch, split_batches(batches)):
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, tokenized.words),
            np.uint64,
            len(tokenized.words),
        )
        document_ends = np.repeat(tokenized.bounds[1:], np.diff(tokenized.bounds))
        starts = np.flatnonzero(np.arange(len(hashes)) + window <= document_ends)
        if len(starts):
            anchors = compute_window_anchors(hashes, window)[starts]
            is_first = is_run_start(anchors, document_ends[starts])
            is_last = np.roll(is_first, -1)
            yield tokenized.stretches(
                starts[is_first], starts[is_last] + window, anchors[is_first]
            )


def _expand_to_windows(
    partitioned_docs: DataFrame, segments: DataFrame, window: int
) -> DataFrame:
    """Expand segments into individual windows, merging identical windows that overlap."""

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokenized, segment_lists = _TokenizedBatch(batch), batch["stretches"]
            start, end, anchors = (
                field.to_numpy() for field in segment_lists.flatten().flatten()
            )
            counts = end - start - window + 1
            start = (
                start
                + tokenized.bounds[segment_lists.value_parent_indices().to_numpy()]
            )
            starts = np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(
                counts.sum()
            )
            windows = tokenized.stretches(
                starts, starts + window, np.repeat(anchors, counts)
            )
            yield _merge_overlapping_windows(windows, starts, window)

    segments_by_doc = segments.groupBy(*_KEY).agg(
        collect_set(struct("start", "end", "anchor")).alias("stretches")
    )
    texts = partitioned_docs.join(segments_by_doc, _KEY).withColumn(
        "text", to_utf8_bytes("row.text")
    )
    return texts.mapInArrow(expand_batches, _SEGMENT_SCHEMA)


def _merge_overlapping_windows(
    windows: pa.RecordBatch, starts: np.ndarray, window: int
) -> pa.RecordBatch:
    """Merge each chain of identical overlapping windows, given their batch-relative ``starts``.

    Such windows are in the same document and are kept or removed together. A periodic run of any
    length thus yields one row per word of its period, which avoids skew in the task that
    processes its digest.
    """
    order = np.lexsort((starts, windows["digest"].to_numpy()))
    windows = windows.take(order)
    is_first = is_run_start(windows["digest"].to_numpy(), windows["anchor"].to_numpy())
    is_first[1:] |= np.diff(starts[order]) >= window
    ends = windows["end"].filter(np.roll(is_first, -1))
    return windows.filter(is_first).set_column(
        windows.schema.get_field_index("end"), "end", ends
    )


def _remove_spans(keep_layout: bool) -> Column:
    def remove_from_text(
        text: bytes, starts: Sequence[int] | None, ends: Sequence[int] | None
    ) -> tuple:
        words = _WORD_WITH_SPACE.findall(text) if keep_layout else text.split()
        spans = _merge_spans(zip(starts or (), ends or ()))
        span_pairs = pairwise([(0, 0), *spans, (len(words), len(words))])
        kept_words = list(
            chain.from_iterable(words[end:start] for (_, end), (start, _) in span_pairs)
        )
        return (
            (b"" if keep_layout else b" ").join(kept_words),
            len(words),
            len(words) - len(kept_words),
            spans,
        )

    def remove_from_batch(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(texts, starts, ends))
        return pa.array([remove_from_text(*row) for row in rows], _REMOVAL_RESULT_TYPE)

    return arrow_udf(remove_from_batch, _REMOVAL_RESULT_SCHEMA)(
        to_utf8_bytes("row.text"), "spans.start", "spans.end"
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
