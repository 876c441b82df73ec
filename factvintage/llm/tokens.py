"""Batch tokenization from a ``tokenizers`` file, cached so each distinct word is encoded once."""

import json
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from factvintage.llm.batches import flatten_bytes, slice_by_bytes

_FRAGMENTS_PER_CALL = 512
_MAX_CACHE_SIZE = 1_500_000


class BatchEncoder:
    """Produces the same ids as ``Tokenizer.encode(add_special_tokens=False)``, several times faster.

    A byte-level BPE never merges across certain boundaries, such as a space after a printable ASCII
    character. Texts are split at those boundaries, and only uncached fragments are tokenized. Other
    tokenizer types, and texts containing a special token, fall back to encoding the whole text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(definition)
        self._special = [token["content"] for token in spec["added_tokens"]]
        self._token_bytes = _token_bytes(spec)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. ``texts`` must not contain nulls."""
        if self._token_bytes is None:
            yield from (self._encode_whole(text) for text in texts)
            return
        has_special = np.zeros(len(texts), bool)
        for token in self._special:
            has_special |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        for row, ids in enumerate(self._encode_fragments(texts)):
            yield self._encode_whole(texts[row]) if has_special[row] else ids

    def _encode_whole(self, text: pa.Scalar) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids, "<u4"
        )

    def _encode_fragments(self, texts: pa.Array) -> Iterator[np.ndarray]:
        chunks = [_split_into_fragments(texts[rows]) for rows in slice_by_bytes(texts)]
        # The dictionary is ordered by first occurrence, so cached fragments come first.
        encoded = pa.concat_arrays(
            [self._known, *(fragments for fragments, _ in chunks)]
        ).dictionary_encode()
        offset = len(self._known)
        all_ids = pa.concat_arrays(
            [self._known_ids, self._ids_of(encoded.dictionary[offset:])]
        )
        self._known, self._known_ids = (
            encoded.dictionary[:_MAX_CACHE_SIZE],
            all_ids[:_MAX_CACHE_SIZE],
        )
        for fragments, text_offsets in chunks:
            ids = all_ids.take(encoded.indices[offset : offset + len(fragments)])
            flat_ids, offset = ids.values.to_numpy(), offset + len(fragments)
            yield from (
                flat_ids[start:end]
                for start, end in pairwise(ids.offsets.to_numpy()[text_offsets])
            )

    def _ids_of(self, fragments: pa.Array) -> pa.ListArray:
        """Encode fragments in batches, then map token ids back to fragments by byte offset."""
        id_batches = (
            self._tokenizer.encode(
                _join_fragments(
                    fragments[start : start + _FRAGMENTS_PER_CALL].to_pylist()
                ),
                is_pretokenized=True,
                add_special_tokens=False,
            ).ids
            for start in range(0, len(fragments), _FRAGMENTS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), "<u4")
        token_ends = self._token_bytes[ids].cumsum()
        offsets = np.searchsorted(token_ends, flatten_bytes(fragments)[1], "right")
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _join_fragments(fragments: list[str]) -> list[str]:
    """Join fragments where the pre-tokenizer always splits again: before a space and a letter."""
    split_points = [
        i
        for i, text in enumerate(fragments)
        if not (text[0] == " " and text[1:2].isalpha())
    ]
    return [
        "".join(fragments[start:end])
        for start, end in pairwise([0, *split_points, len(fragments)])
        if start < end
    ]


def _token_bytes(spec: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless the tokenizer is plain byte-level BPE."""
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int64)
    lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return lengths


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries where the byte-level pre-tokenizer is guaranteed to split.

    These are before a space or line feed not preceded by whitespace, and between an ASCII letter
    and a following ASCII non-letter. Returns the fragments and each text's first fragment index.
    """
    data, bounds = flatten_bytes(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible_char_end = (data > 0x20) & (data < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    is_visible_char_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_char_end[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    fragments = pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
    return fragments, np.searchsorted(offsets, bounds.astype(np.int32))
