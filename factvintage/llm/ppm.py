"""Byte-level prediction by partial matching (PPM): escape method C with exclusion (Moffat, 1990).

An n-gram is a byte and its preceding context, packed into an integer with the latest byte least
significant. The model is static, so code lengths for observed n-grams and escapes are precomputed.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAX_ORDER = 6

_ALPHABET_SIZE = 256


class ContextTreeLevel(NamedTuple):
    """Sorted n-grams and contexts at one tree depth, with their symbol and escape code lengths."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def extract_byte_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Return the n-gram ending at each byte.

    Texts are delimited by ``offsets`` and left-padded with spaces.
    """
    padded = np.insert(data, np.repeat(offsets[:-1], order), ord(" "))
    is_text = np.insert(np.ones(len(data), bool), np.repeat(offsets[:-1], order), False)
    zero_padding = np.zeros(7, np.uint8)
    byte_windows = np.ndarray(
        len(padded),
        ">i8",
        np.concatenate([zero_padding, padded, zero_padding]),
        strides=1,
    )
    return byte_windows.astype(np.int64)[is_text] & _low_bytes_mask(order + 1)


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[ContextTreeLevel]:
    """Build a context tree from n-gram counts, from the root down to contexts of ``order`` bytes.

    In a context seen ``n`` times with ``d`` distinct bytes, a byte has probability
    ``count / (n + d)`` and an escape has probability ``d / (n + d)``. After an escape, those bytes
    are excluded from the shorter context. This adjustment depends only on the escaped context, so
    it is included in that context's escape cost.
    """
    tree = []
    parent_counts = None
    parent_totals = None
    for depth in range(order + 1):
        level_ngrams, ngram_indices = np.unique(
            ngrams & _low_bytes_mask(depth + 1), return_inverse=True
        )
        level_counts = np.bincount(ngram_indices, counts)
        contexts, context_indices = np.unique(level_ngrams >> 8, return_inverse=True)
        n_distinct = np.bincount(context_indices)
        totals = np.bincount(context_indices, level_counts) + n_distinct
        if tree:
            suffix_indices = np.searchsorted(
                tree[-1].grams, level_ngrams & _low_bytes_mask(depth)
            )
            parent_indices = np.searchsorted(
                tree[-1].contexts, contexts & _low_bytes_mask(depth - 1)
            )
            excluded_prob = (
                np.bincount(context_indices, parent_counts[suffix_indices])
                / parent_totals[parent_indices]
            )
        else:
            excluded_prob = n_distinct / _ALPHABET_SIZE
        gram_bits = np.log2(totals[context_indices] / level_counts)
        tree.append(
            ContextTreeLevel(
                level_ngrams,
                gram_bits,
                contexts,
                np.log2(totals / n_distinct * (1 - excluded_prob)),
            )
        )
        parent_counts = level_counts
        parent_totals = totals
    return tree


def compute_code_lengths(
    tree: Sequence[ContextTreeLevel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the bits needed to encode each n-gram's last byte, backing off to shorter contexts."""
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for depth, level in reversed(list(enumerate(tree))):
        suffixes = ngrams[pending] & _low_bytes_mask(depth + 1)
        indices, ngram_found = _search_sorted(level.grams, suffixes)
        bits[pending[ngram_found]] += level.gram_bits[indices[ngram_found]]
        pending = pending[~ngram_found]
        indices, context_found = _search_sorted(
            level.contexts, suffixes[~ngram_found] >> 8
        )
        bits[pending[context_found]] += level.escape_bits[indices[context_found]]
    bits[pending] += np.log2(_ALPHABET_SIZE)
    return bits


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries
