"""Recompression of word sequences (Jeż, 2016), used to select an anchor for each sliding window.

Each round first replaces every run of a repeated symbol with a new symbol. It then partitions the
alphabet into left and right symbols and replaces every left-right pair. Symbol names and sides are
content hashes, so all tasks of a job agree on them without a shared dictionary.

Whether a symbol is created at a position depends only on a few surrounding words, its *context*. A
symbol whose context lies inside a window is *interior*: it is created in every identical window,
regardless of the surrounding text. A window's *anchor* is its longest interior symbol, so identical
windows have identical anchors, and adjacent windows usually share an anchor.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from factvintage.llm.batches import is_run_start

# Odd multipliers with well-distributed bits, from SplitMix64.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_CONTEXT_SENTINEL = np.int32(1 << 29)
_SIZE_BITS = 6


class Symbols(NamedTuple):
    """A sequence of symbols: their names (hashes), sizes in words, and contexts ``[low, high)``."""

    names: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompress(word_hashes: np.ndarray) -> Iterator[Symbols]:
    """Yield the compressed sequence after each round, until a single symbol remains."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(
        word_hashes, np.ones(len(word_hashes), np.int32), positions, positions + 1
    )
    for level in count(1):
        if len(symbols.names) < 2:
            return
        symbols = _compress_pairs(_compress_runs(symbols), level)
        yield symbols


def compute_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of each sliding window of ``window`` word hashes.

    An anchor hashes a symbol together with the words of its context, so few windows share one by
    chance. Only symbols whose context spans at most two fifths of the window are candidates,
    because each of those covers many windows. Falls back to single words, e.g. inside a long run.
    """
    n_windows = len(word_hashes) - window + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes)])
    # Sparse table: best[j, i] is the best candidate recorded for the 2**j windows starting at i.
    best = np.zeros((window.bit_length(), n_windows), np.uint64)
    best[0] = word_hashes[:n_windows] >> _SIZE_BITS
    for symbols in recompress(word_hashes):
        has_short_context = symbols.high - symbols.low <= 2 * window // 5
        if not has_short_context.any():
            break
        eligible = np.flatnonzero(has_short_context & (symbols.sizes > 1))
        names, sizes, low, high = (column[eligible] for column in symbols)
        priority = np.minimum(sizes, 2**_SIZE_BITS - 1).astype(np.uint64) << (
            64 - _SIZE_BITS
        )
        candidates = (
            priority
            | _hash_pair(names, prefix_sums[high] - prefix_sums[low]) >> _SIZE_BITS
        )
        first = np.maximum(high - window, 0)
        end = np.minimum(low + 1, n_windows)
        level = np.frexp(end - first)[1].astype(np.int64) - 1
        for start in (first, end - (1 << level)):
            np.maximum.at(best.reshape(-1), level * n_windows + start, candidates)
    for level in range(len(best) - 1, 0, -1):
        half = 1 << (level - 1)
        parent = best[level]
        child = best[level - 1]
        np.maximum(child, parent, out=child)
        np.maximum(child[half:], parent[:-half], out=child[half:])
    return best[0]


def _hash_pair(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    mixed = left * _GOLDEN_RATIO_64 + right
    mixed = (mixed ^ mixed >> 29) * _HASH_MULTIPLIER
    return mixed ^ mixed >> 32


def _compress_runs(symbols: Symbols) -> Symbols:
    """Replace each maximal run with one symbol. Maximality depends on both of its neighbours."""
    bounds = np.append(np.flatnonzero(is_run_start(symbols.names)), len(symbols.names))
    run_starts = bounds[:-1]
    run_lengths = np.diff(bounds).astype(np.int32)
    names = symbols.names[run_starts]
    runs = np.flatnonzero(run_lengths > 1)
    names[runs] = _hash_pair(names[runs], run_lengths[runs].astype(np.uint64))
    low, high = _padded_contexts(symbols)
    return Symbols(
        names,
        symbols.sizes[run_starts] * run_lengths,
        low[run_starts],
        high[bounds[1:]],
    )


def _compress_pairs(symbols: Symbols, level: int) -> Symbols:
    """Merge each left-right pair. A left symbol depends on its right neighbour, and vice versa."""
    is_left = _hash_pair(symbols.names, np.uint64(level)).view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    first = np.flatnonzero(~np.roll(is_pair_start, 1))
    names = symbols.names[first]
    sizes = symbols.sizes[first]
    pairs = np.flatnonzero(is_pair_start[first])
    second = first[pairs] + 1
    names[pairs] = _hash_pair(names[pairs], symbols.names[second])
    sizes[pairs] += symbols.sizes[second]
    low, high = _padded_contexts(symbols)
    context_indices = first + is_left[first]
    return Symbols(names, sizes, low[context_indices], high[context_indices])


def _padded_contexts(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return the context of each adjacent pair. Sentinels at both ends exceed any window."""
    return np.append(-_CONTEXT_SENTINEL, symbols.low), np.append(
        symbols.high, _CONTEXT_SENTINEL
    )
