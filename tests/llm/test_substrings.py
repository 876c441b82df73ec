import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factvintage.llm.recompression import recompress, compute_window_anchors
from factvintage.llm.substrings import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_row_counts, rank, table, words

WORD_HASHES = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
small_vocab_tokens = st.lists(st.integers(0, 2), max_size=80)


def brute_force_substring_dedup(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, tokens in sorted(tokenized, key=lambda row: rank(row[0])):
        removed_positions = set()
        for start in range(len(tokens) - window + 1):
            if first_seen.setdefault(
                tuple(tokens[start : start + window]), rank(doc_id)
            ) < rank(doc_id):
                removed_positions.update(range(start, start + window))
        deduped_text = b" ".join(
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        )
        yield doc_id, len(tokens), len(removed_positions), deduped_text.decode()


def generate_overlapping_texts(rng):
    """Generate texts from shared passages, periodic runs and a small vocabulary."""
    sources = [words(rng, 200), words(rng, 200, 2), ["a"] * 200, ["a", "b", "c"] * 70]
    for _ in range(150):
        tokens = []
        for source in rng.choices(sources, k=rng.randrange(1, 4)):
            start = rng.randrange(120)
            tokens += source[start : start + rng.choice([20, 49, 50, 51, 80])]
            tokens += words(rng, rng.choice([0, 1, 30]))
        yield rng.choice([" ", "\n", " \t"]).join(tokens)


@settings(max_examples=300, deadline=None, database=None)
@given(small_vocab_tokens, small_vocab_tokens.filter(len), small_vocab_tokens)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    standalone_anchors = compute_window_anchors(WORD_HASHES[window], len(window))
    context_anchors = compute_window_anchors(
        WORD_HASHES[prefix + window + suffix], len(window)
    )
    assert context_anchors[len(prefix)] == standalone_anchors[0]


def test_recompression_converges_and_adjacent_windows_share_anchors():
    *_, last_round = rounds = list(recompress(WORD_HASHES))
    assert len(rounds) < 60 and last_round.sizes.tolist() == [len(WORD_HASHES)]
    assert len(set(compute_window_anchors(WORD_HASHES, 50))) < len(WORD_HASHES) / 12


@pytest.mark.parametrize("window", [50, 7])
def test_substring_dedup_matches_brute_force(spark, window):
    rng = random.Random(window)
    long_text = words(rng, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(rng),
        *[" ".join(words(rng, 70))] * 250,
    ]
    texts += [" ".join(long_text), " ".join(long_text[-60:])]
    rng.shuffle(texts)
    repeated_text = " ".join(words(rng, 60) * 2)
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (-1, repeated_text),
        (-1, f"{repeated_text} more"),
        (None, repeated_text),
    ]
    deduped_df = remove_repeated_passages(table(spark, rows), window, keep_layout=False)
    actual = collect_row_counts(deduped_df, "doc_id", "n_words", "n_removed", "text")
    assert actual == Counter(brute_force_substring_dedup(rows, window))


def test_removes_entire_periodic_runs_and_keeps_words_between_them(spark):
    texts = [
        "a a a b c b c",
        "x a a a a a y a a a z",
        "a a a a",
        "a a a a q b c b c b c b r c b c",
    ]
    deduped_df = remove_repeated_passages(
        table(spark, list(enumerate(texts))), 3
    ).orderBy("doc_id")
    spans = [row.removed_spans for row in deduped_df.collect()]
    assert spans == [[], [(1, 6), (7, 10)], [(0, 4)], [(0, 4), (5, 12), (13, 16)]]


def test_reports_removed_spans_and_preserves_layout_and_extra_columns(spark):
    docs_df = table(spark, [(1, " a b\tc\n"), (2, "x\n\na b c y\nz")])
    first, second = remove_repeated_passages(docs_df, 3).orderBy("doc_id").collect()
    assert (first.text, first.removed_spans) == (" a b\tc\n", [])
    assert (second.text, second.removed_spans, second.spans) == (
        "x\n\ny\nz",
        [(1, 4)],
        "extra",
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
