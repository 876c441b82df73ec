import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from factvintage.llm import ppm
from factvintage.llm.language import (
    filter_by_language,
    predict_language,
    train_language_models,
)
from tests.llm.corpus import table

SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages with the same alphabet but different letter order.
SYLLABLES = {"aa": ["ka", "ro", "mi", "té"], "bb": ["ak", "or", "im", "ét"]}


def generate_text(rng, lang, num_words):
    words = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, words))


def reference_code_length(train_text, text, order):
    """Yield each byte's PPM code length, backing off to shorter contexts with exclusion."""
    counts = defaultdict(Counter)
    padding = b" " * order
    for pos, byte in enumerate(train_text):
        for depth in range(order + 1):
            counts[(padding + train_text)[pos + order - depth : pos + order]][byte] += 1
    for pos, byte in enumerate(text):
        probability, excluded = 1.0, set()
        for depth in range(order, -1, -1):
            if seen := counts[(padding + text)[pos + order - depth : pos + order]]:
                total = sum(
                    n for symbol, n in seen.items() if symbol not in excluded
                ) + len(seen)
                probability *= seen.get(byte, len(seen)) / total
                if byte in seen:
                    break
                excluded |= seen.keys()
        else:
            probability /= 256 - len(excluded)
        yield -math.log2(probability)


def grams(text, order):
    return ppm.extract_byte_ngrams(
        np.frombuffer(text, np.uint8), np.array([0, len(text)]), order
    )


@pytest.mark.parametrize("order", [0, 1, 3, 6])
def test_code_lengths_match_reference_implementation(order):
    rng = random.Random(order)
    train_text = generate_text(rng, "aa", 60).encode()
    text = f"{generate_text(rng, 'aa', 20)} {generate_text(rng, 'bb', 20)} zz".encode()
    tree = ppm.build_context_tree(
        *np.unique(grams(train_text, order), return_counts=True), order
    )
    actual = ppm.compute_code_lengths(tree, grams(text, order))
    assert actual.tolist() == pytest.approx(
        list(reference_code_length(train_text, text, order))
    )
    for ngram in grams(text, order):
        continuations = ngram >> 8 << 8 | np.arange(256)
        assert np.exp2(
            -ppm.compute_code_lengths(tree, continuations)
        ).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    rows = [(1, generate_text(rng, lang, 50), lang) for lang in ["aa", "aa", "bb"] * 10]
    return table(
        spark, [*rows, (2, None, "cc"), (3, "", "cc"), (None, "xyz", None)], SCHEMA
    )


def test_classifies_unseen_texts_and_keeps_only_confident_predictions(spark, labelled):
    rng = random.Random(7)
    rows = [(generate_text(rng, lang, 12), lang) for lang in ["aa", "bb"] * 10]
    rows += [(generate_text(rng, "bb", 12).upper().replace(" ", "!! 42 "), "bb")]
    rows += [
        (
            f"{generate_text(rng, 'aa', 50_000)} {generate_text(rng, 'bb', 150_000)}",
            "bb",
        )
    ]
    unknown = [(text, "und") for text in (None, "", "12 + 3 → 🙂")] + [
        ("漢字 かな 漢字", None)
    ]
    docs = table(
        spark, [(None, *row) for row in [*unknown, *rows, rows[0], *unknown]], SCHEMA
    )
    models = train_language_models(labelled)
    assert list(models.trees) == ["aa", "bb"]
    predictions_df = docs.dropna(subset="lang").select(
        "lang", predict_language("text", models)
    )
    for lang, prediction in predictions_df.collect():
        assert (prediction.lang, round(prediction.score)) == (lang, lang != "und")
    filtered_df = filter_by_language(docs, models)
    assert filtered_df.columns == docs.columns
    assert Counter(row.lang for row in filtered_df.collect()) == {"aa": 11, "bb": 12}


def test_model_size_is_bounded(labelled):
    trees = train_language_models(labelled, max_grams=60).trees
    assert [0 < len(tree[-1].grams) <= 30 for tree in trees.values()] == [True, True]


def test_ties_are_broken_by_language_name(spark):
    docs = table(spark, [(1, "same text", "yy"), (2, "same text", "xx")], SCHEMA)
    prediction = docs.select(
        predict_language("text", train_language_models(docs))
    ).first()[0]
    assert (prediction.lang, prediction.score) == ("xx", 0.5)


def test_predicts_undetermined_without_training_data(spark, labelled):
    models = train_language_models(table(spark, [], SCHEMA))
    assert labelled.select(predict_language("text", models)).first()[0] == (
        "und",
        0.0,
        None,
    )
