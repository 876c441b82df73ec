"""Language identification: select the language whose PPM model encodes a text in the fewest bits.

Text is lowercased and each run of ASCII non-letters is collapsed to a single space, so that case,
digits and markup characters do not affect the prediction.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
)

from factvintage.llm import ppm
from factvintage.llm.batches import flatten_bytes, split_batches, slice_by_bytes
from factvintage.llm.tables import materialize

UNDETERMINED = "und"

_BATCH_BYTES = 3 << 20
_MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class LanguageModels:
    """A static PPM context tree for each language, sorted by language name."""

    order: int
    trees: dict[str, list[ppm.ContextTreeLevel]]


def train_language_models(
    labelled_docs: DataFrame, order: int = 3, max_grams: int = 2_000_000
) -> LanguageModels:
    """Train a byte-level PPM model per language, skipping rows with a null ``text`` or ``lang``.

    Rows are counted without sampling. The models must fit in a task's memory, so they retain at
    most ``max_grams`` highest-order n-grams in total. A language that exceeds its equal share has
    its least frequent n-grams pruned.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {ppm.MAX_ORDER}")
    texts = labelled_docs.select("lang", "text").dropna()
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    n_languages = counts.select("lang").distinct().count()
    if n_languages > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values, which cannot all be languages"
        )
    frequency_window = Window.partitionBy("lang").orderBy(desc("n"))
    cumulative_ngrams = F.sum(count("*")).over(frequency_window)
    histogram = counts.groupBy("lang", "n").agg(cumulative_ngrams.alias("grams"))
    within_budget = histogram.where(col("grams") * n_languages <= max_grams)
    min_counts = within_budget.groupBy("lang").agg(F.min("n").alias("floor"))
    top_ngrams = (
        counts.join(broadcast(min_counts), "lang")
        .where("n >= floor")
        .drop("floor")
        .toArrow()
    )
    trees = {
        lang: ppm.build_context_tree(
            ngrams["gram"].to_numpy(), ngrams["n"].to_numpy(), order
        )
        for lang, ngrams in top_ngrams.to_pandas().groupby("lang")
    }
    return LanguageModels(order, trees)


def predict_language(text: Column | str, models: LanguageModels) -> Column:
    """Return a struct of the predicted ``lang``, its posterior ``score`` and ``bits_per_byte``.

    The result is ``UNDETERMINED`` with a score of zero if the text is null or has no letters, or
    if there are no trained models. Ties resolve to the first language by name.
    """
    undetermined = struct(
        lit(UNDETERMINED).alias("lang"),
        lit(0.0).alias("score"),
        lit(None).cast("double").alias("bits_per_byte"),
    )
    if not models.trees:
        return undetermined

    def predict(texts: pa.Array) -> pa.Array:
        batch_slices = slice_by_bytes(texts, _BATCH_BYTES)
        return pa.concat_arrays(
            [_predict(texts[rows], models) for rows in batch_slices]
        )

    prediction = arrow_udf(predict, "lang string, score double, bits_per_byte double")(
        text
    )
    return coalesce(prediction, undetermined)


def filter_by_language(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.65,
    max_bits_per_byte: float = 6.0,
) -> DataFrame:
    """Keep rows whose text confidently matches a trained language, preserving all columns.

    A row is dropped if its language is undetermined, its score is below ``min_score``, or even
    the best model exceeds ``max_bits_per_byte``, as with an unseen script or random letters.
    """
    prediction = predict_language("text", models)
    is_known_language = prediction["bits_per_byte"] <= max_bits_per_byte
    return docs.where(is_known_language & (prediction["score"] >= min_score))


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of the normalized texts and the offsets that delimit each text."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | (data - np.uint8(ord("a")) < 26)
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return (
        ppm.extract_byte_ngrams(
            np.where(is_letter, data, np.uint8(ord(" ")))[keep_mask], offsets, order
        ),
        offsets,
    )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for sub_batch in split_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], _BATCH_BYTES
            ):
                ngrams, counts = pc.value_counts(
                    _extract_ngrams(sub_batch["text"], order)[0]
                ).flatten()
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": langs, "gram": ngrams, "n": counts})


def _predict(texts: pa.Array, models: LanguageModels) -> pa.Array:
    ngrams, offsets = _extract_ngrams(texts, models.order)
    encoded = pc.dictionary_encode(ngrams)
    unique_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    text_lengths = np.diff(offsets)
    bits = np.zeros((len(texts), len(models.trees)))
    for lang_index, tree in enumerate(models.trees.values()):
        code_lengths = ppm.compute_code_lengths(tree, unique_ngrams)[indices]
        bits[text_lengths > 0, lang_index] = np.add.reduceat(
            code_lengths, offsets[:-1][text_lengths > 0]
        )
    min_bits = bits.min(axis=1)
    fields = {
        "lang": pa.array(list(models.trees)).take(bits.argmin(axis=1)),
        "score": 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        "bits_per_byte": min_bits / np.maximum(text_lengths, 1),
    }
    has_no_letters = pc.invert(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=has_no_letters
    )
