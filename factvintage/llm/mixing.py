"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the source's cumulative word count, including that document, divided by the source's target.
Selecting documents by finish time keeps the sources proportional in every prefix of the mix.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from factvintage.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    join_with_skew_handling,
    with_running_totals,
    materialize,
)
from factvintage.llm.words import word_count
from factvintage.operators.joins import join_null_safe

_ROW_KEY = [*DOCUMENT_KEY, "source"]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix, computed without shuffling document text.

    ``candidates`` has one row per input row. ``schedule`` has one row per sampled occurrence, with
    its ``epoch``, virtual ``finish`` time and ``position`` (the inclusive cumulative word count).
    """

    docs: DataFrame
    candidates: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``size``, source size and target, and sampled word count (``taken``)."""
        sampled_words = self.schedule.groupBy("row_id").agg(
            F.sum("size").alias("taken")
        )
        usage = self.candidates.join(sampled_words, "row_id", "left").fillna(
            0, ["taken"]
        )
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the input rows in schedule order, once per sampled occurrence."""
        rows = self.docs.select(*document_key(), "source", struct("*").alias("row"))
        positions = self.schedule.select(*_ROW_KEY, "position")
        sampled_docs = join_null_safe(
            rows.dropDuplicates(_ROW_KEY), positions, _ROW_KEY, "inner"
        )
        return sampled_docs.orderBy("position").select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of whole documents totalling ``budget_share`` of the word count of ``docs``.

    ``weights`` maps each ``source`` to its weight, defaulting to zero. A sequence of weights is
    cycled over the sources in code point order, nulls last. Each target is capped at ``max_epochs``
    times the source's size, and the excess is redistributed to the other sources by weight. The
    mix ends with the document that reaches the budget.

    Null is treated as its own source. Texts without words are never sampled. Duplicate rows count
    as separate documents. The mix depends on ids, texts and the seed, not on input row order.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weights or min(weight_values) < 0 or budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "Give weights and a budget that are not negative, and at least one epoch"
        )
    doc_sizes = materialize(
        docs.select(
            "doc_id", *document_key(), "source", word_count("text").alias("size")
        ).withColumn("row_id", monotonically_increasing_id())
    )
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    sources = with_running_totals(
        source_sizes,
        [asc_nulls_last("source")],
        {"source_rank": lit(1), "words_through": col("source_size")},
    ).withColumn("weight", _source_weight(weights))
    targets, budget = _allocate_targets(materialize(sources), budget_share, max_epochs)
    candidates = materialize(join_with_skew_handling(doc_sizes, targets, ["source"]))
    return MixPlan(
        docs, candidates, _build_schedule(candidates, budget, max_epochs, seed)
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        weight_index = ((col("source_rank") - 1) % len(weights)).cast("int")
        return lit([float(weight) for weight in weights])[weight_index]
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())).cast("array<double>"),
    )
    fallback_weight = when(
        col("source").isNull(), float(weights.get(None, 0))
    ).otherwise(0.0)
    return coalesce(try_element_at(weight_map, "source"), fallback_weight)


def _allocate_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, int]:
    """Return the sources with a ``target`` word count, and the total budget.

    Uses water-filling: each iteration raises the words per unit of weight by redistributing the
    excess from capped sources to the rest, until no additional source reaches its cap.
    """
    sources = sources.withColumn("cap", col("source_size") * max_epochs)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = col("cap") < col("weight") * words_per_weight
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            coalesce(F.sum("source_size"), lit(0)),
            count_if(is_capped),
            coalesce(F.sum(when(is_capped, col("cap"))), lit(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight,
            (budget_share * total_words - capped_words) / uncapped_weight,
        )
        prev_n_capped = n_capped
    target = least(col("cap").cast("double"), col("weight") * words_per_weight)
    budget = round(budget_share * total_words) if uncapped_weight else capped_words
    return sources.withColumn("target", target).drop("cap", "weight"), budget


def _build_schedule(
    candidates: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    """Queue all epochs of each source and select documents by finish time up to the budget."""
    queue_start = (col("words_through") - col("source_size")) * max_epochs
    doc_epochs = candidates.filter("size > 0 AND target > 0").select(
        *_ROW_KEY,
        "row_id",
        "source_rank",
        "size",
        "target",
        queue_start.alias("queue_start"),
        explode(sequence(lit(0), lit(max_epochs - 1))).alias("epoch"),
    )
    shuffle_key = xxhash64(lit(seed), "epoch", *DOCUMENT_KEY)
    sort_keys = ["source_rank", "epoch", shuffle_key, "row_id"]
    queued = with_running_totals(doc_epochs, sort_keys, {"queued": col("size")})
    finish_time = (col("queued") - col("queue_start")) / col("target")
    with_finish_times = queued.select(
        *_ROW_KEY, "row_id", "epoch", "size", "queued", finish_time.alias("finish")
    )
    schedule = with_running_totals(
        with_finish_times, ["finish", "queued"], {"position": col("size")}
    )
    return schedule.filter(col("position") - col("size") < budget).drop("queued")
