"""Helpers for building small, synthetic test corpora and checking results."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use internally for temporary columns.
COLLIDING_COLUMNS = "row doc_rank text_hash n_rows node size start end cut spans removed slot key".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    "ünï cödé 漢字 🙂 x\x1cy",
    "?!  42\r\n",
]


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def table(
    spark: SparkSession, rows: Iterable, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = {name: lit("extra") for name in COLLIDING_COLUMNS}
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(3)
        .withColumns(extra_columns)
        .cache()
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns and count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns).collect()))


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def brute_force_components(items: Sequence, are_linked: Callable) -> list[int]:
    """Label each item with the lowest index in its connected component, comparing all pairs."""
    labels = [None] * len(items)
    for root in range(len(items)):
        stack = [root]
        while stack:
            if labels[node := stack.pop()] is None:
                labels[node] = root
                stack += [
                    i for i, item in enumerate(items) if are_linked(items[node], item)
                ]
    return labels


def min_ids_by_label(
    ids: Sequence[int | None], labels: Sequence[int]
) -> list[int | None]:
    """Return, for each row, the minimum ID among the rows with the same label."""
    min_ids = {}
    for row_id, label in sorted(zip(ids, labels), key=lambda pair: rank(pair[0])):
        min_ids.setdefault(label, row_id)
    return [min_ids[label] for label in labels]
