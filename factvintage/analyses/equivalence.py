"""Detect equivalent tags by comparing their values in filings that report both.

A statement is the set of facts for one filing, period and unit; it contains each taxonomy tag at
most once. To avoid an all-pairs comparison of its tags, only the few values with a close neighbour
are joined on magnitude bands, and co-occurrences are counted only for the pairs being reported.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    ln,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from factvintage.analyses.tags import get_tag_metrics
from factvintage.functions.numbers import exceeds_tolerance
from factvintage.operators.graphs import connected_components
from factvintage.operators.joins import join_null_safe, lookup_join
from factvintage.session import materialize, set_aside

_STATEMENT_KEY = ("cik", "accession_number", "unit", "period_start", "period_end")
_PAIR_KEY = ["concept_a", "concept_b"]

# Band width as a multiple of the search radius. At 8, only one value in four needs a second band.
_BAND_WIDTH_FACTOR = 8


def compute_pair_agreement(
    staged_facts: DataFrame, concept_map: DataFrame, tolerance: float
) -> DataFrame:
    """Count co-occurrences and agreements for tag pairs that agree at least once or share a metric."""
    statements = set_aside(_aggregate_statements(staged_facts, tolerance))
    layouts = materialize(_count_layouts(statements))
    values = statements.select(*_STATEMENT_KEY, inline("close")).drop("magnitude")
    agreements = (
        _agreeing(values, tolerance)
        .groupBy(*_PAIR_KEY)
        .agg(count("*").alias("agreements"))
    )
    pairs = agreements.join(_get_mapped_pairs(concept_map), _PAIR_KEY, "full").fillna(
        {"agreements": 0, "same_metric": False}
    )
    layout_tags = layouts.select(
        "layout", "cik", "statements", explode("concepts").alias("concept")
    )
    oriented_pairs = materialize(
        _orient_pairs_by_frequency(pairs, layout_tags.groupBy("concept").count())
    )
    cooccurrences = lookup_join(
        layout_tags, oriented_pairs, ["concept"], spread_by=["layout"]
    ).join(
        layout_tags.select("layout", col("concept").alias("partner")),
        ["layout", "partner"],
    )
    pair_counts = cooccurrences.groupBy(*_PAIR_KEY, "same_metric", "agreements").agg(
        F.sum("statements").alias("comparisons"),
        count_distinct("cik").alias("companies"),
    )
    return pair_counts.select(
        *_PAIR_KEY, "same_metric", "comparisons", "agreements", "companies"
    )


def cluster_equivalent_tags(
    pair_agreement: DataFrame,
    concept_map: DataFrame,
    min_comparisons: int,
    min_percent: int,
) -> DataFrame:
    """Cluster tags that nearly always agree, proposing a cluster's sole metric for its unmapped tags."""
    comparisons = col("comparisons")
    edges = pair_agreement.filter(
        (comparisons >= min_comparisons)
        & (col("agreements") * 100 >= comparisons * min_percent)
    )
    members = (
        connected_components(edges, *_PAIR_KEY)
        .toDF("concept", "cluster_name")
        .join(get_tag_metrics(concept_map), "concept", "left")
    )
    clusters = members.groupBy("cluster_name").agg(
        count("*").alias("cluster_size"),
        count_distinct("mapped_metric").alias("cluster_metrics"),
        F.min("mapped_metric").alias("some_metric"),
    )
    can_propose_metric = (col("cluster_metrics") == 1) & col("mapped_metric").isNull()
    return members.join(clusters, "cluster_name").select(
        "concept",
        "cluster_name",
        "cluster_size",
        "mapped_metric",
        "cluster_metrics",
        when(can_propose_metric, col("some_metric")).alias("proposed_metric"),
    )


def _aggregate_statements(staged_facts: DataFrame, tolerance: float) -> DataFrame:
    """Collect each statement's ``concepts`` and the values that are ``close`` to another value.

    Checking adjacent entries is enough: sorted by magnitude, the nearest value is always adjacent.
    """
    entry = struct(ln(F.abs("value")).alias("magnitude"), "concept", "value")
    by_statement = staged_facts.filter("value != 0").groupBy(*_STATEMENT_KEY)
    statements = by_statement.agg(sort_array(collect_list(entry)).alias("entries"))

    def has_close_neighbour(current: Column, index: Column) -> Column:
        lower, upper = (
            get("entries", index + offset)["magnitude"] for offset in (-1, 1)
        )
        return least(
            current["magnitude"] - lower, upper - current["magnitude"]
        ) <= _log_search_radius(tolerance)

    concepts = sort_array("entries.concept").alias("concepts")
    return statements.select(
        *_STATEMENT_KEY,
        concepts,
        F.filter("entries", has_close_neighbour).alias("close")
    )


def _log_search_radius(tolerance: float) -> float:
    """Return twice the maximum log distance between two values that agree within ``tolerance``."""
    return max(-2 * math.log1p(-tolerance), 1e-9)


def _agreeing(values: DataFrame, tolerance: float) -> DataFrame:
    """Return one row per statement and tag pair whose values agree within ``tolerance``."""
    # A value can only match within the log-scale bands that overlap its search radius.
    scaled_log = ln(F.abs("value")) / _log_search_radius(tolerance)
    min_band, band, max_band = (
        floor((scaled_log + offset) / _BAND_WIDTH_FACTOR) for offset in (-1, 0, 1)
    )
    left = values.withColumn("band", band).toDF(
        *_STATEMENT_KEY, "concept_a", "a", "band"
    )
    right = values.withColumn("band", explode(sequence(min_band, max_band)))
    right = right.toDF(*_STATEMENT_KEY, "concept_b", "b", "band")
    candidates = join_null_safe(left, right, [*_STATEMENT_KEY, "band"], "inner")
    return candidates.filter("concept_a < concept_b").filter(
        ~exceeds_tolerance(col("a"), col("b"), tolerance)
    )


def _count_layouts(statements: DataFrame) -> DataFrame:
    """Count each company's ``statements`` per layout (distinct set of tags).

    Companies reuse layouts across filings, so the result is much smaller than the fact table.
    """
    layouts = statements.groupBy("cik", "concepts").agg(count("*").alias("statements"))
    return layouts.withColumn("layout", monotonically_increasing_id())


def _get_mapped_pairs(concept_map: DataFrame) -> DataFrame:
    """Return the tag pairs that the curated concept map assigns to the same metric."""
    left, right = (
        get_tag_metrics(concept_map).withColumnRenamed("concept", name)
        for name in _PAIR_KEY
    )
    pairs = left.join(right, "mapped_metric").filter(
        col("concept_a") < col("concept_b")
    )
    return pairs.select(*_PAIR_KEY, lit(True).alias("same_metric"))


def _orient_pairs_by_frequency(pairs: DataFrame, tag_counts: DataFrame) -> DataFrame:
    """Set ``concept`` to each pair's rarer tag and ``partner`` to the other to reduce join fan-out."""
    a, b = map(col, _PAIR_KEY)
    a_is_rarer = col("count_a") <= col("count_b")
    return (
        pairs.join(tag_counts.toDF("concept_a", "count_a"), "concept_a")
        .join(tag_counts.toDF("concept_b", "count_b"), "concept_b")
        .withColumn("concept", when(a_is_rarer, a).otherwise(b))
        .withColumn("partner", when(a_is_rarer, b).otherwise(a))
    )
