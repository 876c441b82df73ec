"""Tag usage statistics and impact analysis for concept map changes."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from factvintage.analyses.restatements import counts_by_metric
from factvintage.functions.identifiers import is_annual_report
from factvintage.functions.numbers import BILLION, MILLION
from factvintage.models.lineage import Lineage
from factvintage.operators.selection import keep_first
from factvintage.session import materialize
from factvintage.sources.documents import entries, entry_lists

# 2^14 buckets give a standard error of 0.8 percent.
_SKETCH_LOG_BUCKETS = 14


def get_tag_metrics(concept_map: DataFrame) -> DataFrame:
    """Return the ``mapped_metric`` of each mapped ``concept``, regardless of unit."""
    return concept_map.select("source_concept", "metric").toDF(
        "concept", "mapped_metric"
    )


def find_matching_tags(
    parsed_df: DataFrame,
    concept_map: DataFrame,
    pattern: str,
    since: str,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Return each company's latest 10-K value for every tag matching a pattern, mapped or not.

    ``pattern`` is a Java regular expression, matched case-insensitively anywhere in the tag.
    Tags whose latest period ends before ``since`` (yyyy-MM-dd) are excluded as no longer in use.
    """
    if tickers:
        parsed_df = parsed_df.filter(col("ticker").isin(*tickers))
    period_end, filed_date = (
        coalesce(name, lit("")) for name in ("period_end", "filed_date")
    )
    entry_lists_df = entry_lists(parsed_df).filter(
        col("concept").rlike(f"(?iu){pattern}")
    )
    recent_df = entries(entry_lists_df).filter(
        is_annual_report(col("form")) & (period_end >= since)
    )
    tag_keys = ["ticker", "concept", "unit"]
    latest_df = keep_first(
        recent_df,
        tag_keys,
        [period_end.desc(), filed_date.desc(), "file_name", "list_position"],
    )
    unit = col("unit")
    return latest_df.join(get_tag_metrics(concept_map), "concept", "left").select(
        *tag_keys,
        coalesce("mapped_metric", lit("-")).alias("mapped_to"),
        "period_start",
        "period_end",
        "value",
        (col("value") / when(unit == "USD", BILLION).otherwise(MILLION)).alias(
            "scaled_value"
        ),
        when(unit == "USD", "B")
        .when(unit == "shares", "M sh")
        .otherwise(unit)
        .alias("suffix"),
    )


def estimate_tag_usage(raw: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Count values per tag and unit, with HLL estimates of distinct companies and filings."""
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_LOG_BUCKETS)).alias(name)
        for name, column in (("companies", "ticker"), ("filings", "accession_number"))
    )
    tag_keys = ["concept", "unit"]
    usage_df = raw.groupBy(*tag_keys).agg(
        count("*").alias("reported_values"), *estimates
    )
    mapped_tags_df = concept_map.select("source_concept", "unit", lit(True)).toDF(
        *tag_keys, "is_mapped"
    )
    flagged_df = usage_df.join(mapped_tags_df, tag_keys, "left").fillna(
        {"is_mapped": False}
    )
    return flagged_df.select(
        *tag_keys, "is_mapped", "reported_values", "companies", "filings"
    )


def compute_draft_map_impact(lineage: Lineage, drafts_df: DataFrame) -> DataFrame:
    """Count facts, restated facts and tag switches per metric for each draft and the live map.

    A metric's history depends only on its priority-ordered tags, identified by a mapping
    signature (the ``recipe`` column). Drafts share most signatures with the live map, so each
    distinct signature is treated as a separate metric and versioned once, all in a single pass.
    """
    count_columns = ["facts", "facts_restated", "tag_switches"]
    live_count_columns = [f"live_{name}" for name in count_columns]
    maps_df = drafts_df.unionByName(
        lineage.lists["concept_map"], allowMissingColumns=True
    )
    signatures_df = materialize(_build_mapping_signatures(maps_df))
    signature_map_df = (
        signatures_df.select("recipe", posexplode("tags").alias("priority", "tag"))
        .distinct()
        .select(col("recipe").alias("metric"), "priority", "tag.*")
    )
    # A fact is sorted once for each signature that includes its tag.
    max_fanout = (
        signature_map_df.groupBy("source_concept", "unit")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    reference_lists = {"concept_map": signature_map_df}
    work_rows = lineage.work_rows * (max_fanout or 1)
    versions_df = replace(
        lineage, lists=reference_lists, work_rows=work_rows
    ).fact_versions
    signature_counts_df = counts_by_metric(versions_df).select(
        col("metric").alias("recipe"), *count_columns
    )
    metric_counts_df = materialize(
        signatures_df.join(signature_counts_df, "recipe").select(
            "draft", "metric", *count_columns
        )
    )
    live_counts_df = (
        metric_counts_df.filter(col("draft").isNull())
        .select("metric", *count_columns, drafts_df.agg(collect_set("draft")).scalar())
        .toDF("metric", *live_count_columns, "drafts")
        .select(explode("drafts").alias("draft"), "metric", *live_count_columns)
    )
    draft_counts_df = metric_counts_df.filter(col("draft").isNotNull())
    return draft_counts_df.join(live_counts_df, ["draft", "metric"], "full").fillna(0)


def _build_mapping_signatures(maps_df: DataFrame) -> DataFrame:
    """Return the priority-ordered ``tags`` and their hash (``recipe``) per map and metric."""
    tags_df = (
        maps_df.dropna(subset=["source_concept", "metric", "priority", "unit"])
        .groupBy("draft", "metric", "source_concept", "unit")
        .agg(F.min("priority").alias("priority"))
    )
    ranked_tags = sort_array(collect_list(struct("priority", "source_concept", "unit")))
    ordered_tags = transform(ranked_tags, lambda tag: tag.dropFields("priority"))
    tag_lists_df = tags_df.groupBy("draft", "metric").agg(ordered_tags.alias("tags"))
    return tag_lists_df.withColumn("recipe", md5(to_json("tags")))
