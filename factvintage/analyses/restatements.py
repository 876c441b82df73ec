"""Statistics and audits of the restatements in the version history.

Every fact has one version 1, and one version 2 if it was ever restated. Counting those rows
gives exact fact counts without a distinct aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    first,
    lag,
    least,
    lit,
    product,
    try_divide,
    when,
)

from factvintage.functions.logic import first_matching_label
from factvintage.functions.numbers import is_finite, percentage
from factvintage.models.versions import fact_history_window
from factvintage.operators.distributions import (
    estimate_quantiles,
    compute_medians,
    compute_value_distribution,
)
from factvintage.operators.selection import keep_top
from factvintage.session import materialize

SHARE_COUNT_METRIC = "diluted_shares"

# Relative tolerance for matching a split ratio, since reported share counts are rounded.
_SPLIT_TOLERANCE = 0.01


def counts_by_metric(versions: DataFrame, is_stored: bool = False) -> DataFrame:
    """Count the facts and the versions of each type per metric.

    Stored versions are cheap to scan twice, so with ``is_stored`` only the versions of restated
    facts are shuffled.
    """
    is_restatement = col("is_restatement")
    is_tag_switch = col("is_tag_switch")
    corrects_scale = col("corrects_scale")
    follows_scale_error = lag("is_scale_error", default=False).over(
        fact_history_window()
    )
    if is_stored:
        is_only_version = col("is_current") & ~is_restatement
        single_version_df = versions.filter(is_only_version).withColumn(
            "corrects_scale", lit(False)
        )
        flagged_df = (
            versions.filter(~is_only_version)
            .withColumn("corrects_scale", follows_scale_error)
            .union(single_version_df)
        )
    else:
        flagged_df = versions.withColumn("corrects_scale", follows_scale_error)
    return flagged_df.groupBy("metric").agg(
        count_if(col("version_number") == 1).alias("facts"),
        count_if(col("version_number") == 2).alias("facts_restated"),
        count_if(is_restatement).alias("restatements"),
        count_if(is_restatement & ~is_tag_switch & ~corrects_scale).alias(
            "genuine_revisions"
        ),
        count_if(is_tag_switch).alias("tag_switches"),
        count_if("is_scale_error").alias("scale_errors"),
        count_if(corrects_scale).alias("scale_error_corrections"),
    )


def history_totals(versions: DataFrame) -> DataFrame:
    """Return summary counts per metric, plus a grand total row with a null metric."""
    count_columns = (
        "facts",
        "facts_restated",
        "restatements",
        "tag_switches",
        "scale_errors",
    )
    metric_counts_df = materialize(
        counts_by_metric(versions).select("metric", *count_columns)
    )
    # Unlike a rollup, this gives a total of zero for an empty history.
    total_df = metric_counts_df.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns)
    )
    return metric_counts_df.unionByName(total_df, allowMissingColumns=True).select(
        "metric",
        "facts",
        col("facts_restated").alias("facts_ever_restated"),
        percentage(col("facts_restated"), col("facts"), 2).alias("pct_facts_restated"),
        "restatements",
        "tag_switches",
        "scale_errors",
    )


def tag_switch_effects(versions: DataFrame) -> DataFrame:
    """Compute the tag switch rate and exact median percent changes of restatements per metric."""
    group_keys = ["metric", "is_tag_switch"]
    abs_change = F.abs("change_vs_previous_pct").alias("value")
    changes_df = materialize(
        versions.filter("is_restatement").select(*group_keys, abs_change)
    )
    medians_df = compute_medians(
        compute_value_distribution(changes_df, group_keys), group_keys
    )
    is_tag_switch = col("is_tag_switch")

    def median_pct(condition: Column) -> Column:
        return F.round(F.max(when(condition, col("median"))) * 100, 2)

    restatement_count = F.sum("count")
    switch_count = F.sum(when(is_tag_switch, col("count")).otherwise(0))
    grouped_by_metric = (
        changes_df.groupBy(*group_keys)
        .count()
        .join(medians_df, group_keys, "left")
        .groupBy("metric")
    )
    return grouped_by_metric.agg(
        restatement_count.alias("restatements"),
        switch_count.alias("tag_switches"),
        percentage(switch_count, restatement_count, 1).alias("pct_tag_switches"),
        median_pct(is_tag_switch).alias("median_pct_change_tag_switch"),
        median_pct(~is_tag_switch).alias("median_pct_change_same_tag"),
    )


def estimate_revision_quantiles(versions: DataFrame) -> DataFrame:
    """Estimate quantiles of restatement ``size`` and ``lag_days`` per metric."""
    original_filed_date = first("first_filed_date").over(fact_history_window())
    measures = {
        "size": F.abs("change_vs_previous_pct"),
        "lag_days": datediff("first_filed_date", original_filed_date).cast("double"),
    }
    observations_df = (
        versions.withColumns(measures)
        .filter("is_restatement")
        .unpivot("metric", list(measures), "measure", "value")
    )
    return estimate_quantiles(
        observations_df, ["metric", "measure"], (50, 90, 99), "observations"
    )


def sample_restatements(versions: DataFrame, per_stratum: int) -> DataFrame:
    """Sample restatements, stratified by metric and tag switch, and add sampling weights.

    Version IDs are hashes, so taking the smallest gives a uniform sample that is deterministic
    across retries.
    """
    stratum_keys = ["metric", "is_tag_switch"]
    detail_columns = [
        "ticker",
        "accession_number",
        "period_end",
        "previous_version_value",
        "value",
    ]
    restatements_df = versions.filter("is_restatement").select(
        "version_id", *stratum_keys, *detail_columns
    )
    population_df = materialize(restatements_df)
    stratum_size = count("*")
    weight = (stratum_size / least(stratum_size, lit(per_stratum))).alias("weight")
    sample_df = keep_top(population_df, stratum_keys, ["version_id"], per_stratum)
    weighted_df = sample_df.join(
        population_df.groupBy(*stratum_keys).agg(weight), stratum_keys
    )
    return weighted_df.select(*population_df.columns, "weight")


def classify_split_restatements(versions: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Classify share count restatements by whether stock splits between reports explain them."""
    ratio = col("split_ratio")
    daily_splits_df = (
        splits_df.filter(is_finite(ratio) & (ratio > 0))
        .distinct()
        .groupBy(col("ticker").alias("split_ticker"), "split_date")
        .agg(count("*").alias("day_splits"), product(ratio).alias("day_ratio"))
    )
    restatements_df = (
        versions.filter(col("metric") == SHARE_COUNT_METRIC)
        .withColumn(
            "old_count_seen", lag("last_confirmed_date").over(fact_history_window())
        )
        .filter(col("is_restatement") & ~col("is_tag_switch"))
        .withColumn("observed_ratio", try_divide("value", "previous_version_value"))
    )
    join_condition = (col("ticker") == col("split_ticker")) & col("split_date").between(
        date_add("old_count_seen", 1), col("first_filed_date")
    )
    comparison_df = (
        restatements_df.join(daily_splits_df, join_condition, "left")
        .groupBy("version_id", "ticker", "period_end", "observed_ratio")
        .agg(
            coalesce(F.sum("day_splits"), lit(0)).alias("splits"),
            product("day_ratio").alias("expected_ratio"),
        )
    )
    expected_ratio = col("expected_ratio")
    is_within_tolerance = (
        F.abs(col("observed_ratio") - expected_ratio)
        <= expected_ratio * _SPLIT_TOLERANCE
    )
    verdict = first_matching_label(
        {"no_split": expected_ratio.isNull(), "explained": is_within_tolerance},
        "mismatch",
    )
    return comparison_df.withColumn("verdict", verdict)
