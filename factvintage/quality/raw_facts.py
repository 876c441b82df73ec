"""Check raw facts for data quality problems that staging would resolve silently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from factvintage.functions.logic import explode_matching_labels
from factvintage.operators.skew import SkewSplit, repartition_by_workload
from factvintage.sources.directory import get_listed_ciks, get_predecessor_pairs
from factvintage.sources.validation import REPORTED_VALUE_KEY, accepted


def find_conflicting_duplicates(raw_facts: DataFrame) -> DataFrame:
    """Return facts reported multiple times in one filing with different values.

    Duplicates are rare, so map-side aggregation would hold an entire input split in memory for
    little benefit. Only hot ``(cik, period_end)`` keys are aggregated before the shuffle.
    """
    period_key = ("cik", "period_end")
    skew_split = SkewSplit.measure(raw_facts, period_key).apply(accepted)
    partitioned_split = SkewSplit(
        repartition_by_workload(skew_split.ordinary, period_key, raw_facts.count()),
        skew_split.hot,
    )
    aggregations = (
        count("*").alias("copies"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    stats_df = partitioned_split.apply(
        lambda df: df.groupBy(*REPORTED_VALUE_KEY).agg(*aggregations)
    ).union()
    return stats_df.filter(col("min_value") != col("max_value"))


def find_identity_mismatches(
    raw_facts: DataFrame,
    universe: DataFrame,
    predecessors: DataFrame,
    directory: DataFrame,
) -> DataFrame:
    """Return a ``ticker`` and ``problem`` for each mismatch between filings and reference data."""
    filers_df = raw_facts.select("ticker", "cik").distinct()
    predecessor_pairs_df = (
        get_predecessor_pairs(predecessors)
        .distinct()
        .withColumn("is_former", lit(True))
    )
    cik_flags_df = filers_df.groupBy("cik").agg((count("*") > 1).alias("is_shared"))
    ticker_stats_df = (
        filers_df.join(predecessor_pairs_df, ["ticker", "cik"], "left")
        .join(get_listed_ciks(directory), "ticker", "left")
        .join(cik_flags_df, "cik")
        .groupBy("ticker")
        .agg(
            count_if(col("is_former").isNull()).alias("current_ciks"),
            bool_or("is_shared").alias("is_shared"),
            bool_or(col("cik") == col("listed_cik")).alias("matches_directory"),
        )
    )
    universe_tickers_df = universe.select("ticker", lit(True).alias("in_universe"))
    current_cik_count = col("current_ciks")
    problem = explode_matching_labels(
        {
            "no_data": current_cik_count.isNull(),
            "not_in_universe": col("in_universe").isNull(),
            "predecessor_only": current_cik_count == 0,
            "several_current_ciks": current_cik_count > 1,
            "shared_cik": col("is_shared"),
            "directory_differs": ~col("matches_directory"),
        }
    )
    return ticker_stats_df.join(universe_tickers_df, "ticker", "full").select(
        "ticker", problem.alias("problem")
    )
