"""Entity resolution for registrants and tickers across share classes and reorganizations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, nullif

from factvintage.functions.identifiers import pad_cik
from factvintage.operators.graphs import connected_components, resolve_chains
from factvintage.session import materialize
from factvintage.sources.directory import get_listed_ciks, get_predecessor_pairs


def resolve_final_successors(
    predecessors: DataFrame, directory: DataFrame
) -> DataFrame:
    """Resolve each predecessor to its final successor registrant, with the number of hops."""
    successor = nullif("listed_cik", "cik")
    edges = (
        get_predecessor_pairs(predecessors)
        .join(get_listed_ciks(directory), "ticker", "left")
        .groupBy(col("cik").alias("node"))
        .agg(F.min(successor).alias("target"))
    )
    return resolve_chains(edges).select(
        col("node").alias("cik"),
        col("final").alias("final_cik"),
        col("hops").cast("int"),
        col("final").isNull().alias("endless"),
    )


def group_related_tickers(
    raw_facts: DataFrame, predecessors: DataFrame, directory: DataFrame
) -> DataFrame:
    """Group tickers that share registrants, directly or transitively."""
    raw_pairs = (
        raw_facts.select("ticker", "cik")
        .union(predecessors.select("ticker", "cik"))
        .union(directory.select("ticker", col("cik_str").cast("string")))
    )
    ticker_ciks = materialize(
        raw_pairs.dropna().withColumn("cik", pad_cik(col("cik"))).distinct()
    )
    # Linking each ticker to its CIK's minimum ticker connects them without generating all pairs.
    min_tickers = ticker_ciks.groupBy("cik").agg(F.min("ticker").alias("hub"))
    components = connected_components(
        ticker_ciks.join(min_tickers, "cik"), "ticker", "hub"
    )
    with_family = ticker_ciks.join(
        components.toDF("ticker", "component"), "ticker", "left"
    ).withColumn("family", coalesce("component", "ticker"))
    family_sizes = with_family.groupBy("family").agg(
        count_distinct("ticker").alias("family_tickers"),
        count_distinct("cik").alias("family_ciks"),
    )
    members = with_family.select("ticker", "family").distinct()
    return members.join(family_sizes, "family").select("ticker", *family_sizes.columns)
