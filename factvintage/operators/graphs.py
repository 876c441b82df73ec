"""Graph reachability over edge lists, in a logarithmic number of iterations.

Neighbours are aggregated instead of collected into arrays, so nodes of any degree are supported.
Every iteration is checkpointed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from factvintage.session import materialize


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each node to the terminal node of its chain using pointer jumping.

    ``links`` has one row per ``node``, with a nullable ``target``. Returns ``node``, ``final``
    and ``hops``; the last two are null if the chain leads into a cycle.

    Each iteration doubles the distance a pointer spans and resolves at least one node while any
    acyclic chain is unresolved. If it resolves none, all remaining chains lead into cycles.
    """
    is_terminal = col("target").isNull()
    pointers = materialize(
        links.select(
            "node",
            coalesce("target", "node").alias("final"),
            (~is_terminal).cast("long").alias("hops"),
            is_terminal.alias("done"),
        )
    )
    previous_count = None
    unresolved_count = pointers.filter(~col("done")).count()
    while unresolved_count not in (0, previous_count):
        pointers = materialize(_jump_pointers(pointers))
        previous_count = unresolved_count
        unresolved_count = pointers.filter(~col("done")).count()
    result_cols = (
        when(col("done"), col(name)).alias(name) for name in ("final", "hops")
    )
    return pointers.select("node", *result_cols)


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Advance each unresolved node's pointer to its target's target."""
    unresolved = pointers.filter(~col("done")).alias("here")
    joined = unresolved.join(
        pointers.alias("ahead"), col("here.final") == col("ahead.node"), "left"
    )
    advanced = joined.select(
        "here.node",
        coalesce("ahead.final", "here.final").alias("final"),
        (col("here.hops") + coalesce("ahead.hops", lit(0))).alias("hops"),
        coalesce("ahead.done", lit(True)).alias("done"),
    )
    return pointers.filter("done").unionByName(advanced).repartition("node")


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centred on its smallest node.
    """
    star_edges = materialize(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(star_edges):
        star_edges = materialize(_small_star(_large_star(star_edges)))
    roots = star_edges.select(col("low").alias("high"), "low").distinct()
    return star_edges.unionByName(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbours, "high")
        .select(node, "smallest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
