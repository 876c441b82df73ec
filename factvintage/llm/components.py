"""Connected components for clustering near-duplicates."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, struct

from factvintage.llm.tables import join_with_skew_handling, materialize

LINK_SCHEMA = "high long, low long"

_LINKS_PER_TASK = 1_000_000


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with one edge to its smallest node from each other node."""
    nodes, inverse = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[
        label_components(len(nodes), inverse[: len(src)], inverse[len(src) :])
    ]
    return nodes[nodes != roots], roots[nodes != roots]


def contract_edges(
    edges: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Contract a task's edge stream into stars, buffering a bounded number of edges at a time."""

    def flush() -> pa.RecordBatch:
        endpoints = (np.concatenate(arrays) for arrays in zip(*buffer))
        return pa.record_batch(list(to_star_edges(*endpoints)), names=["high", "low"])

    buffer, edge_count = [], 0
    for src, dst in edges:
        buffer.append((src, dst))
        edge_count += len(src)
        if edge_count > 2 * _LINKS_PER_TASK:
            yield flush()
            buffer, edge_count = [], 0
    if edge_count:
        yield flush()


def with_component_ids(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = _LINKS_PER_TASK
) -> DataFrame:
    """Add ``component_id`` to each ``node``: the smallest ``first_id`` in its connected component.

    Also adds ``root``, the smallest node in the component. ``edges`` has the schema
    ``LINK_SCHEMA``, with the larger node first.
    """
    forest = _build_star_forest(edges, links_per_task).toDF("node", "root")
    root = coalesce("root", "node")
    with_roots = materialize(
        nodes.join(forest, "node", "left").withColumn("root", root)
    )
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_rows")
    )
    labelled = join_with_skew_handling(
        with_roots.select("root", struct(*nodes.columns).alias("own")),
        materialize(components.filter(col("n_rows") > 1)),
        ["root"],
        "left",
    )
    component_id = coalesce("component_id", "own.first_id").alias("component_id")
    return materialize(labelled.select("own.*", "root", component_id))


def _build_star_forest(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Connect every node directly to the smallest node in its component.

    Each iteration co-locates the edges to a node's smaller neighbours and contracts them within
    partitions, then redirects each edge to its target's smallest neighbour (pointer jumping).
    A root's *incoming* edges never need to share a partition, so components can be any size.
    """
    edges = materialize(edges)
    while True:
        num_partitions = edges.count() // links_per_task + 1
        partitioned = (
            edges.repartition("high")
            .coalesce(num_partitions)
            .sortWithinPartitions("high")
        )
        edges = materialize(partitioned.mapInArrow(_contract_partition, LINK_SCHEMA))
        endpoints = edges.select(
            posexplode(array("high", "low")).alias("is_target", "node"), "low"
        )
        degrees = endpoints.groupBy("node").agg(
            F.sum("is_target").alias("n_rows"),
            count("*").alias("degree"),
            F.min("low").alias("smallest"),
        )
        unconverged = materialize(degrees.filter("smallest < node AND degree > 1"))
        if unconverged.isEmpty():
            return edges
        joined = join_with_skew_handling(
            edges, unconverged.withColumnRenamed("node", "low"), ["low"], "left"
        )
        edges = materialize(
            joined.select("high", coalesce("smallest", "low").alias("low"))
        )


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        (batch["high"].to_numpy(), batch["low"].to_numpy()) for batch in batches
    )
