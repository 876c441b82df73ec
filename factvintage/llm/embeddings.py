"""Near-duplicate embedding detection using the epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least ``t`` are at most ``epsilon = sqrt(2 - 2t)`` apart,
and projecting onto the leading principal axes cannot increase that distance. Vectors are sorted by
their cell in a grid of width epsilon on those axes. The sorted sequence is then self-joined by
recursively splitting intervals and pruning pairs whose bounding boxes are more than epsilon apart.
Spark joins recurse down to blocks, and tasks continue within each block pair. The result is exact.

Pruning depends on the data. If no axis has a spread greater than epsilon, few pairs are pruned and
the work is quadratic in the number of vectors per label, although task size remains bounded.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zip_with,
)

from factvintage.llm.batches import is_run_start
from factvintage.llm.components import label_components, with_component_ids
from factvintage.llm.tables import join_with_skew_handling, materialize

_VECTOR_KEY = ["digest", "check"]
_BLOCK_SCHEMA = """
    space long, slice long, number long, low array<double>, high array<double>,
    nodes array<long>, copies array<long>, vectors {vector_type}
"""
_NUM_PRINCIPAL_AXES = 12
_MAX_VALUES_PER_BLOCK = 1 << 20
_MAX_PCA_DIMENSIONS = 1024
_FAN_OUT_BITS = 4
_LEAF_SIZE = 256
_ROUNDING_TOLERANCE = 1e-7


def find_embedding_components(
    vectors: DataFrame, threshold: float = 0.93, block_size: int = 10_000
) -> DataFrame:
    """Find connected components of similar embeddings within each ``label``.

    Two rows are linked if the cosine similarity of their ``embedding`` is at least ``threshold``.
    Returns each row's ``vec_id``, ``n_links`` (number of linked rows), ``component_id`` (the minimum
    id in its component), and ``kept`` (whether the row has that minimum id).

    A row has no links if its label is null, or if its vector is null, zero, or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows count as
    separate, mutually linked vectors. Rows with a null id are linked normally but never kept.

    A block holds at most ``block_size`` vectors and about a million values. It is shuffled once
    per nearby block, so larger blocks reduce shuffle cost without changing the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie between -1 and 1")
    epsilon = math.sqrt(2 - 2 * threshold) + _ROUNDING_TOLERANCE
    keyed = _with_vector_keys(vectors)
    row_keys = materialize(keyed.select("vec_id", *_VECTOR_KEY))
    vector_groups = keyed.filter("is_usable").groupBy(*_VECTOR_KEY, "space", "vector")
    distinct_vectors = materialize(
        vector_groups.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("n_rows")
        ).withColumn("node", monotonically_increasing_id())
    )
    axes = _fit_principal_axes(distinct_vectors)
    blocks = _build_sorted_blocks(distinct_vectors, axes, epsilon, block_size)
    matches = materialize(
        _find_candidate_block_pairs(blocks, epsilon).mapInArrow(
            partial(_join_blocks, axes=axes, threshold=threshold, epsilon=epsilon),
            "node long, neighbours long, centre long",
        )
    )
    degrees = matches.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
    edges = matches.filter("centre < node").select("node", "centre").toDF("high", "low")
    nodes = distinct_vectors.drop("space", "vector").join(degrees, "node", "left")
    components = with_component_ids(nodes, edges)
    labelled = join_with_skew_handling(row_keys, components, _VECTOR_KEY, "left")
    component_id = coalesce("component_id", "vec_id")
    n_links = coalesce("neighbours", lit(0)) + coalesce(col("n_rows") - 1, lit(0))
    return labelled.select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def _with_vector_keys(vectors: DataFrame) -> DataFrame:
    """Add a deduplication key and a ``space`` hash of the label and vector dimension.

    Keys of unusable rows also include ``vec_id`` to keep them separate. Single-precision input is
    preserved for storage and shuffles; tasks upcast it before computing.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_usable = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    rows = vectors.select(
        col("vec_id").cast("long"),
        xxhash64("label", array_size(vector)).alias("space"),
        vector.alias("vector"),
        coalesce(is_usable, lit(False)).alias("is_usable"),
    )
    salt = when(~col("is_usable"), col("vec_id"))
    hash_cols = ["is_usable", salt, "space", "vector"]
    return rows.withColumns(
        {name: xxhash64(lit(name), *hash_cols) for name in _VECTOR_KEY}
    )


def _normalize_vectors(values: pa.Array, n_vectors: int) -> np.ndarray:
    """Reshape flattened vectors of equal dimension into L2-normalized float64 rows."""
    matrix = values.to_numpy().astype(np.float64).reshape(n_vectors, -1)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_group_slices(*keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each group of consecutive rows with equal keys."""
    return starmap(
        slice, pairwise([*np.flatnonzero(is_run_start(*keys)).tolist(), len(keys[0])])
    )


def _pad_or_truncate(vectors: np.ndarray, n_dims: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``n_dims``. This never increases pairwise distances."""
    return np.pad(vectors[:, :n_dims], ((0, 0), (0, max(n_dims - vectors.shape[1], 0))))


def _leading_coordinates(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Normalize vectors of varying dimension and return their first ``n_dims`` coordinates."""
    groups = (
        vectors[rows] for rows in _iter_group_slices(vectors.value_lengths().to_numpy())
    )
    return np.vstack(
        [
            _pad_or_truncate(_normalize_vectors(group.flatten(), len(group)), n_dims)
            for group in groups
        ]
    )


def _fit_principal_axes(distinct_vectors: DataFrame) -> np.ndarray:
    """Fit PCA on the normalized vectors and return the leading axes as orthonormal columns."""
    n_dims = min(
        distinct_vectors.agg(F.max(array_size("vector"))).first()[0] or 1,
        _MAX_PCA_DIMENSIONS,
    )

    def accumulate_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            points = np.insert(
                _leading_coordinates(batch["vector"], n_dims), 0, 1, axis=1
            )
            moments += points.T @ points
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "sum": moments.reshape(-1)}
        )

    partial_sums = distinct_vectors.select("vector").mapInArrow(
        accumulate_moments, "cell long, sum double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
    moments = np.zeros((n_dims + 1, n_dims + 1))
    moments.flat[sums["cell"].to_numpy()] = sums["sum"].to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :_NUM_PRINCIPAL_AXES].copy()


def _build_sorted_blocks(
    distinct_vectors: DataFrame, axes: np.ndarray, epsilon: float, block_size: int
) -> DataFrame:
    """Sort vectors by grid cell and split each ``space`` into blocks with bounding boxes.

    Ordering blocks by ``slice`` and ``number`` gives grid order. A dense cell spans multiple blocks.
    """

    def compute_grid_cells(vectors: pa.Array) -> pa.Array:
        cells = np.floor(
            _leading_coordinates(vectors, len(axes)) @ axes / epsilon
        ).astype(np.int32)
        return pa.array(list(cells), pa.list_(pa.int32()))

    def split_into_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_numbers = count()
        for batch in batches:
            max_vectors = (
                _MAX_VALUES_PER_BLOCK // batch["vector"].value_lengths().to_numpy()
            )
            block_indices = np.arange(len(batch)) // max_vectors.clip(1, block_size)
            for rows in map(
                batch.__getitem__,
                _iter_group_slices(batch["space"].to_numpy(), block_indices),
            ):
                points = _leading_coordinates(rows["vector"], len(axes)) @ axes
                block = {
                    "space": rows["space"][0].as_py(),
                    "slice": rows["slice"][0].as_py(),
                    "number": next(block_numbers),
                    "low": points.min(axis=0),
                    "high": points.max(axis=0),
                    "nodes": rows["node"].to_numpy(),
                    "copies": rows["n_rows"].to_numpy(),
                    "vectors": rows["vector"].flatten().to_numpy(),
                }
                yield pa.RecordBatch.from_pylist([block])

    sort_keys = ["space", "cell", "node"]
    cell = arrow_udf(compute_grid_cells, "array<int>")("vector").alias("cell")
    with_cells = materialize(
        distinct_vectors.select("space", cell, "node", "n_rows", "vector")
    )
    sorted_vectors = with_cells.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with_partition_ids = sorted_vectors.withColumn("slice", spark_partition_id())
    schema = _BLOCK_SCHEMA.format(vector_type=dict(distinct_vectors.dtypes)["vector"])
    return materialize(with_partition_ids.mapInArrow(split_into_blocks, schema))


def _find_candidate_block_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Return the contents of block pairs within epsilon, with ``one`` at or before ``other``."""
    max_partition_id, max_block_number = blocks.agg(
        F.max("slice"), F.max("number")
    ).first()
    partition_stride = (max_block_number or 0) + 1
    blocks = blocks.withColumn(
        "address", col("slice") * partition_stride + col("number")
    )
    pairs = find_nearby_blocks(
        blocks, ((max_partition_id or 0) + 1) * partition_stride, epsilon
    )
    payload = struct("address", "nodes", "copies", "vectors")
    for side in ("one", "other"):
        side_blocks = blocks.select(
            col("address").alias(f"{side}_address"), payload.alias(side)
        )
        pairs = pairs.withColumnRenamed(side, f"{side}_address").join(
            side_blocks, f"{side}_address"
        )
    return pairs.select("one", "other")


def find_nearby_blocks(
    blocks: DataFrame, n_addresses: int, epsilon: float
) -> DataFrame:
    """Return pairs of block addresses whose bounding boxes (``low``, ``high``) are within epsilon.

    The recursion starts by pairing each space's full address range with itself. Each level splits
    both intervals of every remaining pair into at most 16 subintervals.
    """
    bounds = blocks.select(
        "space", "address", posexplode(arrays_zip("low", "high")).alias("axis", "box")
    )
    squared_gaps = zip_with(
        "one_box",
        "other_box",
        lambda a, b: greatest(a["low"] - b["high"], b["low"] - a["high"], lit(0.0))
        ** 2,
    )
    is_nearby = aggregate(squared_gaps, lit(0.0), lambda acc, x: acc + x) <= epsilon**2
    root_id = lit(0).cast("long")
    pairs = blocks.select(
        "space", root_id.alias("one"), root_id.alias("other")
    ).distinct()
    for shift in reversed(range(0, n_addresses.bit_length(), _FAN_OUT_BITS)):
        intervals = materialize(
            bounds.groupBy("space", shiftright("address", shift).alias("part"), "axis")
            .agg(F.min("box.low").alias("low"), F.max("box.high").alias("high"))
            .groupBy("space", "part")
            .agg(sort_array(collect_list(struct("axis", "low", "high"))).alias("box"))
            .withColumn("whole", shiftright("part", _FAN_OUT_BITS))
        )
        for side in ("one", "other"):
            subintervals = intervals.toDF("space", f"{side}_part", f"{side}_box", side)
            pairs = pairs.join(subintervals, ["space", side])
        nearby_pairs = pairs.filter((col("one_part") <= col("other_part")) & is_nearby)
        pairs = materialize(
            nearby_pairs.select("space", "one_part", "other_part").toDF(
                "space", "one", "other"
            )
        )
    return pairs.drop("space")


def _join_blocks(
    batches: Iterable[pa.RecordBatch],
    axes: np.ndarray,
    threshold: float,
    epsilon: float,
) -> Iterator[pa.RecordBatch]:
    """For each block pair, yield each linked node's neighbour row count and local component id."""
    for batch in batches:
        for left, right in zip(batch["one"], batch["other"]):
            blocks = [left] if left["address"] == right["address"] else [left, right]
            nodes, row_counts, values = (
                pa.concat_arrays([block[name].values for block in blocks])
                for name in ("nodes", "copies", "vectors")
            )
            unit_vectors, n_nodes = _normalize_vectors(values, len(nodes)), len(nodes)
            intervals = slice(0, len(left["nodes"])), slice(
                n_nodes - len(right["nodes"]), n_nodes
            )
            leaf_pairs = _iter_candidate_leaf_pairs(
                _pad_or_truncate(unit_vectors, len(axes)) @ axes, *intervals, epsilon
            )
            edges = (
                _find_similar_pairs(unit_vectors, rows, columns, threshold)
                for rows, columns in leaf_pairs
            )
            yield _aggregate_edges(edges, nodes.to_numpy(), row_counts.to_numpy())


def _find_similar_pairs(
    unit_vectors: np.ndarray, rows: slice, columns: slice, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of similar vector pairs across two intervals, with ``left < right``."""
    left, right = np.nonzero(unit_vectors[rows] @ unit_vectors[columns].T >= threshold)
    left = left + rows.start
    right = right + columns.start
    return left[left < right], right[left < right]


def _aggregate_edges(
    edges: Iterable[tuple[np.ndarray, np.ndarray]],
    nodes: np.ndarray,
    row_counts: np.ndarray,
) -> pa.RecordBatch:
    """Aggregate edges into neighbour counts and components, one leaf at a time to bound memory."""
    neighbour_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in edges:
        np.add.at(neighbour_counts, left, row_counts[right])
        np.add.at(neighbour_counts, right, row_counts[left])
        if (needs_merge := roots[left] != roots[right]).any():
            roots = label_components(
                len(nodes), roots[left[needs_merge]], roots[right[needs_merge]]
            )[roots]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    summary = pa.record_batch(
        {"node": nodes, "neighbours": neighbour_counts, "centre": min_nodes[roots]}
    )
    return summary.filter(pa.array(neighbour_counts > 0))


def _iter_candidate_leaf_pairs(
    points: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Bisect the longer interval until both are leaf-sized, pruning pairs more than epsilon apart.

    Pairs whose first interval lies entirely after the second are skipped, as the symmetric pair
    covers them.
    """
    stack = [(left, right)]
    while stack:
        rows, columns = stack.pop()
        a, b = points[rows], points[columns]
        gaps = np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0))
        if rows.start >= columns.stop or np.linalg.norm(gaps.clip(min=0)) > epsilon:
            continue
        if max(len(a), len(b)) <= _LEAF_SIZE:
            yield rows, columns
        elif len(a) >= len(b):
            stack += [(half, columns) for half in _split_interval(rows)]
        else:
            stack += [(rows, half) for half in _split_interval(columns)]


def _split_interval(interval: slice) -> tuple[slice, slice]:
    midpoint = (interval.start + interval.stop) // 2
    return slice(interval.start, midpoint), slice(midpoint, interval.stop)
