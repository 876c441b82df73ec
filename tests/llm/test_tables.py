import random
from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import col, count, desc, floor, spark_partition_id, when

from factvintage.llm.batches import rebatch_by_group
from factvintage.llm.components import LINK_SCHEMA, with_component_ids
from factvintage.llm.tables import (
    flag_later_duplicates,
    join_with_skew_handling,
    with_running_totals,
)
from tests.llm.corpus import collect_row_counts


def skewed(spark):
    key = when(col("id") % 3 > 0, col("id") % 500)
    return spark.range(6000).withColumn("key", key)


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_skew_join_spreads_hot_key_across_partitions(strained):
    df = skewed(strained)
    joined_df = join_with_skew_handling(
        df, df.groupBy("key").agg(count("*").alias("n_rows")), ["key"]
    )
    assert all(
        size == n
        for (_, size), n in collect_row_counts(joined_df, "key", "n_rows").items()
    )
    assert joined_df.count() == 6000
    assert max_partition_size(joined_df) < 1000


def test_flags_later_duplicates_without_partition_skew(strained):
    df = skewed(strained).withColumn("place", floor(col("id") / 10))
    flagged_df = flag_later_duplicates(df, ["key"], ["place"]).withColumn(
        "task", spark_partition_id()
    )
    rows = flagged_df.collect()
    first_position_by_key = {}
    for row in sorted(rows, key=lambda row: row.place):
        assert row.is_later == (
            row.place > first_position_by_key.setdefault(row.key, row.place)
        )
    assert (
        max(sum(row.task == partition_id for row in rows) for partition_id in range(8))
        < 1500
    )


def test_running_totals_accumulate_across_partitions(strained):
    totals_df = with_running_totals(
        strained.range(500), [desc("id")], {"total": col("id")}
    )
    assert dict(totals_df.collect()) == dict(
        zip(range(499, -1, -1), accumulate(range(499, -1, -1)))
    )


def test_connected_components_converge_on_chain_and_star_graphs(strained):
    chain = random.Random(1).sample(range(100), 100)
    pairs = [*zip(chain, chain[1:]), *((300, leaf) for leaf in range(100, 300))]
    edges_df = strained.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], LINK_SCHEMA
    )
    nodes_df = strained.range(302).selectExpr("id AS node", "1000 - id AS first_id")
    components_df = with_component_ids(nodes_df, edges_df, links_per_task=100)
    sizes = collect_row_counts(components_df, "root", "component_id")
    assert sizes == {(0, 901): 100, (100, 700): 201, (301, 699): 1}


def test_rebatch_merges_groups_split_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(k, "int64")})
        for k in ([1, 2], [], [2], [2, 3])
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch, _ in rebatch_by_group(batches, ["key"])
    ]
    assert rebatched_keys == [[1], [2, 2, 2], [3]]
