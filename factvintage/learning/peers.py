"""K-means clustering of companies by margins and earnings quality."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, sqrt

from factvintage.operators.distributions import (
    cumulative_share,
    compute_value_distribution,
)
from factvintage.session import materialize

PEER_RATIOS = (
    "gross_margin",
    "operating_margin",
    "free_cash_flow_margin",
    "accruals_ratio",
)


def cluster_peers(screen_month: DataFrame, num_clusters: int) -> DataFrame:
    """Return each company's ``cluster_id`` and centroid ``distance`` for one month of the screen.

    Ratios are converted to percentiles, so neither scale nor outliers drive the clusters.
    Companies with any missing ratio are excluded.
    """
    features = materialize(_build_percentile_features(screen_month))
    num_clusters = min(num_clusters, features.select(*PEER_RATIOS).distinct().count())
    if num_clusters <= 1:
        assignments = features.withColumn("cluster_id", lit(0))
    else:
        vectors = VectorAssembler(
            inputCols=PEER_RATIOS, outputCol="features"
        ).transform(features)
        estimator = KMeans(
            k=num_clusters, seed=1, tol=0.005, predictionCol="cluster_id"
        )
        assignments = estimator.fit(vectors).transform(vectors)
    centroids = assignments.groupBy("cluster_id").agg(
        *(avg(name).alias(f"mean_{name}") for name in PEER_RATIOS)
    )
    distance = sqrt(sum((col(name) - col(f"mean_{name}")) ** 2 for name in PEER_RATIOS))
    # Safe to broadcast: one centroid per cluster, regardless of the number of companies.
    with_centroids = assignments.join(broadcast(centroids), "cluster_id")
    return with_centroids.select(
        "cik", "ticker", "cluster_id", distance.alias("distance")
    )


def _build_percentile_features(screen_month: DataFrame) -> DataFrame:
    complete_rows = screen_month.dropna(subset=PEER_RATIOS)
    unpivoted = complete_rows.unpivot(
        ["cik", "ticker"], list(PEER_RATIOS), "ratio", "value"
    )
    ranked = unpivoted.join(
        compute_value_distribution(unpivoted, ["ratio"]), ["ratio", "value"]
    )
    pivoted = ranked.groupBy("cik", "ticker").pivot("ratio", list(PEER_RATIOS))
    return pivoted.agg(F.max(cumulative_share()))
