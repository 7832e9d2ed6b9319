"""K-means clustering of sellers by their metrics, for comparison with the rule-based segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, expr, lit, sqrt, struct

from stallhouse.concurrency import run_concurrently
from stallhouse.models.segments import MIN_ORDERS
from stallhouse.operators.rows import create_local_df
from stallhouse.sources.tables import Table

CLUSTERS = 4
FEATURES = {
    "log_orders": "ln(order_count)",
    "log_revenue": "ln(item_revenue)",
    "cancellation_rate": "cancellation_rate",
    "late_delivery_rate": "late_delivery_rate",
    "average_review_score": "average_review_score",
}


def cluster_sellers(
    scorecard: DataFrame, output_dir: str, k: int = CLUSTERS, restarts: int = 5
) -> DataFrame:
    """Assign each seller with enough data to the nearest k-means centre, with the distance in standard deviations.

    K-means can converge to a poor local optimum, so the best of several restarts is kept. Centres are numbered by
    ascending order count and written to ``<output_dir>/centres``.
    """
    eligible = scorecard.filter(
        (col("order_count") >= MIN_ORDERS) & (col("item_revenue") > 0)
    )
    sellers = eligible.dropna(subset=["late_delivery_rate", "average_review_score"])
    features = _standardise_features(sellers)
    centres = (
        [] if sellers.isEmpty() else _fit_best_centres(sellers, features, k, restarts)
    )

    centre_rows = [(cluster_id, *centre) for cluster_id, centre in enumerate(centres)]
    schema = ", ".join(["cluster int", *[f"{name} double" for name in FEATURES]])
    spark = sellers.sparkSession
    Table(spark, f"{output_dir}/centres").replace(
        create_local_df(spark, centre_rows, schema).coalesce(1)
    )

    def distance_struct(cluster_id: int, centre: list[float]) -> Column:
        distance = sqrt(
            sum(
                (value - coordinate) ** 2 for value, coordinate in zip(features, centre)
            )
        )
        return struct(distance.alias("distance"), lit(cluster_id).alias("cluster"))

    nearest = array_min(
        array(
            *[
                distance_struct(*entry)
                for entry in enumerate(centres or [[0.0] * len(features)])
            ]
        )
    )
    return sellers.withColumn("nearest", nearest).select(
        "seller_id",
        "seller_city",
        "seller_state",
        "partner_segment",
        "nearest.cluster",
        "nearest.distance",
    )


def _standardise_features(sellers: DataFrame) -> list[Column]:
    """Scale the features to mean 0 and standard deviation 1. Constant features become 0."""
    stat_exprs = [
        f"struct(avg({sql}), stddev_pop({sql}), min({sql}) < max({sql}))"
        for sql in FEATURES.values()
    ]
    [feature_stats] = sellers.selectExpr(*stat_exprs).collect()
    return [
        (expr(sql) - mean) / stddev if has_variance else lit(0.0)
        for sql, (mean, stddev, has_variance) in zip(FEATURES.values(), feature_stats)
    ]


def _fit_best_centres(
    sellers: DataFrame, features: list[Column], k: int, restarts: int
) -> list[list[float]]:
    vectors = sellers.select(array_to_vector(array(*features)).alias("features"))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        return KMeans(k=k, seed=seed, solver="row").fit(vectors)

    models = run_concurrently(sellers.sparkSession, range(restarts), fit)
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())
