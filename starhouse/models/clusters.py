"""Customer segmentation using k-means on recency, order count and spend."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.scratch import stage, temporary_folder
from starhouse.session import run_concurrently

# Maps each feature to its source column in the customer report.
FEATURES = {
    "recency_z": "recency_months",
    "orders_z": "order_count",
    "spend_z": "total_sales",
}


def cluster_customers(
    report: DataFrame, clusters: int = 5, num_runs: int = 4, seed: int = 0
) -> DataFrame:
    """Return the three standardised features and cluster_id for each row of the customer report.

    The features are heavy-tailed, so each is floored at 0 and log-transformed. K-means runs on the
    distinct points weighted by customer count, which is exact. It only finds a local optimum, so
    the best of ``num_runs`` runs is kept. Each customer is assigned to the nearest centroid.
    """
    if clusters < 2:
        raise ValueError("clusters must be at least 2")
    log_features = (
        F.log1p(F.greatest(source, F.lit(0))).alias(name)
        for name, source in FEATURES.items()
    )
    points = _standardise_features(stage(report.select("customer_key", *log_features)))
    return points.withColumn(
        "cluster_id",
        _nearest_centroid(_fit_centroids(points, clusters, num_runs, seed)),
    )


def _standardise_features(points: DataFrame) -> DataFrame:
    def stddev_or_null(name: str) -> Column:
        return F.when(F.min(name) < F.max(name), F.stddev_pop(name))

    stats = points.agg(
        *(F.array(F.avg(name), stddev_or_null(name)) for name in FEATURES)
    ).first()
    return points.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
        }
    )


def _fit_centroids(
    points: DataFrame, clusters: int, num_runs: int, seed: int
) -> list[list[float]]:
    spark = points.sparkSession
    with temporary_folder(spark, "clusters") as scratch_dir:
        point_counts = points.groupBy(*FEATURES).agg(F.count("*").alias("weight"))
        weighted = stage(
            point_counts.select(F.array(*FEATURES).alias("position"), "weight"),
            scratch_dir,
        )
        first_points = weighted.take(clusters + 1)
        if len(first_points) <= clusters:
            return sorted(point.position for point in first_points)

        training = weighted.select(
            array_to_vector(F.col("position")).alias("features"), "weight"
        )
        fit_tasks = [
            partial(_fit_kmeans, training, clusters, seed + run)
            for run in range(num_runs)
        ]
        best_model = min(
            run_concurrently(spark, fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _fit_kmeans(training: DataFrame, clusters: int, seed: int) -> KMeansModel:
    return KMeans(
        k=clusters, weightCol="weight", seed=seed, maxIter=100, tol=0.005
    ).fit(training)


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the index of the centroid closest to each point."""
    distances = F.array(
        *(
            sum(
                (F.col(name) - value) ** 2
                for name, value in zip(FEATURES, centroid, strict=True)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
