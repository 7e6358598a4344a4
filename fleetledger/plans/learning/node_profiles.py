"""K-means clustering of nodes into workload profiles."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, expr, lit, log1p

from fleetledger.operators.joins import with_totals
from fleetledger.plans.learning import convergence
from fleetledger.sources.inventory import Inventory, Source, open_inventory
from fleetledger.sources.scratch import materialize

COUNTS = ("num_containers", "num_services", "num_local_volumes", "num_allocations")
FINE_CLUSTERS_PER_PROFILE = 16
NUM_RESTARTS = 100
# Clustering has converged once no centroid moves farther than this, in units of ln(1 + count).
CONVERGENCE_TOLERANCE = 0.02


def node_workload_clusters(
    spark: SparkSession, source: Source, *, profiles: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster nodes into workload profiles using k-means on four log-transformed counts.

    Profile 0 has the lightest workload. A single k-means run often ends in a poor local optimum, and each
    restart would rescan all nodes. Instead, Spark first computes many fine-grained clusters, the restarts run
    on their centroids on the driver, and Spark refines the best result on all nodes. Each step runs to
    convergence.
    """
    nodes = materialize(_build_workload_features(open_inventory(spark, source)))
    points = materialize(nodes.groupBy("point").agg(count("*").alias("weight")))
    if len(points.take(2)) < 2:
        return nodes.select("hostname", *COUNTS, lit(0).alias("profile"))

    vectors = points.withColumn("features", array_to_vector("point"))
    kmeans = KMeans(
        k=profiles * FINE_CLUSTERS_PER_PROFILE,
        weightCol="weight",
        tol=CONVERGENCE_TOLERANCE,
        seed=seed,
    )
    fine_model = kmeans.setMaxIter(convergence.GIVE_UP_AFTER).fit(vectors)
    convergence.require_convergence(
        "The clustering of nodes", fine_model.summary.numIter
    )
    centroids = _select_initial_centroids(
        *_compute_centroids(fine_model.transform(vectors), col("prediction")),
        profiles,
        seed,
    )
    # The loop terminates because every centroid move lowers the within-cluster sum of squares.
    while True:
        previous_centroids, (centroids, _) = centroids, _compute_centroids(
            points, _nearest_centroid(centroids)
        )
        if (
            len(centroids) == len(previous_centroids)
            and np.abs(centroids - previous_centroids).max() < CONVERGENCE_TOLERANCE
        ):
            break
    sorted_centroids = centroids[np.argsort(centroids.sum(axis=1))]
    return nodes.select(
        "hostname", *COUNTS, _nearest_centroid(sorted_centroids).alias("profile")
    )


def _build_workload_features(inventory: Inventory) -> DataFrame:
    containers_by_host = inventory["containers"].groupBy("hostname")
    node_counts = with_totals(
        inventory["nodes"].select("hostname"),
        "hostname",
        containers_by_host.agg(
            count("*").alias("num_containers"),
            count_distinct("service_name").alias("num_services"),
        ),
        inventory["local_volumes"]
        .groupBy("hostname")
        .agg(count("*").alias("num_local_volumes")),
        inventory["distributed_allocations"]
        .groupBy("hostname")
        .agg(count("*").alias("num_allocations")),
    )
    return node_counts.withColumn("point", array(*map(log1p, COUNTS)))


def _compute_centroids(
    points: DataFrame, cluster_col: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's weighted mean and total weight. Collects one row per cluster to the driver."""
    weighted_sums = [
        expr(f"sum(weight * point[{axis}])") for axis in range(len(COUNTS))
    ]
    cluster_stats = np.array(
        sorted(
            points.groupBy(cluster_col).agg(F.sum("weight"), *weighted_sums).collect()
        )
    )
    return cluster_stats[:, 2:] / cluster_stats[:, [1]], cluster_stats[:, 1]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distance_exprs = (
        " + ".join(f"pow(point[{axis}] - {x}D, 2)" for axis, x in enumerate(c))
        for c in centroids
    )
    candidates_sql = ", ".join(
        f"struct({distance} AS distance, {n} AS number)"
        for n, distance in enumerate(distance_exprs)
    )
    return expr(f"array_min(array({candidates_sql})).number")


def _select_initial_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Run weighted k-means with random restarts on a small set of points and return the lowest-cost centroids."""
    rng = np.random.default_rng(seed)
    runs = []
    for _ in range(NUM_RESTARTS):
        centroids = rng.choice(points, min(num_clusters, len(points)), replace=False)
        cost = np.inf
        while True:
            distances = np.square(points[:, None] - centroids).sum(axis=2)
            previous_cost = cost
            cost = weights @ distances.min(axis=1)
            if cost >= previous_cost:
                break
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [
                    np.average(points, 0, weights * (labels == n))
                    for n in np.unique(labels)
                ]
            )
        runs.append((cost, centroids))
    return min(runs, key=lambda run: run[0])[1]
