"""Approximate capacity planning metrics, computed with sketches whose size doesn't grow with the input."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    xxhash64,
)

from fleetledger.operators.joins import lookup_join, with_totals
from fleetledger.plans.reporting.reports import compute_storage_footprints
from fleetledger.schema import CONTAINER_KEY, VOLUME_KEY
from fleetledger.sources.inventory import Source, open_inventory

# 2^14 registers give a standard error of 0.8% on distinct counts.
HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# Frequent-item sketches are merged in two stages, so no task has to read a sketch from every input split.
SKETCH_GROUPS = 256


def approx_admin_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct services and volumes that depend on the containers on each admin's nodes."""
    inventory = open_inventory(spark, source)
    admins = inventory["nodes"].select("hostname", "admin_username")
    containers = lookup_join(inventory["containers"], admins, "hostname").select(
        *CONTAINER_KEY, "admin_username"
    )
    service_counts = containers.groupBy("admin_username").agg(
        count("*").alias("num_containers"),
        _approx_count_distinct("service_name").alias("approx_services"),
    )
    volume_counts = (
        lookup_join(inventory["volume_mounts"], containers, CONTAINER_KEY)
        .groupBy("admin_username")
        .agg(_approx_count_distinct(*VOLUME_KEY).alias("approx_volumes"))
    )
    return with_totals(service_counts, "admin_username", volume_counts)


def approx_footprint_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of mounted storage per container, grouped by node operating system."""
    inventory = open_inventory(spark, source)
    footprints = compute_storage_footprints(inventory).join(
        inventory["containers"].select(*CONTAINER_KEY, "hostname"), list(CONTAINER_KEY)
    )
    return (
        lookup_join(footprints, inventory["nodes"].select("hostname", "os"), "hostname")
        .groupBy("os")
        .agg(
            count("*").alias("num_containers"),
            F.max("total_size_kb").alias("max_kb"),
            percentile_approx(
                "total_size_kb", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
            ).alias("at"),
        )
        .selectExpr(
            "os",
            "num_containers",
            "max_kb",
            "at[0] AS p50_kb",
            "at[1] AS p90_kb",
            "at[2] AS p99_kb",
        )
    )


def approx_hot_volumes(
    spark: SparkSession, source: Source, *, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequently mounted volumes (heavy hitters) in one pass, without shuffling the mounts.

    The result includes every volume with at least `min_share` of all mounts, and none with less than half that
    share. The error in each count is less than `min_share / 4` of all mounts.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("min_share must be between 0.0001 and 1")
    # A sketch that tracks n items has a count error of at most 2.7 / n of its input rows.
    max_tracked = ceil(11 / min_share)
    top_k = ceil(2 / min_share)
    # The sketch takes a single string, so length-prefix the composite key to allow splitting it later.
    items = open_inventory(spark, source)["volume_mounts"].selectExpr(
        "concat(length(kind), ':', kind, volume_name) AS item",
        f"spark_partition_id() % {SKETCH_GROUPS} AS part",
    )
    return (
        items.groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_tracked}) AS sketch"),
            count("*").alias("mounts"),
        )
        # Group by a constant: a global aggregate also runs on empty input, which approx_top_k_combine can't handle.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("mounts").alias("mounts"),
        )
        .selectExpr("mounts", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(col("count") >= 0.75 * min_share * col("mounts"))
        .selectExpr("split(item, ':', 2) AS parts", "count")
        .selectExpr(
            "left(parts[1], int(parts[0])) AS kind",
            "substr(parts[1], int(parts[0]) + 1) AS volume_name",
            "count AS approx_mounts",
        )
    )


def _approx_count_distinct(*columns: str) -> Column:
    """Estimate the distinct count of `columns` with HyperLogLog.

    Hashing first reduces a composite key to one value and prevents the sketch from ignoring empty strings.
    """
    return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), HLL_PRECISION))
