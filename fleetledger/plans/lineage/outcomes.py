"""Outcome analysis over deployment lineage: rollback targets, failure streaks and test coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from fleetledger.operators.frames import union_all
from fleetledger.operators.joins import lookup_join
from fleetledger.operators.running import running_min, running_sum
from fleetledger.plans.lineage.versions import build_version_ancestry
from fleetledger.schema import DEPLOYMENT_KEY
from fleetledger.sources.inventory import Source, open_inventory
from fleetledger.sources.scratch import materialize

# Running aggregates split long paths into buckets of this many positions.
POSITIONS_PER_BUCKET = 16384


def rollback_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Find the nearest successful ancestor in the same environment for each failed deployment.

    Intermediate versions may have any environment or outcome. The target is null if no such ancestor exists.
    """
    ancestry = build_version_ancestry(open_inventory(spark, source)["deployments"])
    failures = ancestry.placed.filter("outcome = 'failed'").select(
        *DEPLOYMENT_KEY, "path", "position"
    )
    search_ranges = materialize(
        ancestry.stretches(failures).withColumnRenamed("first", "position")
    )

    # Forward-fill the last success seen to each search position, scanning each path by descending position.
    position_key = ["path", "environment", "position"]
    successes = ancestry.placed.filter("outcome = 'success'").selectExpr(
        *position_key, "struct(position, deployment_name, developer) AS success"
    )
    scan_rows = union_all([successes, search_ranges.select(*position_key).distinct()])
    sort_order = [desc("position"), col("success").isNull()]
    nearest_successes = running_min(
        scan_rows,
        position_key[:2],
        _descending_position_bucket(),
        sort_order,
        col("success"),
        "next_success",
    )

    targets = (
        lookup_join(
            search_ranges, nearest_successes.filter("success IS NULL"), position_key
        )
        .filter("next_success.position <= last")
        .groupBy(*DEPLOYMENT_KEY)
        .agg(
            expr(
                "min(struct(next_success.position + shift AS distance, next_success AS target)) AS best"
            )
        )
    )
    return failures.join(targets, list(DEPLOYMENT_KEY), "left").selectExpr(
        *DEPLOYMENT_KEY,
        "best.target.deployment_name AS target_name",
        "best.target.developer AS target_developer",
        "best.distance",
    )


def failure_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Count the consecutive failures ending at each failed deployment, and the distinct developers involved."""
    ancestry = build_version_ancestry(
        open_inventory(spark, source)["deployments"].filter("outcome = 'failed'")
    )

    # Flag only each developer's first failure in a streak, so distinct counts can be computed as sums.
    max_positions = ancestry.placed.groupBy("path", "developer").agg(
        F.max("position").alias("highest")
    )
    start_positions = max_positions.selectExpr(
        "developer", "path", "highest AS position", "struct(path, highest) AS origin"
    )
    first_failures = (
        lookup_join(
            ancestry.legs(start_positions), max_positions, ["path", "developer"]
        )
        .groupBy("origin")
        .agg(expr("bool_or(leg > 0 AND highest >= lowest) AS failed_before"))
        .filter("NOT failed_before")
        .selectExpr("origin.path", "origin.highest AS position", "1 AS debut")
    )
    positions = ancestry.placed.select("path", "position")
    flagged_positions = materialize(
        positions.join(first_failures, ["path", "position"], "left").fillna(
            {"debut": 0}
        )
    )
    running_counts = running_sum(
        flagged_positions,
        ["path"],
        _descending_position_bucket(),
        [desc("position")],
        col("debut"),
        "debuts",
    )

    path_segments = ancestry.legs(
        ancestry.placed.select(*DEPLOYMENT_KEY, "path", "position")
    )
    return (
        lookup_join(
            path_segments,
            running_counts.withColumnRenamed("position", "lowest"),
            ["path", "lowest"],
        )
        .groupBy(*DEPLOYMENT_KEY)
        .agg(
            expr("sum(last - lowest + 1) AS streak_length"),
            F.sum("debuts").alias("num_developers"),
        )
    )


def untested_production_services(
    spark: SparkSession,
    source: Source,
    *,
    production: str = "produzione",
    testing: str = "test",
) -> DataFrame:
    """Find services released to production without a successful test deployment earlier in the same chain."""
    inventory = open_inventory(spark, source)
    ancestry = build_version_ancestry(inventory["deployments"])

    def get_deployed_services(environment: str) -> DataFrame:
        deployments = ancestry.placed.filter(col("environment") == environment)
        return lookup_join(inventory["deployed_services"], deployments, DEPLOYMENT_KEY)

    tested_services = (
        get_deployed_services(testing)
        .filter("outcome = 'success'")
        .groupBy("path", "service_name")
        .agg(F.max("position").alias("earliest_test"))
    )
    release_cols = ["deployment_name", "service_name", "developer", "outcome"]
    path_segments = ancestry.legs(
        get_deployed_services(production).select(*release_cols, "path", "position")
    )
    return (
        lookup_join(path_segments, tested_services, ["path", "service_name"], "left")
        .groupBy(*release_cols)
        .agg(expr("count_if(earliest_test >= lowest) AS num_tests"))
        .filter("num_tests = 0")
        .drop("num_tests")
    )


def _descending_position_bucket() -> Column:
    return expr(f"-(position DIV {POSITIONS_PER_BUCKET})")
