"""Analysis of the services included in each deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from fleetledger.operators.joins import (
    filter_matched,
    lookup_join,
    tiled_join,
    with_totals,
)
from fleetledger.operators.overlaps import find_overlapping_pairs, find_similar_pairs
from fleetledger.plans.lineage.versions import rename_key_to_previous, with_is_latest
from fleetledger.schema import DEPLOYMENT_KEY, PREVIOUS_DEPLOYMENT_KEY
from fleetledger.sources.inventory import Source, open_inventory


def deployment_service_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the services added or removed by each deployment whose previous version is in the inventory."""
    inventory = open_inventory(spark, source)
    deployments = inventory["deployments"]
    deployed_services = inventory["deployed_services"]
    existing_keys = rename_key_to_previous(deployments.select(*DEPLOYMENT_KEY))
    successors = filter_matched(
        deployments.select(*DEPLOYMENT_KEY, *PREVIOUS_DEPLOYMENT_KEY),
        existing_keys,
        PREVIOUS_DEPLOYMENT_KEY,
        unique=True,
    )
    diff_key = [*DEPLOYMENT_KEY, "service_name"]
    current_services = filter_matched(
        deployed_services, successors, DEPLOYMENT_KEY, unique=True
    ).selectExpr(*diff_key, "true AS is_own")
    previous_services = tiled_join(
        successors, rename_key_to_previous(deployed_services), PREVIOUS_DEPLOYMENT_KEY
    ).selectExpr(*diff_key, "false AS is_own")
    return (
        current_services.union(previous_services)
        .groupBy(*diff_key)
        .agg(
            expr(
                "CASE WHEN bool_and(is_own) THEN 'added' WHEN NOT bool_or(is_own) THEN 'removed' END AS effect"
            )
        )
        .filter("effect IS NOT NULL")
    )


def current_release_health(spark: SparkSession, source: Source) -> DataFrame:
    """Return desired and running replica counts for the latest version of each chain.

    Only services present in the inventory are counted.
    """
    inventory = open_inventory(spark, source)
    latest_deployments = (
        with_is_latest(inventory["deployments"])
        .filter("is_latest")
        .select(*DEPLOYMENT_KEY, "outcome")
    )
    running_counts = (
        inventory["containers"]
        .filter("state = 'running'")
        .groupBy("service_name")
        .count()
    )
    services = with_totals(
        inventory["services"].select("service_name", "num_replicas"),
        "service_name",
        running_counts,
    )
    current_services = filter_matched(
        inventory["deployed_services"], latest_deployments, DEPLOYMENT_KEY, unique=True
    )
    health = (
        lookup_join(current_services, services, "service_name")
        .groupBy(*DEPLOYMENT_KEY)
        .agg(
            count("*").alias("num_linked"),
            F.sum("num_replicas").alias("wanted_replicas"),
            F.sum("count").alias("num_running"),
            count_if(col("count") == 0).alias("num_services_down"),
        )
    )
    return with_totals(latest_deployments, DEPLOYMENT_KEY, health)


def co_deployed_services(
    spark: SparkSession, source: Source, *, min_together: int = 3
) -> DataFrame:
    """Find pairs of services that share at least `min_together` deployments.

    `coupling` is the Jaccard similarity of the two services' sets of deployments.
    """
    deployed_services = open_inventory(spark, source)["deployed_services"]
    service_deployments = deployed_services.select(
        col("service_name").alias("owner"), struct(*DEPLOYMENT_KEY).alias("item")
    )
    return find_overlapping_pairs(service_deployments, min_together).selectExpr(
        "owner_a AS service_a",
        "owner_b AS service_b",
        "shared AS num_together",
        "size_a AS num_a",
        "size_b AS num_b",
        "shared / (size_a + size_b - shared) AS coupling",
    )


def similar_deployments(
    spark: SparkSession,
    source: Source,
    *,
    min_similarity: float = 0.8,
    min_services: int = 3,
) -> DataFrame:
    """Find deployment pairs in the same environment with near-identical service sets, with no false negatives."""
    deployment_services = open_inventory(spark, source)["deployed_services"].selectExpr(
        "struct(environment, deployment_name) AS owner",
        "struct(environment, service_name) AS item",
    )
    return find_similar_pairs(
        deployment_services, min_similarity, min_services
    ).selectExpr(
        "owner_a.environment",
        "owner_a.deployment_name AS deployment_a",
        "owner_b.deployment_name AS deployment_b",
        "similarity",
    )
