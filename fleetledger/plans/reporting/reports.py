"""The five standard reports as lazy DataFrames. `exports` runs them and writes the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from fleetledger.operators.frames import filter_max_with_ties
from fleetledger.operators.joins import lookup_join
from fleetledger.plans.reporting.views import (
    count_mounts_per_container,
    get_mounts_with_size,
)
from fleetledger.schema import CONTAINER_KEY
from fleetledger.sources.inventory import Inventory


def find_multi_environment_owners(
    inventory: Inventory, min_replicas: int, min_environments: int
) -> DataFrame:
    """Return owners whose services with `num_replicas >= min_replicas` together span at least `min_environments`."""
    replicated_services = inventory["services"].filter(
        col("num_replicas") >= min_replicas
    )
    service_environments = (
        inventory["deployed_services"].select("service_name", "environment").distinct()
    )
    return (
        lookup_join(service_environments, replicated_services, "service_name")
        .groupBy("developer")
        .agg(count_distinct("environment").alias("num_environments"))
        .filter(col("num_environments") >= min_environments)
    )


def summarize_outcomes(
    inventory: Inventory, seniority: str, outcome: str, threshold: int
) -> DataFrame:
    """Return the deployment count and mean `num_services` per developer for the given seniority and outcome.

    Only developers whose exact mean exceeds `threshold` are included.
    The mean is a decimal, so 201/200 is rounded up to 1.01 rather than down as a double would be.
    """
    developers = inventory["developers"].filter(col("seniority") == seniority)
    return (
        inventory["deployments"]
        .filter(col("outcome") == outcome)
        .groupBy("developer")
        .agg(
            count("*").alias("num_deployments"),
            F.sum("num_services").cast("decimal(20)").alias("total"),
        )
        .filter(col("total") > col("num_deployments").cast("decimal(20)") * threshold)
        .join(developers.selectExpr("username AS developer"), "developer")
        # For equal counts, sorting by total is equivalent to sorting by exact mean.
        .orderBy(desc("num_deployments"), desc("total"), "developer")
        .selectExpr(
            "developer",
            "num_deployments",
            "round(total / num_deployments, 2) AS avg_services",
        )
    )


def compute_storage_footprints(inventory: Inventory) -> DataFrame:
    """Compute the total and minimum volume size per container. Shared volumes count in full for each container."""
    return (
        get_mounts_with_size(inventory)
        .groupBy(*CONTAINER_KEY)
        .agg(
            F.sum("size_kb").alias("total_size_kb"),
            F.min("size_kb").alias("min_size_kb"),
        )
    )


def find_read_only_containers(inventory: Inventory) -> DataFrame:
    """Return containers with at least one mount and only `r--` mounts. Both counts are computed in one pass."""
    counts = count_mounts_per_container(get_mounts_with_size(inventory))
    return counts.filter("num_read_only = num_mounts").select(
        *CONTAINER_KEY, "num_read_only", "num_mounts"
    )


def count_services_per_host(inventory: Inventory) -> DataFrame:
    hosted_containers = inventory["containers"].filter("hostname IS NOT NULL")
    return hosted_containers.groupBy("hostname").agg(
        count_distinct("service_name").alias("num_services")
    )


def find_most_shared_nodes(inventory: Inventory) -> DataFrame:
    """Find the hosts with the most distinct services, then inner join to `nodes` to add their admins."""
    top_hosts = filter_max_with_ties(count_services_per_host(inventory), "num_services")
    return top_hosts.join(
        inventory["nodes"].select("hostname", "admin_username"), "hostname"
    )
