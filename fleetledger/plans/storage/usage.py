"""Volume chargeback, usage, replication and storage server dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from fleetledger.operators.joins import with_match_flag, lookup_join, with_totals
from fleetledger.plans.reporting.views import get_distributed_allocations
from fleetledger.schema import CONTAINER_KEY, VOLUME_KEY
from fleetledger.sources.inventory import Source, open_inventory


def storage_chargeback(spark: SparkSession, source: Source) -> DataFrame:
    """Charge storage to service owners, splitting each volume evenly among the existing services that mount it.

    `mounted_kb` counts each of an owner's volumes in full; `charged_kb` counts only their services' shares.
    """
    inventory = open_inventory(spark, source)
    service_volumes = (
        inventory["volume_mounts"].select(*VOLUME_KEY, "service_name").distinct()
    )
    owner_shares = (
        lookup_join(service_volumes, inventory["services"], "service_name")
        .groupBy(*VOLUME_KEY, "developer")
        .agg(count("*").alias("shares"))
    )
    total_shares = owner_shares.groupBy(*VOLUME_KEY).agg(
        F.sum("shares").alias("all_shares")
    )
    return (
        lookup_join(
            owner_shares,
            total_shares.join(inventory["storage_volumes"], list(VOLUME_KEY)),
            VOLUME_KEY,
        )
        .groupBy("developer")
        .agg(
            count("*").alias("num_volumes"),
            F.sum("size_kb").alias("mounted_kb"),
            expr("sum(double(size_kb) * shares / all_shares) AS charged_kb"),
        )
    )


def unused_volumes(spark: SparkSession, source: Source) -> DataFrame:
    """Return volumes not mounted by any running container, with the reclaimable space across all replicas.

    The reason is 'unmounted' for a volume with no mounts, and 'idle' otherwise.
    """
    inventory = open_inventory(spark, source)
    running_containers = inventory["containers"].filter("state = 'running'")
    usage_counts = (
        with_match_flag(
            inventory["volume_mounts"],
            running_containers,
            CONTAINER_KEY,
            "running",
            unique=True,
        )
        .groupBy(*VOLUME_KEY)
        .agg(count("*").alias("num_mounts"), count_if("running").alias("num_running"))
    )
    replica_counts = (
        get_distributed_allocations(inventory)
        .groupBy(*VOLUME_KEY)
        .agg(count("*").alias("num_copies"))
    )
    return (
        with_totals(
            inventory["storage_volumes"], VOLUME_KEY, usage_counts, replica_counts
        )
        .filter("num_running = 0")
        .selectExpr(
            *VOLUME_KEY,
            "if(num_mounts = 0, 'unmounted', 'idle') AS reason",
            "size_kb * if(kind = 'distributed', num_copies, 1) AS reclaimable_kb",
        )
    )


def under_replicated_volumes(
    spark: SparkSession, source: Source, *, min_copies: int = 2
) -> DataFrame:
    """Return distributed volumes with fewer than `min_copies` replicas on ready nodes, and their service counts."""
    inventory = open_inventory(spark, source)
    ready_nodes = inventory["nodes"].filter("state = 'Ready'")
    replica_counts = (
        with_match_flag(
            inventory["distributed_allocations"],
            ready_nodes,
            "hostname",
            "ready",
            unique=True,
        )
        .groupBy("volume_name")
        .agg(
            count("*").alias("num_copies"), count_if("ready").alias("num_ready_copies")
        )
    )
    mounts = inventory["distributed_mounts"]
    service_counts = mounts.groupBy("volume_name").agg(
        count_distinct("service_name").alias("num_services")
    )
    volumes = inventory["distributed_volumes"].select("volume_name", "size_kb")
    return with_totals(volumes, "volume_name", replica_counts, service_counts).filter(
        col("num_ready_copies") < min_copies
    )


def storage_server_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the volumes, containers and services that depend on each remote storage server."""
    inventory = open_inventory(spark, source)
    volumes = inventory["global_volumes"].filter("server_ip IS NOT NULL")
    totals = volumes.groupBy("server_ip").agg(
        count("*").alias("num_volumes"), F.sum("size_kb").alias("total_kb")
    )
    dependent_counts = (
        lookup_join(inventory["global_mounts"], volumes, "volume_name")
        .groupBy("server_ip", "service_name")
        .agg(count_distinct("container_name").alias("containers"))
        .groupBy("server_ip")
        .agg(
            F.sum("containers").alias("num_containers"),
            count("*").alias("num_services"),
        )
    )
    return with_totals(totals, "server_ip", dependent_counts)
