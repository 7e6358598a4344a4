"""Load and risk metrics per node, service and admin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    spark_partition_id,
)

from fleetledger.operators.joins import filter_matched, lookup_join, with_totals
from fleetledger.operators.running import exclusive_prefix_sum
from fleetledger.sources.inventory import Source, open_inventory
from fleetledger.sources.scratch import materialize


def node_failure_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the running services and the volumes for which each node is a single point of failure."""
    inventory = open_inventory(spark, source)
    placements = (
        inventory["containers"]
        .groupBy("service_name", "hostname")
        .agg(expr("bool_or(state = 'running') AS running"))
    )
    service_counts = placements.groupBy("hostname").agg(
        count("*").alias("num_services")
    )
    services_down = (
        _find_single_placements(placements.filter("running"), "service_name")
        .groupBy("hostname")
        .agg(count("*").alias("num_services_down"))
    )
    single_copies = _find_single_placements(
        inventory["distributed_allocations"], "volume_name"
    )
    volumes_lost = (
        inventory["distributed_volumes"]
        .join(single_copies, "volume_name")
        .unionByName(inventory["local_volumes"])
        .groupBy("hostname")
        .agg(count("*").alias("num_volumes_lost"), F.sum("size_kb").alias("lost_kb"))
    )
    nodes = inventory["nodes"].select("hostname", "admin_username")
    return with_totals(nodes, "hostname", service_counts, services_down, volumes_lost)


def service_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each service by its running replicas on ready nodes: down, degraded, single_node or ok."""
    inventory = open_inventory(spark, source)
    running_counts = (
        inventory["containers"]
        .filter("state = 'running'")
        .groupBy("service_name", "hostname")
        .count()
    )
    healthy_counts = (
        filter_matched(
            running_counts,
            inventory["nodes"].filter("state = 'Ready'"),
            "hostname",
            unique=True,
        )
        .groupBy("service_name")
        .agg(F.sum("count").alias("num_healthy"), count("*").alias("num_healthy_nodes"))
    )
    services = inventory["services"].select("service_name", "developer", "num_replicas")
    return with_totals(services, "service_name", healthy_counts).selectExpr(
        "*",
        """CASE WHEN num_healthy = 0 THEN 'down'
                WHEN num_healthy < num_replicas THEN 'degraded'
                WHEN num_healthy_nodes = 1 THEN 'single_node'
                ELSE 'ok' END AS status""",
    )


def admin_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Count each admin's nodes, containers and services, and find their node with the most services."""
    inventory = open_inventory(spark, source)
    nodes = inventory["nodes"]
    node_counts = nodes.groupBy("admin_username").agg(
        count("*").alias("num_nodes"),
        expr("count_if(state != 'Ready') AS num_not_ready"),
    )
    placements = inventory["containers"].groupBy("hostname", "service_name").count()
    placements = lookup_join(
        placements, nodes.select("hostname", "admin_username"), "hostname"
    )
    workload = placements.groupBy("admin_username").agg(
        F.sum("count").alias("num_containers"),
        count_distinct("service_name").alias("num_services"),
    )
    critical_nodes = (
        placements.groupBy("admin_username", "hostname")
        .agg(count("*").alias("services"))
        .groupBy("admin_username")
        .agg(expr("min(struct(-services, hostname)).hostname AS critical_hostname"))
    )
    admins = inventory["admins"].selectExpr("username AS admin_username")
    return with_totals(admins, "admin_username", node_counts, workload, critical_nodes)


def node_storage_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all nodes by the total size of their local volumes and distributed copies. Ties share a rank."""
    inventory = open_inventory(spark, source)
    local_usage = (
        inventory["local_volumes"]
        .groupBy("hostname")
        .agg(F.sum("size_kb").alias("local_kb"))
    )
    distributed_usage = (
        lookup_join(
            inventory["distributed_allocations"],
            inventory["distributed_volumes"],
            "volume_name",
        )
        .groupBy("hostname")
        .agg(F.sum("size_kb").alias("distributed_kb"))
    )
    usage = with_totals(
        inventory["nodes"].select("hostname"),
        "hostname",
        local_usage,
        distributed_usage,
    )
    usage = materialize(usage.selectExpr("*", "local_kb + distributed_kb AS total_kb"))

    usage_counts = (
        usage.groupBy("total_kb").count().repartitionByRange(desc("total_kb"))
    )
    usage_counts = materialize(usage_counts.withColumn("range", spark_partition_id()))
    ranked, _ = exclusive_prefix_sum(
        usage_counts, col("range"), [desc("total_kb")], col("count"), "num_larger"
    )
    return lookup_join(usage, ranked, "total_kb").selectExpr(
        *usage.columns, "num_larger + 1 AS usage_rank"
    )


def _find_single_placements(placements: DataFrame, key_column: str) -> DataFrame:
    """Return the `key_column` values that have exactly one placement, with its `hostname`."""
    host_counts = placements.groupBy(key_column).agg(
        count("*").alias("hosts"), F.min("hostname").alias("hostname")
    )
    return host_counts.filter("hosts = 1").drop("hosts")
