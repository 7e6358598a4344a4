"""Simple inventory queries, each covering one of the relational operations used in the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr

from fleetledger.operators.frames import filter_max_with_ties, union_all
from fleetledger.operators.joins import lookup_join
from fleetledger.plans.reporting.reports import count_services_per_host
from fleetledger.plans.reporting.views import run_sql
from fleetledger.schema import CONTAINER_KEY, DEPLOYMENT_KEY, SPLIT_TABLE_NAMES
from fleetledger.sources.inventory import Source, open_inventory

_EXACT_MEAN_SERVICES = "CAST(sum(num_services) AS decimal(20)) / count(*)"


def node_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the IP address and admin contact of each node."""
    nodes = open_inventory(spark, source)["nodes"]
    return nodes.selectExpr(
        "hostname AS node", "ip_address AS address", "admin_username AS contact"
    )


def local_mounts_with_size(spark: SparkSession, source: Source) -> DataFrame:
    """Return all columns of each local mount, plus its volume's size."""
    inventory = open_inventory(spark, source)
    mounts = inventory["local_mounts"]
    sizes = inventory["local_volumes"].select("volume_name", "size_kb")
    return lookup_join(mounts, sizes, "volume_name").select(*mounts.columns, "size_kb")


def replicated_services(
    spark: SparkSession, source: Source, *, min_replicas: int = 2
) -> DataFrame:
    """Return services whose stored replica count is at least `min_replicas`."""
    return open_inventory(spark, source)["services"].filter(
        col("num_replicas") >= min_replicas
    )


def deployments_with_outcome(
    spark: SparkSession,
    source: Source,
    *,
    outcome: str = "failed",
    environment: str = "produzione",
) -> DataFrame:
    """Filter deployments by outcome and environment."""
    deployments = open_inventory(spark, source)["deployments"]
    return deployments.filter(
        (col("outcome") == outcome) & (col("environment") == environment)
    )


def same_environment_successors(spark: SparkSession, source: Source) -> DataFrame:
    """Return deployments whose previous version is in the same environment, which excludes promotions."""
    return open_inventory(spark, source)["deployments"].filter(
        "environment = prev_environment"
    )


def frequently_deployed_services(
    spark: SparkSession, source: Source, *, min_deployments: int = 10
) -> DataFrame:
    """Return services that appear in at least `min_deployments` deployments."""
    deployed_services = open_inventory(spark, source)["deployed_services"]
    counts = deployed_services.groupBy("service_name").agg(
        count("*").alias("num_deployments")
    )
    return counts.filter(col("num_deployments") >= min_deployments)


def container_admins(spark: SparkSession, source: Source) -> DataFrame:
    """Return each container with its node's admin, dropping containers with no matching node."""
    inventory = open_inventory(spark, source)
    admins = inventory["nodes"].select("hostname", "admin_username")
    return lookup_join(inventory["containers"], admins, "hostname").select(
        *CONTAINER_KEY, "hostname", "admin_username"
    )


def deployed_service_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each deployed service with its deployment's outcome, dropping rows with no matching deployment."""
    inventory = open_inventory(spark, source)
    outcomes = inventory["deployments"].select(*DEPLOYMENT_KEY, "outcome")
    return lookup_join(inventory["deployed_services"], outcomes, DEPLOYMENT_KEY)


def deployment_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count deployments by developer and outcome."""
    deployments = open_inventory(spark, source)["deployments"]
    return deployments.groupBy("developer", "outcome").agg(
        count("*").alias("num_deployments")
    )


def host_service_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact count of distinct services per host."""
    return count_services_per_host(open_inventory(spark, source))


def mean_release_size(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean stored service count per deployment, by environment."""
    deployments = open_inventory(spark, source)["deployments"]
    return deployments.groupBy("environment").agg(
        avg("num_services").alias("avg_services")
    )


def developer_release_size(spark: SparkSession, source: Source) -> DataFrame:
    """Return each developer's mean service count per deployment, rounded to two decimals (HALF_UP)."""
    deployments = open_inventory(spark, source)["deployments"]
    mean = F.round(expr(_EXACT_MEAN_SERVICES), 2).cast("double")
    return deployments.groupBy("developer").agg(mean.alias("avg_services"))


def storage_by_kind(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total volume size for each volume kind."""
    volumes = open_inventory(spark, source)["storage_volumes"]
    return volumes.groupBy("kind").agg(F.sum("size_kb").alias("total_size_kb"))


def smallest_local_volumes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the size of the smallest local volume on each host."""
    volumes = open_inventory(spark, source)["local_volumes"].filter(
        "hostname IS NOT NULL"
    )
    return volumes.groupBy("hostname").agg(F.min("size_kb").alias("min_size_kb"))


def services_by_replicas(spark: SparkSession, source: Source) -> DataFrame:
    """Return all services sorted by descending replica count, then by name."""
    return open_inventory(spark, source)["services"].orderBy(
        desc("num_replicas"), "service_name"
    )


def largest_volumes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the volumes with the maximum size, including ties."""
    volumes = open_inventory(spark, source)["storage_volumes"]
    return filter_max_with_ties(
        volumes.select("kind", "volume_name", "size_kb"), "size_kb"
    )


def all_mount_points(spark: SparkSession, source: Source) -> DataFrame:
    """Union the three mount tables, keeping duplicates."""
    inventory = open_inventory(spark, source)
    return union_all(
        inventory[table] for table in SPLIT_TABLE_NAMES["volume_mounts"].values()
    )


def large_volumes(
    spark: SparkSession,
    source: Source,
    *,
    kind: str = "global",
    min_size_kb: str = "1048576",
) -> DataFrame:
    """Return volumes of the given kind that are at least `min_size_kb`. String parameters are cast in SQL."""
    return spark.sql(
        """SELECT volume_name, size_kb FROM {volumes}
           WHERE kind = CAST(:kind AS string) AND size_kb >= CAST(:min_size_kb AS int)""",
        args={"kind": kind, "min_size_kb": min_size_kb},
        volumes=open_inventory(spark, source)["storage_volumes"],
    )


def mixed_access_containers(spark: SparkSession, source: Source) -> DataFrame:
    """Query the registered SQL views for containers where some, but not all, mounts are read-only."""
    return run_sql(
        spark,
        source,
        "SELECT * FROM mount_counts WHERE num_read_only BETWEEN 1 AND num_mounts - 1",
    )
