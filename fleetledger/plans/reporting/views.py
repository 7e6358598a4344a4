"""Inventory views, exposed as DataFrames and as temporary SQL views."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr

from fleetledger.functions.text import READ_ONLY
from fleetledger.operators.joins import lookup_join, with_totals
from fleetledger.schema import ALL_TABLES, CONTAINER_KEY, VOLUME_KEY
from fleetledger.sources.inventory import Inventory, Source, open_inventory

_MOUNT_COUNT_EXPRS = (
    "count(*) AS num_mounts",
    f"count_if(permissions = '{READ_ONLY}') AS num_read_only",
)
COUNTING_VIEWS = {
    "mount_counts": f"SELECT container_name, service_name, {', '.join(_MOUNT_COUNT_EXPRS)} FROM mounts GROUP BY ALL",
    "read_only_mount_counts": f"""
        SELECT container_name, service_name, count(*) AS num_read_only
        FROM mounts WHERE permissions = '{READ_ONLY}' GROUP BY ALL""",
}
# Temporary views are session-scoped, so other threads must not replace them while a query is being resolved.
_VIEWS_LOCK = threading.RLock()


def get_mounts_with_size(inventory: Inventory) -> DataFrame:
    """Return mounts of all kinds with their volume's size, dropping mounts with no matching volume."""
    sizes = inventory["storage_volumes"].select(*VOLUME_KEY, "size_kb")
    return lookup_join(inventory["volume_mounts"], sizes, VOLUME_KEY).select(
        "mount_path", "permissions", *CONTAINER_KEY, "volume_name", "kind", "size_kb"
    )


def count_mounts_per_container(mounts_df: DataFrame) -> DataFrame:
    return mounts_df.groupBy(*CONTAINER_KEY).agg(*map(expr, _MOUNT_COUNT_EXPRS))


def get_distributed_allocations(inventory: Inventory) -> DataFrame:
    """Return distributed allocations with the full composite volume key."""
    return inventory["distributed_allocations"].selectExpr(
        "'distributed' AS kind", "volume_name", "hostname"
    )


def get_volume_locations(inventory: Inventory) -> DataFrame:
    """Return the nodes hosting each local or distributed volume. Only containers on those nodes may mount it."""
    local_volumes = inventory["storage_volumes"].filter(
        "kind = 'local' AND hostname IS NOT NULL"
    )
    return local_volumes.select(*VOLUME_KEY, "hostname").unionByName(
        get_distributed_allocations(inventory).distinct()
    )


def mounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return mounts with their volume's size and register them as the temporary view `mounts`."""
    mounts_df = get_mounts_with_size(open_inventory(spark, source))
    with _VIEWS_LOCK:
        mounts_df.createOrReplaceTempView("mounts")
    return mounts_df


def mount_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and read-only mounts for each container that mounts an existing volume.

    Also registers the temporary views `mounts`, `mount_counts` and `read_only_mount_counts`.
    """
    counts = count_mounts_per_container(mounts(spark, source))
    for name, statement in COUNTING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {statement}")
    return counts


def read_only_mount_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count read-only mounts per container, omitting containers that have none."""
    read_only_mounts = get_mounts_with_size(open_inventory(spark, source)).filter(
        col("permissions") == READ_ONLY
    )
    return count_mounts_per_container(read_only_mounts).drop("num_mounts")


def register_views(spark: SparkSession, source: Source) -> None:
    """Register the tables of both layouts and the three mount views as temporary views for `spark.sql`."""
    inventory = open_inventory(spark, source)
    with _VIEWS_LOCK:
        for name in ALL_TABLES:
            inventory[name].createOrReplaceTempView(name)
        mount_counts(spark, inventory)


def run_sql(
    spark: SparkSession, source: Source, statement: str, **params: object
) -> DataFrame:
    """Run a query over the registered views. `params` are bound to its `:name` markers, never interpolated."""
    with _VIEWS_LOCK:
        register_views(spark, source)
        return spark.sql(statement, args=params)


def all_users(spark: SparkSession, source: Source) -> DataFrame:
    """Union admins and developers, excluding password hashes. A user with both roles has two rows."""
    inventory = open_inventory(spark, source)
    admins = inventory["admins"].selectExpr("username", "'admin' AS user_role")
    developers = inventory["developers"].selectExpr(
        "username", "'developer' AS user_role", "seniority"
    )
    return admins.unionByName(developers, allowMissingColumns=True)


def all_volumes(spark: SparkSession, source: Source) -> DataFrame:
    """Return volumes of all three kinds with their location and usage counts."""
    inventory = open_inventory(spark, source)
    replica_counts = (
        get_distributed_allocations(inventory)
        .groupBy(*VOLUME_KEY)
        .agg(count("*").alias("num_copies"))
    )
    usage_counts = (
        inventory["volume_mounts"]
        .groupBy(*VOLUME_KEY)
        .agg(
            count("*").alias("num_mounts"),
            count_distinct("service_name").alias("num_services"),
        )
    )
    return with_totals(
        inventory["storage_volumes"], VOLUME_KEY, replica_counts, usage_counts
    ).selectExpr(
        *VOLUME_KEY,
        "size_kb",
        "physical_path",
        "if(kind = 'local', hostname, NULL) AS hostname",
        "if(kind = 'global', server_ip, NULL) AS server_ip",
        "if(kind = 'local' AND hostname IS NOT NULL, 1, num_copies) AS num_nodes",
        "num_mounts",
        "num_services",
    )
