"""Mount conflicts and the dependencies that shared volumes create between services and between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, struct, xxhash64

from fleetledger.functions.text import can_read, can_write
from fleetledger.operators.graphs import connected_components, hop_distances
from fleetledger.operators.joins import (
    filter_matched,
    lookup_join,
    tiled_join,
    with_totals,
)
from fleetledger.plans.lineage.versions import with_is_latest
from fleetledger.schema import CONTAINER_KEY, DEPLOYMENT_KEY, MOUNT_KEY, VOLUME_KEY
from fleetledger.sources.inventory import Inventory, Source, open_inventory
from fleetledger.sources.scratch import materialize


def shared_write_volumes(spark: SparkSession, source: Source) -> DataFrame:
    """Return volumes writable by multiple services, with counts of writers and read-only services."""
    return (
        _get_service_volume_access(open_inventory(spark, source))
        .groupBy(*VOLUME_KEY)
        .agg(
            expr("count_if(writing_mounts > 0) AS num_writer_services"),
            F.sum("writing_mounts").alias("num_writer_mounts"),
            expr("count_if(reads AND writing_mounts = 0) AS num_reader_services"),
        )
        .filter("num_writer_services > 1")
    )


def mount_path_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of mounts in a container where one shadows the other because their paths are 'same' or 'nested'.

    Trailing slashes are ignored. Each mount is joined on its own path and its ancestor directories, so only
    conflicting pairs are generated.
    """
    path_prefixes = (
        open_inventory(spark, source)["volume_mounts"]
        .selectExpr(
            *MOUNT_KEY, "mount_path", "trim(TRAILING '/' FROM mount_path) AS path"
        )
        .selectExpr("*", "length(path) - length(replace(path, '/')) + 1 AS own_depth")
        .selectExpr("*", "explode(sequence(1, own_depth)) AS depth")
        .selectExpr(
            *MOUNT_KEY,
            "mount_path",
            "substring_index(path, '/', depth) AS folder",
            "depth = own_depth AS own",
        )
        .withColumn("place", xxhash64(*CONTAINER_KEY, "folder"))
    )
    # Conflicts are rare, so find candidates by hash first and shuffle full rows only for those mounts.
    hashes = path_prefixes.groupBy("place").agg(
        expr("bool_or(own) AND count(*) > 1 AS contested")
    )
    candidates = materialize(
        filter_matched(
            path_prefixes, materialize(hashes.filter("contested")), "place", unique=True
        )
    )

    def alias_mount_columns(prefix: str) -> list[str]:
        return [
            f"kind AS {prefix}_kind",
            f"volume_name AS {prefix}_volume",
            f"mount_path AS {prefix}_path",
        ]

    join_keys = [*CONTAINER_KEY, "folder"]
    outer_mounts = candidates.filter("own").selectExpr(
        *join_keys, *alias_mount_columns("outer")
    )
    inner_mounts = candidates.selectExpr(
        *join_keys,
        *alias_mount_columns("inner"),
        "if(own, 'same', 'nested') AS conflict",
    )
    pair_columns = ["outer_kind", "outer_volume", "inner_kind", "inner_volume"]
    return (
        tiled_join(outer_mounts, inner_mounts, join_keys)
        .filter(
            "conflict = 'nested' OR array(outer_kind, outer_volume) < array(inner_kind, inner_volume)"
        )
        .select(*CONTAINER_KEY, *pair_columns, "conflict", "outer_path", "inner_path")
    )


def storage_sharing_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group the rows of `services` into connected components linked by write access to the same volumes.

    Each group is labelled with its minimum service name. An isolated service forms its own group.
    """
    inventory = open_inventory(spark, source)
    services = inventory["services"].selectExpr("service_name AS member")
    edges = _to_bipartite_edges(
        inventory["volume_mounts"].filter(can_write())
    ).distinct()
    components = materialize(
        connected_components(
            services, filter_matched(edges, services, "member", unique=True)
        )
    )
    return _label_components(components).withColumnRenamed("member", "service_name")


def node_sync_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group the inventory's nodes that must stay in sync because they replicate the same distributed volumes."""
    inventory = open_inventory(spark, source)
    nodes = inventory["nodes"].selectExpr("hostname AS member")
    replicas = inventory["distributed_allocations"].selectExpr(
        "hostname AS member", "volume_name AS hub"
    )
    edges = filter_matched(replicas, nodes, "member", unique=True)
    # All nodes hosting a volume are in the same component, so count it once, against the minimum hostname.
    volume_counts = (
        edges.groupBy("hub")
        .agg(F.min("member").alias("member"))
        .groupBy("member")
        .count()
    )
    components = materialize(
        connected_components(with_totals(nodes, "member", volume_counts), edges)
    )
    return _label_components(
        components, "sum(count) AS group_volumes"
    ).withColumnRenamed("member", "hostname")


def bad_write_spread(
    spark: SparkSession, source: Source, *, production: str = "produzione"
) -> DataFrame:
    """Return the services that data from failed production deployments can reach, with their hop distance.

    The traversal starts, at 0 `hops`, from the services of failed production deployments not yet superseded.
    Data flows from a service that can write a volume to every service that can read it.
    """
    inventory = open_inventory(spark, source)
    failed_deployments = with_is_latest(inventory["deployments"]).filter(
        "is_latest AND outcome = 'failed'"
    )
    failed_deployments = failed_deployments.filter(col("environment") == production)
    seed_services = filter_matched(
        inventory["deployed_services"], failed_deployments, DEPLOYMENT_KEY, unique=True
    )

    # Most volumes are mounted by a single service and can't propagate data, so filter them out first.
    access = _get_service_volume_access(inventory)
    volume_flags = access.groupBy(*VOLUME_KEY).agg(
        expr("count(*) > 1 AND sum(writing_mounts) > 0 AS passes_on")
    )
    shared_access = materialize(
        filter_matched(
            access, volume_flags.filter("passes_on"), VOLUME_KEY, unique=True
        )
    )
    distances = hop_distances(
        seed_services.selectExpr("service_name AS member"),
        sends=_to_bipartite_edges(shared_access.filter("writing_mounts > 0")),
        receives=_to_bipartite_edges(shared_access.filter("reads")),
    )
    return distances.withColumnRenamed("member", "service_name")


def _get_service_volume_access(inventory: Inventory) -> DataFrame:
    """Aggregate mount permissions to one row per volume and service, across all of the service's replicas."""
    return (
        inventory["volume_mounts"]
        .groupBy(*VOLUME_KEY, "service_name")
        .agg(
            count_if(can_write()).alias("writing_mounts"),
            bool_or(can_read()).alias("reads"),
        )
    )


def _to_bipartite_edges(df: DataFrame) -> DataFrame:
    return df.select(
        col("service_name").alias("member"), struct(*VOLUME_KEY).alias("hub")
    )


def _label_components(components: DataFrame, *agg_exprs: str) -> DataFrame:
    agg_exprs = ("min(member) AS group_name", "count(*) AS group_size", *agg_exprs)
    component_stats = components.groupBy("component").agg(*map(expr, agg_exprs))
    return lookup_join(
        components.select("member", "component"), component_stats, "component"
    ).drop("component")
