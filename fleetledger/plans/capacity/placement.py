"""Placement constraint: a container may mount a local or distributed volume only if it is on the same node."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from fleetledger.functions.text import set_fingerprint
from fleetledger.operators.joins import (
    filter_matched,
    lookup_join,
    tiled_join,
    with_totals,
)
from fleetledger.plans.reporting.views import get_volume_locations
from fleetledger.schema import CONTAINER_KEY, MOUNT_KEY, VOLUME_KEY
from fleetledger.sources.inventory import Inventory, Source, open_inventory
from fleetledger.sources.scratch import materialize

_CANDIDATE_SUMMARY_SQL = "struct(count(*) AS num_candidates, min(struct(load, hostname)).hostname AS best_hostname) AS options"


def eligible_mounts(spark: SparkSession, source: Source) -> DataFrame:
    """List the containers that may mount each local or distributed volume. Global volumes are unrestricted."""
    inventory = open_inventory(spark, source)
    containers = inventory["containers"].select("hostname", *CONTAINER_KEY)
    return tiled_join(get_volume_locations(inventory), containers, "hostname").select(
        *VOLUME_KEY, *CONTAINER_KEY
    )


def relocation_options(spark: SparkSession, source: Source) -> DataFrame:
    """For each container on a down or draining node, count the ready nodes where all its mounts would be valid.

    `best_hostname` is the candidate with the fewest containers, with ties broken by hostname. Containers are
    evaluated independently; use `plan_node_drain` to plan a coordinated set of moves.
    """
    inventory = open_inventory(spark, source)
    unavailable_nodes = inventory["nodes"].filter("state IN ('Down', 'Drain')")
    displaced = filter_matched(
        inventory["containers"], unavailable_nodes, "hostname", unique=True
    ).select(*CONTAINER_KEY, "hostname")
    node_bound_mounts = (
        inventory["volume_mounts"]
        .filter("kind IN ('local', 'distributed')")
        .select(*MOUNT_KEY)
    )
    ready_nodes = materialize(get_ready_nodes(inventory))
    volume_locations = materialize(
        lookup_join(get_volume_locations(inventory), ready_nodes, "hostname")
    )

    # Replicas usually require the same volumes, so evaluate each distinct volume set only once.
    host_counts = volume_locations.groupBy(*VOLUME_KEY).agg(count("*").alias("supply"))
    required_volumes = materialize(
        lookup_join(
            filter_matched(node_bound_mounts, displaced, CONTAINER_KEY, unique=True),
            host_counts,
            VOLUME_KEY,
            "left",
        )
    )
    demands = required_volumes.groupBy(*CONTAINER_KEY).agg(
        set_fingerprint(*VOLUME_KEY).alias("demand")
    )
    volume_sets = (
        lookup_join(required_volumes, demands, CONTAINER_KEY)
        .select("demand", *VOLUME_KEY, "supply")
        .distinct()
    )
    options = (
        _find_eligible_nodes(materialize(volume_sets), volume_locations)
        .groupBy("demand")
        .agg(expr(_CANDIDATE_SUMMARY_SQL))
    )

    unconstrained_options = ready_nodes.agg(expr(_CANDIDATE_SUMMARY_SQL)).scalar()
    return (
        displaced.join(
            lookup_join(demands, options, "demand", "left"), list(CONTAINER_KEY), "left"
        )
        .withColumn(
            "options",
            when(col("demand").isNull(), unconstrained_options).otherwise(
                col("options")
            ),
        )
        .selectExpr(
            *displaced.columns,
            "coalesce(options.num_candidates, 0) AS num_candidates",
            "options.best_hostname",
        )
    )


def get_ready_nodes(inventory: Inventory) -> DataFrame:
    """Return the `hostname` and `load` (container count) of each ready node."""
    node_loads = (
        inventory["containers"].groupBy("hostname").agg(count("*").alias("load"))
    )
    return with_totals(
        inventory["nodes"].filter("state = 'Ready'").select("hostname"),
        "hostname",
        node_loads,
    )


def _find_eligible_nodes(
    volume_sets: DataFrame, volume_locations: DataFrame
) -> DataFrame:
    """Find the nodes that host every volume in a set (`demand`), checking only the hosts of its rarest volume."""
    rarest_volumes = volume_sets.groupBy("demand").agg(
        F.min(struct("supply", *VOLUME_KEY)).alias("volume")
    )
    candidates = tiled_join(
        rarest_volumes.select("demand", "volume.kind", "volume.volume_name"),
        volume_locations,
        VOLUME_KEY,
    )
    required_locations = tiled_join(
        materialize(candidates.drop(*VOLUME_KEY)), volume_sets.drop("supply"), "demand"
    )
    return (
        filter_matched(
            required_locations, volume_locations, [*VOLUME_KEY, "hostname"], unique=True
        )
        .groupBy("demand", "hostname", "load")
        .count()
        .filter("count = demand.size")
    )
