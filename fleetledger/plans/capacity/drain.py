"""Plan the migration of containers and volumes off all draining nodes at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, struct

from fleetledger.functions.text import set_fingerprint
from fleetledger.operators.frames import union_all
from fleetledger.operators.graphs import connected_components
from fleetledger.operators.joins import (
    filter_matched,
    filter_unmatched,
    lookup_join,
    prefilter_by_keys,
    tiled_join,
    with_totals,
)
from fleetledger.operators.sampling import consecutive_sample_indices, sample_parent
from fleetledger.plans.capacity.placement import get_ready_nodes
from fleetledger.plans.capacity.spreading import assign_units_to_nodes
from fleetledger.schema import ALLOCATION_KEY, CONTAINER_KEY, VOLUME_KEY
from fleetledger.sources.inventory import Inventory, Source, open_inventory
from fleetledger.sources.scratch import materialize


def plan_node_drain(
    spark: SparkSession, source: Source, *, min_copies: int = 2, seed: int = 0
) -> DataFrame:
    """Plan the migration of all containers, local volumes and distributed volume copies off the draining nodes.

    Returns one row per `action`, to be executed in `step` order:

    1. 'copy_volume' copies a distributed volume to a ready node, either for a migrated container or to maintain
       `min_copies` ready copies (capped at its original copy count). 'move_volume' moves a local volume.
    2. 'move_container' moves a container.
    3. 'drop_copy' removes a copy from a draining node.

    Valid mounts stay valid, because containers that share a local volume migrate with it as one unit.
    Placement first minimizes the replicas of a service per node, then the amount of data to copy, and then
    the resulting container count per node; see `assign_units_to_nodes`. If no node is ready, every action
    is 'blocked'.
    """
    if min_copies < 1:
        raise ValueError("min_copies must be at least 1")
    inventory = open_inventory(spark, source)
    draining = inventory["nodes"].filter("state = 'Drain'")
    ready_nodes = materialize(get_ready_nodes(inventory))

    def get_draining_rows(table: str) -> DataFrame:
        df = filter_matched(
            prefilter_by_keys(inventory[table], draining, "hostname"),
            draining,
            "hostname",
            unique=True,
        )
        return materialize(
            df.drop("state", "physical_path").withColumnRenamed("hostname", "from_host")
        )

    containers, volumes = _assign_migration_units(
        get_draining_rows("containers"),
        get_draining_rows("local_volumes"),
        inventory["local_mounts"],
    )
    mounts = lookup_join(
        prefilter_by_keys(inventory["distributed_mounts"], containers, CONTAINER_KEY),
        containers,
        CONTAINER_KEY,
    )
    mounts = materialize(mounts.select("unit", "volume_name").distinct())

    # Only distributed volumes that are mounted by a migrating container or that lose a copy are relevant.
    allocations = inventory["distributed_allocations"]
    draining_copies = prefilter_by_keys(allocations, draining, "hostname").join(
        draining, "hostname"
    )
    affected = materialize(
        mounts.select("volume_name").union(draining_copies.select("volume_name"))
    )
    allocations = materialize(
        prefilter_by_keys(allocations, affected, "volume_name").distinct()
    )
    inventory = inventory.replace(distributed_allocations=allocations)
    sizes = prefilter_by_keys(
        inventory["distributed_volumes"].select("volume_name", "size_kb"),
        affected,
        "volume_name",
    )
    ready_copies = materialize(
        filter_matched(allocations, ready_nodes, "hostname", unique=True)
    )
    unit_volumes = materialize(
        lookup_join(
            filter_matched(mounts, allocations, "volume_name"),
            sizes,
            "volume_name",
            "left",
        )
    )

    volume_fingerprints = unit_volumes.groupBy("unit").agg(
        set_fingerprint("volume_name").alias("demand")
    )
    units = containers.select("unit").union(volumes.select("unit")).distinct()
    units = materialize(units.join(volume_fingerprints, "unit", "left"))
    data_locality = _find_nodes_with_data(unit_volumes, units, ready_copies)
    assignments = assign_units_to_nodes(
        units, containers, data_locality, ready_nodes, inventory["containers"], seed
    )

    required_copies = (
        lookup_join(unit_volumes, assignments, "unit")
        .select(*ALLOCATION_KEY)
        .distinct()
    )
    required_copies = materialize(
        filter_unmatched(required_copies, ready_copies, ALLOCATION_KEY, unique=True)
    )
    dropped_copies = get_draining_rows("distributed_allocations")
    replacements = _plan_replacement_copies(
        inventory,
        dropped_copies,
        ready_copies.unionByName(required_copies),
        ready_nodes,
        min_copies,
        seed,
    )
    new_copies = lookup_join(
        required_copies.unionByName(replacements), sizes, "volume_name", "left"
    )

    plan = union_all(
        df.selectExpr(
            "*", f"{step} AS step", f"'{action}' AS action", f"string({kind}) AS kind"
        )
        for step, action, kind, df in (
            (1, "copy_volume", "'distributed'", new_copies),
            (
                1,
                "move_volume",
                "'local'",
                lookup_join(volumes, assignments, "unit", "left"),
            ),
            (
                2,
                "move_container",
                "NULL",
                lookup_join(containers, assignments, "unit", "left"),
            ),
            (3, "drop_copy", "'distributed'", dropped_copies),
        )
    )
    return plan.selectExpr(
        "step",
        "'blocked' AS action" if ready_nodes.isEmpty() else "action",
        *CONTAINER_KEY,
        *VOLUME_KEY,
        "from_host",
        "hostname AS to_host",
        "bigint(coalesce(size_kb, 0)) AS copied_kb",
    )


def _assign_migration_units(
    containers: DataFrame, volumes: DataFrame, local_mounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign a `unit` to the migrating containers and local volumes, one per connected component of valid mounts.

    A unit is identified by one of its volumes, or by its only container if it has no volumes.
    """
    mounts = lookup_join(
        prefilter_by_keys(local_mounts, containers, CONTAINER_KEY),
        containers,
        CONTAINER_KEY,
    )
    mounts = mounts.select(*CONTAINER_KEY, "volume_name", "from_host")
    valid_mounts = materialize(
        filter_matched(mounts, volumes, ["volume_name", "from_host"], unique=True)
    )
    edges = valid_mounts.select(
        col("volume_name").alias("member"), struct(*CONTAINER_KEY).alias("hub")
    )
    components = connected_components(
        volumes.selectExpr("volume_name AS member", "from_host", "size_kb"), edges
    )
    volumes = materialize(
        components.selectExpr(
            "member AS volume_name", "from_host", "size_kb", "array(component) AS unit"
        )
    )
    container_units = lookup_join(
        valid_mounts, volumes.select("volume_name", "unit"), "volume_name"
    ).select(*CONTAINER_KEY, "unit")
    containers = containers.join(
        container_units.distinct(), list(CONTAINER_KEY), "left"
    ).select(
        *CONTAINER_KEY,
        "from_host",
        coalesce("unit", array(*CONTAINER_KEY)).alias("unit"),
    )
    return materialize(containers), volumes


def _find_nodes_with_data(
    unit_volumes: DataFrame, units: DataFrame, copies: DataFrame
) -> DataFrame:
    """Return the size of the data already present (`saved_kb`) per volume set (`demand`) and node storing any of it.

    This is computed once per volume set, using one representative unit.
    """
    representatives = units.dropna().groupBy("demand").agg(F.min("unit").alias("unit"))
    locations = tiled_join(
        materialize(lookup_join(unit_volumes, representatives, "unit")),
        copies,
        "volume_name",
    )
    return materialize(
        locations.groupBy("demand", "hostname").agg(
            expr("coalesce(sum(size_kb), 0) AS saved_kb")
        )
    )


def _plan_replacement_copies(
    inventory: Inventory,
    dropped_copies: DataFrame,
    ready_copies: DataFrame,
    ready_nodes: DataFrame,
    min_copies: int,
    seed: int,
) -> DataFrame:
    """Return the allocations to add so that volumes that lose a copy don't become under-replicated.

    Sampling `min_copies` distinct ready nodes always yields enough nodes without a copy to cover the shortfall.
    """
    counts_before = (
        inventory["distributed_allocations"]
        .groupBy("volume_name")
        .agg(count("*").alias("before"))
    )
    counts_after = ready_copies.groupBy("volume_name").agg(count("*").alias("after"))
    under_replicated = (
        with_totals(
            dropped_copies.select("volume_name").distinct(),
            "volume_name",
            counts_before,
            counts_after,
        )
        .selectExpr(
            "volume_name", f"int(least(before, {min_copies:d}) - after) AS missing"
        )
        .filter("missing > 0")
        .selectExpr("*", f"explode(sequence(1, {min_copies:d})) AS number")
    )
    sampled = sample_parent(
        under_replicated,
        ready_nodes.select("hostname"),
        consecutive_sample_indices("volume_name", seed),
    )
    return (
        filter_unmatched(sampled.dropna(), ready_copies, ALLOCATION_KEY, unique=True)
        .groupBy("volume_name", "missing")
        .agg(
            expr(
                "array_distinct(sort_array(collect_list(struct(number, hostname))).hostname) AS free"
            )
        )
        .selectExpr("explode(slice(free, 1, missing)) AS hostname", "volume_name")
    )
