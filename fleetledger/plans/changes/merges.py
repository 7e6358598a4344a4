"""Merge changes into individual tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetledger.operators.joins import filter_matched, lookup_join
from fleetledger.plans.integrity.stored import distributed_mount_violations
from fleetledger.schema import ALLOCATION_KEY, CONTAINER_KEY, TABLES
from fleetledger.sources.feeds import compute_net_changes, filter_invalid_changes
from fleetledger.sources.inventory import Source, open_inventory


def merge_container_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the change feed into the containers, and report the net inserts, updates and deletes.

    Containers with no net change, including those inserted and then deleted, are not reported. Publishes the
    merged `containers`, the report as `effects`, and the invalid changes as `quarantine`.
    """
    inventory = open_inventory(spark, source)
    containers = inventory["containers"]
    feed = inventory["container_changes"]
    existing = containers.selectExpr(
        *CONTAINER_KEY,
        "true AS stored",
        "state AS old_state",
        "hostname AS old_hostname",
    )
    effects = (
        compute_net_changes(feed)
        .join(existing, list(CONTAINER_KEY), "left")
        .withColumns(
            {
                f"new_{c}": expr(f"if(present, coalesce(new_{c}, old_{c}), NULL)")
                for c in ("state", "hostname")
            }
        )
        .selectExpr(
            *CONTAINER_KEY,
            """CASE WHEN stored IS NULL THEN if(present, 'inserted', NULL)
                    WHEN NOT present THEN 'deleted'
                    WHEN NOT (new_state <=> old_state AND new_hostname <=> old_hostname) THEN 'updated'
               END AS effect""",
            "old_state",
            "old_hostname",
            "new_state",
            "new_hostname",
        )
        .filter("effect IS NOT NULL")
    )
    with inventory.publish(target) as output:
        effects = output.write_all(
            {"effects": effects, "quarantine": filter_invalid_changes(feed)}
        )["effects"]
        unchanged = containers.join(effects, list(CONTAINER_KEY), "anti").select(
            *TABLES["containers"].columns
        )
        upserted = effects.filter("effect != 'deleted'").selectExpr(
            *CONTAINER_KEY, "new_state AS state", "new_hostname AS hostname"
        )
        output.write("containers", unchanged.unionByName(upserted))
    return effects


def add_missing_allocations(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Add and report the missing distributed volume allocations that existing mounts require.

    An allocation is added only if both its volume and its node exist. Publishes the updated
    `distributed_allocations`, and the report as `added`.
    """
    inventory = open_inventory(spark, source)
    missing_allocations = (
        distributed_mount_violations(spark, inventory).groupBy(*ALLOCATION_KEY).count()
    )
    on_existing_nodes = filter_matched(
        missing_allocations, inventory["nodes"], "hostname", unique=True
    )
    with_sizes = lookup_join(
        on_existing_nodes, inventory["distributed_volumes"], "volume_name"
    )
    with inventory.publish(target) as output:
        added = output.write(
            "added",
            with_sizes.selectExpr(*ALLOCATION_KEY, "size_kb", "count AS num_mounts"),
        )
        merged = inventory["distributed_allocations"].unionByName(
            added.select(*ALLOCATION_KEY)
        )
        output.write("distributed_allocations", merged)
    return added
