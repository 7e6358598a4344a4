"""Process deletes using the restrict, cascade and set-null actions declared by the foreign keys.

All requests are evaluated together against the same snapshot. A referencing row therefore blocks a restricted
delete even if that row is also being deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fleetledger.functions.rules import request_key_sql
from fleetledger.functions.text import row_key
from fleetledger.operators.frames import union_table_names, count_rows_by_table
from fleetledger.operators.joins import (
    with_match_flag,
    filter_matched,
    lookup_join,
    with_totals,
)
from fleetledger.operators.keys import (
    ROW_ID_COLUMNS,
    find_referencing_rows,
    find_referenced_keys,
    filter_existing_keys,
    from_row_keys,
    expand_to_dependents,
    exclude_rows_by_key,
)
from fleetledger.schema import (
    FOREIGN_KEYS,
    PREVIOUS_DEPLOYMENT_KEY,
    TABLES,
    VOLUME_KEY,
    OnDelete,
)
from fleetledger.sources.feeds import filter_requests
from fleetledger.sources.inventory import Inventory, Source, open_inventory
from fleetledger.sources.scratch import materialize

_RESTRICT_FOREIGN_KEYS = [
    foreign_key
    for foreign_key in FOREIGN_KEYS
    if foreign_key.on_delete is OnDelete.RESTRICT
]
_CASCADE_FOREIGN_KEYS = [
    foreign_key
    for foreign_key in FOREIGN_KEYS
    if foreign_key.on_delete is OnDelete.CASCADE
]


def delete_restrict(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows that block the requested deletes of developers, admins and nodes."""
    inventory = open_inventory(spark, source)
    delete_targets = _find_delete_targets(
        inventory,
        *dict.fromkeys(foreign_key.parent for foreign_key in _RESTRICT_FOREIGN_KEYS),
    )
    return find_referencing_rows(
        inventory, delete_targets, _RESTRICT_FOREIGN_KEYS
    ).select(
        col("parent_table").alias("table_name"),
        row_key("parent_key").alias("row_key"),
        col("table_name").alias("child_table"),
        row_key("key").alias("child_key"),
    )


def delete_cascade(spark: SparkSession, source: Source) -> DataFrame:
    """Return every row that the requested deletes would remove, directly (`requested`) or by cascade."""
    inventory = open_inventory(spark, source)
    allowed_deletes = _check_delete_restrictions(inventory).filter("NOT refused")
    deleted_keys = with_match_flag(
        expand_to_dependents(inventory, allowed_deletes, _CASCADE_FOREIGN_KEYS),
        allowed_deletes,
        ROW_ID_COLUMNS,
        "requested",
        unique=True,
    )
    return deleted_keys.select(
        "table_name", row_key("key").alias("row_key"), "requested"
    )


def delete_set_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deployments left after the deletes. References to a deleted version are nulled, not relinked."""
    inventory = open_inventory(spark, source)
    return _update_remaining_deployments(
        inventory, _find_delete_targets(inventory, "deployments")
    )


def delete_rows(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply all delete requests and count the targeted, rejected, removed and remaining rows per table.

    Publishes the remaining rows of the ten tables, and `quarantine` with the requests that were rejected
    ('restricted') or matched no row ('no_such_row').
    """
    inventory = open_inventory(spark, source)
    with inventory.publish(target) as output:
        delete_targets = _check_delete_restrictions(inventory)
        deleted_keys = materialize(
            expand_to_dependents(
                inventory, delete_targets.filter("NOT refused"), _CASCADE_FOREIGN_KEYS
            )
        )
        remaining = {
            table: exclude_rows_by_key(inventory, table, deleted_keys)
            for table in TABLES
        }
        remaining["deployments"] = _update_remaining_deployments(
            inventory, deleted_keys
        ).drop("cleared")
        written = output.write_all(
            {
                **remaining,
                "quarantine": _find_failed_requests(inventory, delete_targets),
            }
        )
    counts = count_rows_by_table(
        TABLES,
        num_before=union_table_names({table: inventory[table] for table in TABLES}),
        num_named=delete_targets,
        num_refused=delete_targets.filter("refused"),
        num_after=union_table_names({table: written[table] for table in TABLES}),
    )
    return counts.selectExpr(
        "* EXCEPT (num_after)", "num_before - num_after AS num_removed", "num_after"
    )


def decommission_nodes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete every drained node that hosts no containers, and count the dependent rows deleted with it.

    `num_stranded` counts the node's copies of distributed volumes that have no remaining copy. Publishes
    the remaining `nodes`, `storage_volumes`, `volume_mounts` and `distributed_allocations`.
    """
    inventory = open_inventory(spark, source)
    nodes = inventory["nodes"]
    volumes = inventory["storage_volumes"]
    mounts = inventory["volume_mounts"]
    allocations = inventory["distributed_allocations"]
    with inventory.publish(target) as output:
        container_counts = (
            inventory["containers"]
            .groupBy("hostname")
            .agg(count("*").alias("num_containers"))
        )
        drained_nodes = with_totals(
            nodes.filter("state = 'Drain'").select("hostname"),
            "hostname",
            container_counts,
        )
        drained_nodes = materialize(
            drained_nodes.withColumn("removed", col("num_containers") == 0)
        )
        deleted_nodes = drained_nodes.filter("removed").select("hostname")
        local_volumes = volumes.filter("kind = 'local'").select(*VOLUME_KEY, "hostname")
        deleted_volumes = materialize(
            filter_matched(local_volumes, deleted_nodes, "hostname", unique=True)
        )
        remaining = {
            "nodes": lookup_join(nodes, deleted_nodes, "hostname", "anti"),
            "storage_volumes": lookup_join(
                volumes, deleted_volumes, VOLUME_KEY, "anti"
            ),
            "volume_mounts": lookup_join(mounts, deleted_volumes, VOLUME_KEY, "anti"),
            "distributed_allocations": lookup_join(
                allocations, deleted_nodes, "hostname", "anti"
            ),
        }
        written = output.write_all(
            {
                table: df.select(*TABLES[table].columns)
                for table, df in remaining.items()
            }
        )

    deleted_mount_counts = (
        mounts.filter("kind = 'local'")
        .groupBy(*VOLUME_KEY)
        .count()
        .join(deleted_volumes, list(VOLUME_KEY))
    )
    deleted_allocations = filter_matched(
        allocations, deleted_nodes, "hostname", unique=True
    )
    return with_totals(
        drained_nodes,
        "hostname",
        deleted_volumes.groupBy("hostname").agg(count("*").alias("num_local_volumes")),
        deleted_mount_counts.groupBy("hostname").agg(
            F.sum("count").alias("num_mounts")
        ),
        with_match_flag(
            deleted_allocations,
            written["distributed_allocations"],
            "volume_name",
            "has_copy",
        )
        .groupBy("hostname")
        .agg(
            count("*").alias("num_allocations"),
            expr("count_if(NOT has_copy) AS num_stranded"),
        ),
    )


def _find_delete_targets(inventory: Inventory, *tables: str) -> DataFrame:
    """Return the keys of existing rows in `tables` that are targeted by a delete request."""
    requests = filter_requests("delete", inventory["write_requests"], *tables)
    requested_keys = materialize(
        requests.selectExpr(
            "table_name", f"{request_key_sql(tables)} AS key"
        ).distinct()
    )
    return materialize(filter_existing_keys(inventory, requested_keys, tables))


def _check_delete_restrictions(inventory: Inventory) -> DataFrame:
    """Return all delete targets, flagging those blocked by a RESTRICT foreign key as `refused`."""
    referenced_keys = find_referenced_keys(inventory, _RESTRICT_FOREIGN_KEYS)
    return materialize(
        with_match_flag(
            _find_delete_targets(inventory, *TABLES),
            referenced_keys,
            ROW_ID_COLUMNS,
            "refused",
            unique=True,
        )
    )


def _update_remaining_deployments(
    inventory: Inventory, deleted_keys: DataFrame
) -> DataFrame:
    deleted_deployments = from_row_keys(deleted_keys, "deployments").toDF(
        *PREVIOUS_DEPLOYMENT_KEY
    )
    remaining = exclude_rows_by_key(inventory, "deployments", deleted_keys)
    remaining = with_match_flag(
        remaining,
        deleted_deployments,
        PREVIOUS_DEPLOYMENT_KEY,
        "cleared",
        unique=True,
        spread_nulls_by="deployment_name",
    )
    updated = remaining.withColumns(
        {
            column: expr(f"if(cleared, NULL, {column})")
            for column in PREVIOUS_DEPLOYMENT_KEY
        }
    )
    return updated.select(*TABLES["deployments"].columns, "cleared")


def _find_failed_requests(inventory: Inventory, delete_targets: DataFrame) -> DataFrame:
    deletes = (
        inventory["write_requests"]
        .filter("op = 'delete'")
        .select("request_id", "table_name", "payload.*")
    )
    requests = deletes.selectExpr(
        "request_id", "table_name", f"{request_key_sql()} AS key"
    ).distinct()
    return (
        lookup_join(
            requests,
            delete_targets,
            ROW_ID_COLUMNS,
            "left",
            spread_nulls_by="request_id",
        )
        .filter("refused IS NOT FALSE")
        .selectExpr(
            "request_id",
            *ROW_ID_COLUMNS,
            "if(refused, 'restricted', 'no_such_row') AS reason",
        )
    )
