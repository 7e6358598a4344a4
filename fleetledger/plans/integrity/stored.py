"""Audit stored rows against foreign keys and the rules that a schema can't enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from fleetledger.functions.text import (
    IPV4_PATTERN,
    PERMISSIONS_PATTERN,
    ascii_lower,
    row_key,
)
from fleetledger.operators.frames import union_all
from fleetledger.operators.joins import filter_unmatched, lookup_join, prefilter_by_keys
from fleetledger.operators.keys import ROW_ID_COLUMNS, find_orphan_rows, to_row_keys
from fleetledger.plans.reporting.views import get_distributed_allocations
from fleetledger.schema import ALLOCATION_KEY, CONTAINER_KEY, TABLES
from fleetledger.sources.inventory import Inventory, Source, open_inventory

AllowedValues = Mapping[tuple[str, str], Sequence[str]]

# Documented allowed values by table and column. Seniority is omitted because it has no fixed set of values.
ALLOWED_VALUES: AllowedValues = {
    ("nodes", "state"): ("ready", "down", "drain"),
    ("containers", "state"): ("running", "paused", "created", "dead"),
    ("deployments", "environment"): ("sviluppo", "test", "produzione"),
    ("deployments", "outcome"): ("success", "running", "failed"),
}
ALLOWED_PATTERNS = {
    ("nodes", "ip_address"): IPV4_PATTERN,
    ("storage_volumes", "server_ip"): IPV4_PATTERN,
    ("volume_mounts", "permissions"): PERMISSIONS_PATTERN,
}


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored rows whose parent row is missing. Children of these orphans are not reported."""
    return find_orphan_rows(open_inventory(spark, source)).select(
        "table_name",
        row_key("key").alias("row_key"),
        "parent_table",
        row_key("parent_key").alias("parent_key"),
    )


def domain_violations(
    spark: SparkSession, source: Source, *, allowed: AllowedValues | None = None
) -> DataFrame:
    """Find undocumented states, environments and outcomes, and malformed permissions and IP addresses.

    Allowed values are matched case-insensitively (ASCII only), without trimming. `allowed` overrides or adds
    value lists by (table, column).
    """
    violations = find_domain_violations(open_inventory(spark, source), allowed)
    return violations.select(
        "table_name", row_key("key").alias("row_key"), "column_name", "bad_value"
    )


def participation_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find deployments without services, services without containers and distributed volumes without allocations."""
    violations = find_participation_violations(open_inventory(spark, source))
    return violations.select("table_name", "rule", row_key("key").alias("row_key"))


def local_mount_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find local mounts whose container and volume both exist but are on different nodes."""
    inventory = open_inventory(spark, source)
    volumes = inventory["local_volumes"].selectExpr(
        "volume_name", "hostname AS volume_host"
    )
    return (
        lookup_join(get_mounts_with_host(inventory, "local"), volumes, "volume_name")
        .filter("hostname != volume_host")
        .selectExpr(
            *CONTAINER_KEY, "volume_name", "hostname AS container_host", "volume_host"
        )
    )


def distributed_mount_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find distributed mounts whose container exists but is on a node where the volume is not allocated."""
    inventory = open_inventory(spark, source)
    mounts = get_mounts_with_host(inventory, "distributed")
    violations = filter_unmatched(
        mounts, inventory["distributed_allocations"], ALLOCATION_KEY, unique=True
    )
    return violations.select(*CONTAINER_KEY, "volume_name", "hostname")


def get_mounts_with_host(inventory: Inventory, kind: str) -> DataFrame:
    """Return mounts of the given kind with their container's `hostname`, excluding those with no matching container."""
    mounts = inventory[f"{kind}_mounts"].select(*CONTAINER_KEY, "volume_name")
    hosts = prefilter_by_keys(
        inventory["containers"].select(*CONTAINER_KEY, "hostname"),
        mounts,
        CONTAINER_KEY,
    )
    return lookup_join(mounts, hosts, CONTAINER_KEY)


def find_domain_violations(
    inventory: Inventory, allowed: AllowedValues | None = None
) -> DataFrame:
    """Return `domain_violations` with array keys, using one scan per table and no shuffle."""
    valid_conditions = {
        table_column: col(table_column[1]).rlike(pattern)
        for table_column, pattern in ALLOWED_PATTERNS.items()
    }
    for (table, column), values in {**ALLOWED_VALUES, **(allowed or {})}.items():
        valid_conditions[table, column] = ascii_lower(column).isin(
            [ascii_lower(lit(value)) for value in values]
        )

    failure_conditions: dict[str, dict[str, Column]] = {}
    for (table, column), is_valid in valid_conditions.items():
        is_invalid = col(column).isNotNull() & ~is_valid
        if kind := TABLES[table].kind_columns.get(column):
            is_invalid &= col("kind") == kind
        failure_conditions.setdefault(table, {})[column] = is_invalid
    return union_all(
        _unpivot_invalid_values(to_row_keys(inventory[table], table, "*"), conditions)
        for table, conditions in failure_conditions.items()
    )


def find_participation_violations(inventory: Inventory) -> DataFrame:
    """Return `participation_violations` with array keys."""
    distributed_volumes = inventory["storage_volumes"].filter("kind = 'distributed'")
    constraints = (
        (
            "no_service",
            "deployments",
            inventory["deployments"],
            inventory["deployed_services"],
        ),
        ("no_container", "services", inventory["services"], inventory["containers"]),
        (
            "no_allocation",
            "storage_volumes",
            distributed_volumes,
            get_distributed_allocations(inventory),
        ),
    )
    return union_all(
        to_row_keys(
            filter_unmatched(parents, children, TABLES[table].key),
            table,
            f"'{rule}' AS rule",
        )
        for rule, table, parents, children in constraints
    )


def _unpivot_invalid_values(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    column_structs = [
        struct(
            lit(column).alias("column_name"),
            when(is_invalid, col(column)).alias("bad_value"),
        )
        for column, is_invalid in failure_conditions.items()
    ]
    return df.select(*ROW_ID_COLUMNS, inline(array(*column_structs))).filter(
        "bad_value IS NOT NULL"
    )
