"""Repair an inventory so that it passes the structural integrity audits.

Each violation gets its lowest-cost fix. Missing users and nodes get placeholders, and missing allocations are added.
A row is deleted only as a last resort: its parent service, container, volume or deployment is missing, it is a
deployment without services, or it is a mount that can't be co-located with its local volume.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
)

from fleetledger.functions.text import row_key
from fleetledger.operators.chains import fold_to_end
from fleetledger.operators.frames import union_all
from fleetledger.operators.joins import (
    find_missing_keys,
    among,
    with_match_flag,
    filter_unmatched,
    lookup_join,
    prefilter_by_keys,
    sparse_lookup,
    without,
)
from fleetledger.operators.sampling import sample_parent
from fleetledger.parallel import run_concurrently
from fleetledger.plans.changes.counters import (
    REPLICA_COUNTER,
    SERVICE_COUNTER,
    CounterSpec,
)
from fleetledger.plans.integrity.scorecard import run_all_audits
from fleetledger.plans.integrity.stored import (
    distributed_mount_violations,
    get_mounts_with_host,
    local_mount_violations,
)
from fleetledger.plans.lineage.versions import (
    rename_key_to_previous,
    build_version_ancestry,
)
from fleetledger.schema import (
    ALLOCATION_KEY,
    CONTAINER_KEY,
    DEPLOYMENT_KEY,
    MAX_COUNTER,
    PREVIOUS_DEPLOYMENT_KEY,
    TABLES,
    VOLUME_KEY,
)
from fleetledger.sources.inventory import Inventory, Source, open_inventory
from fleetledger.sources.scratch import materialize, released_on_exit

# Name of the placeholder admin or node used when the inventory has none.
UNASSIGNED = "unassigned"

# SQL defaults for the non-key columns of placeholder rows. "!" is a password hash that no password matches.
PLACEHOLDERS = {
    "admins": {"password_hash": "'!'"},
    "developers": {"password_hash": "'!'", "seniority": "'unknown'"},
    "nodes": {"ip_address": "'0.0.0.0'", "state": "'Down'", "os": "'unknown'"},
}
REPAIR_COSTS = {"insert": 1, "update": 1, "delete": 2, "unresolved": 0}
_ALLOCATIONS_TABLE = "distributed_allocations"


def repair_inventory(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Repair references, placement, participation, counters and version chains with few changes.

    Publishes the ten repaired tables, their audit `findings`, and the `repairs` log, which is also returned.
    The log has one row per changed row and `action`, with its `cost`, a `rule` that triggered it and the final
    `new_row` as JSON. The repair is idempotent.

    Two kinds of findings can remain. Counters that overflow are capped at 32767 and logged as 'unresolved'.
    Domain violations are left for manual review. Any other finding fails the run.
    """
    inventory = open_inventory(spark, source)
    with inventory.publish(target) as output, released_on_exit():
        link_tables = {
            table: materialize(inventory[table].distinct())
            for table in ("deployed_services", _ALLOCATIONS_TABLE)
        }
        work = _RepairState(inventory.replace(**link_tables))
        run_concurrently(
            spark,
            [partial(_repair_releases, work), partial(_repair_infrastructure, work)],
        )
        _add_missing_users(work)
        tables = {table: work[table].select(*TABLES[table].columns) for table in TABLES}
        written = output.write_all({**tables, "repairs": union_all(work.log)})
        repairs = written.pop("repairs")
        _require_no_findings(
            output.write("findings", run_all_audits(Inventory(spark, tables=written))),
            repairs,
        )
    return repairs


class _RepairState:
    """The inventory being repaired and its change log.

    Only changed rows are materialized; each table is its stored rows with the changes applied on top. Steps may
    run concurrently as long as they modify different tables. No row is changed twice.
    """

    def __init__(self, stored: Inventory):
        self._stored = stored
        self._changed: dict[str, DataFrame] = {}
        self.log: list[DataFrame] = []

    @property
    def inventory(self) -> Inventory:
        return self._stored.replace(**self._changed)

    def __getitem__(self, table: str) -> DataFrame:
        return self.inventory[table]

    def insert(self, table: str, df: DataFrame, rule: str) -> None:
        df = materialize(df.select(*TABLES[table].columns))
        self.note(table, df, "insert", lit(rule))
        self._changed[table] = self[table].unionByName(df)

    def delete(self, table: str, df: DataFrame, rule: str) -> None:
        keys = materialize(df.select(*TABLES[table].key))
        self.note(table, keys, "delete", lit(rule))
        self._changed[table] = without(self[table], keys, keys.columns)

    def update(self, table: str, df: DataFrame, rule: Column) -> None:
        """Replace rows of `table` with the full rows in `df`, matching on the primary key."""
        df = materialize(df.select(*TABLES[table].columns, rule.alias("rule")))
        self.note(table, df, "update", col("rule"))
        self._changed[table] = without(self[table], df, TABLES[table].key).unionByName(
            df.drop("rule")
        )

    def add_placeholders(
        self, table: str, required_keys: DataFrame, **values: Column
    ) -> None:
        """Insert a placeholder row for each key in `required_keys` that is missing from `table`."""
        key_columns = TABLES[table].key
        missing_keys = filter_unmatched(
            required_keys.toDF(*key_columns).dropna().distinct(),
            self[table],
            key_columns,
            unique=True,
        )
        placeholders = missing_keys.selectExpr(
            "*", *(f"{value} AS {c}" for c, value in PLACEHOLDERS[table].items())
        )
        self.insert(
            table,
            placeholders.select("*", *(value.alias(c) for c, value in values.items())),
            "reference",
        )

    def note(self, table: str, df: DataFrame, action: str, rule: Column) -> None:
        row_json = to_json(
            struct(*TABLES[table].columns), {"ignoreNullFields": "false"}
        )
        self.log.append(
            df.select(
                lit(table).alias("table_name"),
                row_key(array(*TABLES[table].key)).alias("row_key"),
                lit(action).alias("action"),
                lit(REPAIR_COSTS[action]).alias("cost"),
                rule.alias("rule"),
                (lit(None).cast("string") if action == "delete" else row_json).alias(
                    "new_row"
                ),
            )
        )


def _find_orphan_keys(
    work: _RepairState, table: str, **foreign_keys: tuple[str, ...]
) -> DataFrame:
    """Return the keys of orphan rows. `foreign_keys` maps each parent table to the key columns that reference it."""
    keys = work[table].select(*TABLES[table].key)
    orphans = [keys.filter(f"concat({', '.join(keys.columns)}) IS NULL")]
    remaining = keys.dropna()
    for parent, columns in foreign_keys.items():
        missing_keys = materialize(find_missing_keys(keys, work[parent], columns))
        orphans.append(among(remaining, missing_keys, columns, unique=True))
        remaining = without(remaining, missing_keys, columns)
    return union_all(orphans)


def _repair_releases(work: _RepairState) -> None:
    orphans = _find_orphan_keys(
        work,
        "deployed_services",
        services=("service_name",),
        deployments=DEPLOYMENT_KEY,
    )
    work.delete("deployed_services", orphans, "reference")

    recounted = materialize(_recompute_counter(work, SERVICE_COUNTER))
    empty_deployments = recounted.filter("actual_count = 0")
    work.delete("deployments", empty_deployments, "participation")
    repaired = materialize(
        _remove_invalid_links(
            _relink_successors(recounted.filter("actual_count > 0"), empty_deployments)
        )
    )
    rule = expr(
        "CASE WHEN relinked OR cut THEN 'chain' WHEN dangling THEN 'reference' WHEN drifted THEN 'counter' END"
    )
    work.update("deployments", repaired.filter(rule.isNotNull()), rule)
    work.note(
        "deployments",
        repaired.filter(f"actual_count > {MAX_COUNTER}"),
        "unresolved",
        lit("counter"),
    )


def _relink_successors(retained: DataFrame, deleted: DataFrame) -> DataFrame:
    """Relink successors to skip deleted versions (`relinked`), and flag links that end up `dangling`."""
    previous_key_sql = f"array({', '.join(PREVIOUS_DEPLOYMENT_KEY)})"
    edges = deleted.selectExpr(
        f"array({', '.join(DEPLOYMENT_KEY)}) AS node",
        f"{previous_key_sql} AS parent",
        f"{previous_key_sql} AS value",
    )
    ancestors = edges.select("node").join(
        fold_to_end(edges, lambda _, ancestor: ancestor), "node", "left"
    )
    redirects = ancestors.selectExpr(
        *(f"node[{i}] AS {c}" for i, c in enumerate(PREVIOUS_DEPLOYMENT_KEY)),
        "value",
        "true AS relinked",
    )
    relinked = (
        sparse_lookup(retained, materialize(redirects), PREVIOUS_DEPLOYMENT_KEY)
        .fillna({"relinked": False})
        .withColumns(
            {
                c: expr(f"if(relinked, value[{i}], {c})")
                for i, c in enumerate(PREVIOUS_DEPLOYMENT_KEY)
            }
        )
    )
    versions = rename_key_to_previous(
        retained.selectExpr(*DEPLOYMENT_KEY, "true AS linked")
    )
    return materialize(
        lookup_join(
            relinked.drop("value"),
            versions,
            PREVIOUS_DEPLOYMENT_KEY,
            "left",
            spread_nulls_by="deployment_name",
        )
        .fillna({"linked": False})
        .withColumn(
            "dangling",
            expr(
                f"NOT linked AND (relinked OR concat({', '.join(PREVIOUS_DEPLOYMENT_KEY)}) IS NOT NULL)"
            ),
        )
    )


def _remove_invalid_links(deployments: DataFrame) -> DataFrame:
    """Clear dangling links, and `cut` all but one link into each version and one link of each remaining cycle.

    When a fork overlaps a cycle, the cycle's link is removed, which fixes both at once. Otherwise, prefer cutting
    links on rows that are already being updated, and new links before existing ones.
    """
    keys = deployments.select(*DEPLOYMENT_KEY, *PREVIOUS_DEPLOYMENT_KEY)
    cycle_members = (
        build_version_ancestry(keys)
        .cycle_members()
        .selectExpr(*DEPLOYMENT_KEY, "path AS cycle")
    )
    rank_sql = f"struct(cycle IS NOT NULL, relinked, drifted, {', '.join(DEPLOYMENT_KEY)}) AS rank"
    linked = deployments.filter("linked").join(
        cycle_members, list(DEPLOYMENT_KEY), "left"
    )
    linked = materialize(linked.selectExpr(*PREVIOUS_DEPLOYMENT_KEY, "cycle", rank_sql))
    preferred_successors = linked.groupBy(*PREVIOUS_DEPLOYMENT_KEY).agg(
        F.min("rank").alias("heir")
    )
    fork_cuts = materialize(
        lookup_join(linked, preferred_successors, PREVIOUS_DEPLOYMENT_KEY).filter(
            "rank != heir"
        )
    )
    remaining_cycles = filter_unmatched(
        linked.filter("cycle IS NOT NULL"), fork_cuts, "cycle"
    )
    cycle_cuts = remaining_cycles.groupBy("cycle").agg(F.max("rank").alias("rank"))
    all_cuts = fork_cuts.select("rank.*").union(cycle_cuts.select("rank.*"))
    link_updates = {
        column: expr(f"if(dangling OR cut, NULL, {column})")
        for column in PREVIOUS_DEPLOYMENT_KEY
    }
    return with_match_flag(
        deployments, all_cuts, DEPLOYMENT_KEY, "cut", unique=True
    ).withColumns(link_updates)


def _repair_infrastructure(work: _RepairState) -> None:
    """Repair containers, replica counts, storage and node references.

    A service without containers gets one replica in the 'created' state. Placeholder nodes are assigned to the
    first admin by username.
    """
    empty_services = filter_unmatched(
        work["services"].select("service_name"), work["containers"], "service_name"
    )
    replicas = empty_services.selectExpr(
        "*", "'replica-1' AS container_name", "'created' AS state"
    )
    work.delete(
        "containers",
        filter_unmatched(
            work["containers"], work["services"], "service_name", unique=True
        ),
        "reference",
    )
    work.insert(
        "containers",
        _assign_node_by_hash(work, replicas, "service_name"),
        "participation",
    )
    recounted = materialize(
        _recompute_counter(work, REPLICA_COUNTER).filter("drift != 0")
    )
    work.note(
        "services",
        recounted.filter(f"actual_count > {MAX_COUNTER}"),
        "unresolved",
        lit("counter"),
    )
    _repair_storage(work)
    work.update("services", recounted.filter("drifted"), lit("counter"))

    hosts = union_all(
        work[table].select("hostname")
        for table in ("containers", "local_volumes", _ALLOCATIONS_TABLE)
    )
    default_admin = coalesce(
        work["admins"].agg(F.min("username")).scalar(), lit(UNASSIGNED)
    )
    work.add_placeholders("nodes", hosts, admin_username=default_admin)


def _repair_storage(work: _RepairState) -> None:
    spark = work.inventory.spark
    orphans = _find_orphan_keys(
        work, "volume_mounts", containers=CONTAINER_KEY, storage_volumes=VOLUME_KEY
    )
    work.delete("volume_mounts", orphans, "reference")

    affected = _find_misplaced_local_storage(work.inventory)
    _reassign_local_volumes(work, affected)
    reassigned = affected.replace(
        local_volumes=prefilter_by_keys(
            work["local_volumes"], affected["local_mounts"], "volume_name"
        )
    )
    misplaced_mounts = local_mount_violations(spark, reassigned).withColumn(
        "kind", lit("local")
    )
    work.delete("volume_mounts", misplaced_mounts, "placement")

    work.delete(
        _ALLOCATIONS_TABLE,
        filter_unmatched(
            work[_ALLOCATIONS_TABLE],
            work["distributed_volumes"],
            "volume_name",
            unique=True,
        ),
        "reference",
    )
    missing_allocations = (
        distributed_mount_violations(spark, work.inventory)
        .select(*ALLOCATION_KEY)
        .distinct()
    )
    work.insert(_ALLOCATIONS_TABLE, missing_allocations, "placement")
    unallocated_volumes = filter_unmatched(
        work["distributed_volumes"], work[_ALLOCATIONS_TABLE], "volume_name"
    )
    work.insert(
        _ALLOCATIONS_TABLE,
        _assign_node_by_hash(work, unallocated_volumes, "volume_name"),
        "participation",
    )


def _find_misplaced_local_storage(inventory: Inventory) -> Inventory:
    """Return local volumes with no node or a misplaced mount, plus all their mounts and those mounts' containers."""
    volumes = inventory["storage_volumes"].filter("kind = 'local'")
    violations = local_mount_violations(inventory.spark, inventory), volumes.filter(
        "hostname IS NULL"
    )
    volume_names = materialize(
        union_all(df.select("volume_name") for df in violations).distinct()
    )
    mounts = materialize(
        among(inventory["local_mounts"], volume_names, "volume_name", unique=True)
    )
    return inventory.replace(
        storage_volumes=prefilter_by_keys(volumes, volume_names, "volume_name"),
        local_mounts=mounts,
        containers=prefilter_by_keys(inventory["containers"], mounts, CONTAINER_KEY),
    )


def _reassign_local_volumes(work: _RepairState, affected: Inventory) -> None:
    """Move each local volume to the node with the most mounts of it, keeping the current node on a tie.

    Volumes still without a node are assigned one by hash.
    """
    volumes = (
        affected["storage_volumes"]
        .filter("kind = 'local'")
        .withColumnRenamed("hostname", "old_host")
    )
    mount_counts = (
        get_mounts_with_host(affected, "local")
        .groupBy("volume_name", "hostname")
        .count()
    )
    preferred_hosts = (
        lookup_join(
            mount_counts, volumes.select("volume_name", "old_host"), "volume_name"
        )
        .groupBy("volume_name")
        .agg(
            expr(
                "max(struct(count, hostname <=> old_host, hostname)).hostname AS favourite"
            )
        )
    )
    to_reassign = volumes.join(preferred_hosts, "volume_name", "left").filter(
        "old_host IS NULL OR favourite != old_host"
    )
    reassigned = _assign_node_by_hash(work, to_reassign, "volume_name").withColumn(
        "hostname", coalesce("favourite", "hostname")
    )
    work.update("storage_volumes", reassigned, lit("placement"))


def _add_missing_users(work: _RepairState) -> None:
    work.add_placeholders("admins", work["nodes"].select("admin_username"))
    referenced_developers = (
        work["services"]
        .select("developer")
        .union(work["deployments"].select("developer"))
    )
    work.add_placeholders("developers", referenced_developers)


def _recompute_counter(work: _RepairState, counter: CounterSpec) -> DataFrame:
    """Return the counter's table with the count recomputed, capped at `MAX_COUNTER` and flagged `drifted` if changed."""
    capped_count = expr(f"smallint(least(actual_count, {MAX_COUNTER}))")
    recounted = counter.recount(work.inventory)
    return recounted.withColumns(
        {counter.column: capped_count, "drifted": capped_count != col("stored_count")}
    )


def _assign_node_by_hash(
    work: _RepairState, df: DataFrame, hash_column: str
) -> DataFrame:
    """Assign a `hostname` by hashing `hash_column` over the ready nodes, or over all nodes if none is ready."""
    ready_nodes = work["nodes"].filter("state = 'Ready'")
    nodes = work["nodes"] if ready_nodes.isEmpty() else ready_nodes
    return sample_parent(df, nodes.select("hostname"), xxhash64(hash_column)).fillna(
        {"hostname": UNASSIGNED}
    )


def _require_no_findings(findings: DataFrame, repairs: DataFrame) -> None:
    structural_findings = findings.filter("audit != 'domain_violations'").withColumn(
        "row_key", row_key("key")
    )
    unexpected = structural_findings.join(
        repairs.filter("action = 'unresolved'"), ["table_name", "row_key"], "anti"
    ).first()
    if unexpected:
        raise RuntimeError(
            f"After the repair, {unexpected.audit} still finds {unexpected.row_key} in {unexpected.table_name}"
        )
