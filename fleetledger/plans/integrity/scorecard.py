"""Run all integrity audits and summarize the findings per table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from fleetledger.functions.text import row_key
from fleetledger.operators.frames import (
    union_table_names,
    count_rows_by_table,
    union_all,
)
from fleetledger.operators.keys import ROW_ID_COLUMNS, find_orphan_rows, to_row_keys
from fleetledger.parallel import run_concurrently
from fleetledger.plans.changes.counters import (
    REPLICA_COUNTER,
    SERVICE_COUNTER,
    CounterSpec,
)
from fleetledger.plans.integrity import stored
from fleetledger.plans.lineage.chains import deployment_cycles, deployment_forks
from fleetledger.schema import TABLES
from fleetledger.sources.inventory import Inventory, Source, open_inventory
from fleetledger.sources.scratch import materialize


def audit_scorecard(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Audit the stored inventory against all documented rules and score each table.

    Publishes the `findings` table, with the audit, table and row key of each finding. A row can have several findings.
    """
    inventory = open_inventory(spark, source)
    with inventory.publish(target) as output:
        findings = output.write(
            "findings", run_all_audits(inventory).withColumn("row_key", row_key("key"))
        )
    scores = count_rows_by_table(
        TABLES,
        num_rows=union_table_names({table: inventory[table] for table in TABLES}),
        num_findings=findings,
        num_bad_rows=findings.select(*ROW_ID_COLUMNS).distinct(),
    )
    return scores.withColumn(
        "bad_share", expr("if(num_rows = 0, 0D, num_bad_rows / num_rows)")
    )


def run_all_audits(inventory: Inventory) -> DataFrame:
    """Run the nine audits concurrently and return the `audit`, `table_name` and `key` of every finding."""
    spark = inventory.spark

    def to_mount_keys(mounts: DataFrame, kind: str) -> DataFrame:
        return to_row_keys(mounts.withColumn("kind", lit(kind)), "volume_mounts")

    def find_counter_drift(counter: CounterSpec) -> DataFrame:
        return to_row_keys(
            counter.recount(inventory).filter("drift != 0"), counter.table
        )

    audits = {
        "check_foreign_keys": lambda: find_orphan_rows(inventory),
        "deployment_cycles": lambda: to_row_keys(
            deployment_cycles(spark, inventory), "deployments"
        ),
        "deployment_forks": lambda: to_row_keys(
            deployment_forks(spark, inventory).filter("is_stored"), "deployments"
        ),
        "domain_violations": lambda: stored.find_domain_violations(inventory),
        "participation_violations": lambda: stored.find_participation_violations(
            inventory
        ),
        "local_mount_violations": lambda: to_mount_keys(
            stored.local_mount_violations(spark, inventory), "local"
        ),
        "distributed_mount_violations": lambda: to_mount_keys(
            stored.distributed_mount_violations(spark, inventory), "distributed"
        ),
        "reconcile_replica_counts": lambda: find_counter_drift(REPLICA_COUNTER),
        "reconcile_service_counts": lambda: find_counter_drift(SERVICE_COUNTER),
    }

    def run_audit(name: str) -> DataFrame:
        return materialize(
            audits[name]().selectExpr(f"'{name}' AS audit", *ROW_ID_COLUMNS)
        )

    return union_all(
        run_concurrently(spark, [partial(run_audit, name) for name in audits])
    )
