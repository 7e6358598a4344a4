"""Tests for the output and idempotency of jobs that update a single table."""

from fleetledger import open_inventory
from fleetledger.catalog import read_reference_sql
from fleetledger.plans.changes.counters import (
    reconcile_replica_counts,
    reconcile_service_counts,
)
from fleetledger.plans.changes.merges import (
    add_missing_allocations,
    merge_container_changes,
)
from fleetledger.streaming.containers import stream_container_state
from tests.support.tables import (
    assert_matches_sql,
    to_multiset,
    make_inventory,
    read_tables,
)


def test_out_of_range_replica_counts_are_reported_but_not_applied(spark, tmp_path):
    containers_df = spark.range(32768 + 32767).selectExpr(
        "string(id) AS container_name", "if(id < 32768, 'over', 'full') AS service_name"
    )
    services = [(name, "image", 7, "ann") for name in ("over", "full", "none")]
    inventory = make_inventory(spark, services=services).replace(
        containers=containers_df
    )
    report_df = reconcile_replica_counts(spark, inventory, str(tmp_path))
    out_of_range_rows = [("over", 7, 32768, 32761, 7), ("none", 7, 0, -7, 7)]
    assert to_multiset(report_df) == to_multiset(
        [*out_of_range_rows, ("full", 7, 32767, 32760, 32767)]
    )
    output_tables = read_tables(tmp_path, ["services", "unrepresentable"])
    assert to_multiset(output_tables["unrepresentable"]) == to_multiset(
        out_of_range_rows
    )
    assert {
        row["service_name"]: row["num_replicas"] for row in output_tables["services"]
    } == {
        "over": 7,
        "full": 32767,
        "none": 7,
    }


def test_reconcile_service_counts_is_idempotent(spark, messy, tmp_path):
    assert (
        not reconcile_service_counts(spark, messy, str(tmp_path))
        .filter("new_count != stored_count")
        .isEmpty()
    )
    rerun_df = reconcile_service_counts(
        spark, open_inventory(spark, messy).overlay(tmp_path)
    )
    assert rerun_df.filter("new_count != stored_count").isEmpty()


def test_merge_container_changes_is_complete_and_idempotent(spark, messy, tmp_path):
    merge_container_changes(spark, messy, str(tmp_path))
    merged_inventory = open_inventory(spark, messy).overlay(tmp_path)
    final_state_sql = f"SELECT {', '.join(merged_inventory['containers'].columns)} FROM ({read_reference_sql(stream_container_state)})"
    assert_matches_sql(merged_inventory["containers"], final_state_sql, messy)
    assert merge_container_changes(spark, merged_inventory).isEmpty()

    invalid_change_ids = {
        change["change_id"]
        for change in read_tables(messy)["container_changes"]
        if change["op"] not in ("create", "update", "delete")
        or None
        in (change["changed_at"], change["container_name"], change["service_name"])
    }
    quarantined_rows = read_tables(tmp_path, ["quarantine"])["quarantine"]
    assert sorted(row["change_id"] for row in quarantined_rows) == sorted(
        invalid_change_ids
    )


def test_add_missing_allocations_is_idempotent(spark, messy, tmp_path):
    added_df = add_missing_allocations(spark, messy, str(tmp_path)).select(
        "hostname", "volume_name"
    )
    merged_inventory = open_inventory(spark, messy).overlay(tmp_path)
    existing_df = open_inventory(spark, messy)["distributed_allocations"]
    assert to_multiset(merged_inventory["distributed_allocations"]) == to_multiset(
        existing_df
    ) + to_multiset(added_df)
    assert add_missing_allocations(spark, merged_inventory).isEmpty()
