import json
from collections import Counter

import pytest

from fleetledger.plans.changes.repair import repair_inventory
from fleetledger.schema import DEPLOYMENT_KEY, PREVIOUS_DEPLOYMENT_KEY, TABLES
from tests.support import model
from tests.support.tables import (
    to_multiset,
    make_inventory,
    read_tables,
    collect_records,
)


@pytest.fixture(scope="module")
def repaired(spark, messy, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("repaired")
    return output_dir, collect_records(repair_inventory(spark, messy, str(output_dir)))


def test_repaired_inventory_satisfies_all_constraints(repaired):
    after = read_tables(repaired[0], TABLES)
    rows_by_id = model.index_rows_by_id(after)
    assert len(rows_by_id) == sum(map(len, after.values()))
    assert not model.find_orphans(rows_by_id)
    assert not model.find_misplaced_mounts(after)

    replica_counts = Counter(row["service_name"] for row in after["containers"])
    assert {
        row["service_name"]: row["num_replicas"] for row in after["services"]
    } == replica_counts
    service_counts = Counter(
        (row["deployment_name"], row["environment"])
        for row in after["deployed_services"]
    )
    assert {
        key: row["num_services"]
        for (table, key), row in rows_by_id.items()
        if table == "deployments"
    } == service_counts
    allocated_volumes = {row["volume_name"] for row in after["distributed_allocations"]}
    assert {
        row["volume_name"]
        for row in after["storage_volumes"]
        if row["kind"] == "distributed"
    } == allocated_volumes
    assert all(
        row["hostname"] for row in after["storage_volumes"] if row["kind"] == "local"
    )

    predecessors = {
        tuple(row[c] for c in DEPLOYMENT_KEY): tuple(
            row[c] for c in PREVIOUS_DEPLOYMENT_KEY
        )
        for row in after["deployments"]
    }
    successors = {
        previous: [key]
        for key, previous in predecessors.items()
        if None not in previous
    }
    roots = [key for key, previous in predecessors.items() if None in previous]
    assert model.shortest_path_lengths(successors, roots).keys() == predecessors.keys()


def test_repair_log_matches_changes_and_no_volume_or_service_is_deleted(
    messy, repaired
):
    before = model.index_rows_by_id(read_tables(messy))
    after = model.index_rows_by_id(read_tables(repaired[0], TABLES))
    expected = []
    for key in before.keys() | after.keys():
        if before.get(key) != after.get(key):
            action, cost = (
                ("delete", 2)
                if key not in after
                else ("update" if key in before else "insert", 1)
            )
            expected.append(
                (key[0], "|".join(key[1]), action, cost, json.dumps(after.get(key)))
            )
    logged_changes = (
        (*list(row.values())[:4], json.dumps(json.loads(row["new_row"] or "null")))
        for row in repaired[1]
    )
    assert to_multiset(logged_changes) == to_multiset(expected)
    assert {row["rule"] for row in repaired[1]} == {
        "reference",
        "placement",
        "participation",
        "counter",
        "chain",
    }
    assert not {table for table, _ in before.keys() ^ after.keys()} & {
        "storage_volumes",
        "services",
    }
    deleted_containers = [
        before[key] for key in before.keys() - after.keys() if key[0] == "containers"
    ]
    assert all(
        ("services", (container["service_name"],)) not in before
        for container in deleted_containers
    )


def test_repair_is_idempotent(spark, repaired):
    assert repair_inventory(spark, repaired[0]).isEmpty()


def make_valid_inventory(spark, **overrides):
    defaults = {
        "admins": [("root", "made-up-hash")],
        "developers": [("ann", "made-up-hash", "lead")],
        "nodes": [("n", "10.0.0.1", "Ready", "os", "root")],
        "services": [("web", "image", 1, "ann")],
        "containers": [("c", "running", "n", "web")],
    }
    return make_inventory(spark, **{**defaults, **overrides})


def test_chain_repair_removes_few_links_and_preserves_history(spark):
    predecessors = {"a": "b", "b": "a", "tail": "a", "x": "y", "y": "x"}
    predecessors |= {"old": None, "gone1": "old", "gone2": "gone1", "new": "gone2"}
    predecessors |= {
        "base": None,
        "direct": "base",
        "gone3": "base",
        "cousin": "gone3",
        "gone4": "ring",
        "ring": "gone4",
    }
    predecessors |= {"stem": None, "miscounted": "stem", "sound": "stem"}
    inventory = make_valid_inventory(
        spark,
        deployments=[
            (n, "success", "test", 1 + (n == "miscounted"), "ann", prev, "test")
            for n, prev in predecessors.items()
        ],
        deployed_services=[
            ("web", name, "test")
            for name in predecessors
            if not name.startswith("gone")
        ]
        * 2,
    )
    repairs = collect_records(repair_inventory(spark, inventory))
    assert {row["row_key"] for row in repairs if row["action"] == "delete"} == {
        f"gone{n}|test" for n in (1, 2, 3, 4)
    }
    updates = [
        json.loads(row["new_row"]) for row in repairs if row["action"] != "delete"
    ]
    expected = {
        "b": None,
        "y": None,
        "new": "old",
        "cousin": None,
        "ring": None,
        "miscounted": None,
    }
    assert to_multiset(
        (row["deployment_name"], row["prev_deployment_name"]) for row in updates
    ) == to_multiset(expected.items())


def test_counter_overflow_is_logged_without_deleting_rows(spark):
    inventory = make_valid_inventory(
        spark, containers=[(f"c{n}", "running", "n", "web") for n in range(32_768)]
    )
    repairs_df = repair_inventory(spark, inventory).selectExpr(
        "action", "cost", "new_row LIKE '%:32767,%'"
    )
    assert to_multiset(repairs_df) == to_multiset(
        [("update", 1, True), ("unresolved", 0, True)]
    )
