from collections import Counter

import pytest

from fleetledger.plans.changes.deletes import (
    decommission_nodes,
    delete_cascade,
    delete_rows,
)
from fleetledger.schema import PREVIOUS_DEPLOYMENT_KEY, TABLES
from tests.support import model
from tests.support.tables import to_multiset, make_inventory, read_tables


@pytest.mark.parametrize("dataset", ["typical", "messy"])
def test_cascade_lists_each_dependent_row_once(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    requested, _, deleted = model.simulate_deletes(read_tables(folder))
    expected = [
        (table, "|".join(key), (table, key) in requested) for table, key in deleted
    ]
    assert to_multiset(delete_cascade(spark, folder)) == to_multiset(expected)


def test_delete_publishes_remaining_rows_and_quarantines_failed_requests(
    spark, messy, tmp_path
):
    before = read_tables(messy)
    rows = model.index_rows_by_id(before)
    requested, restricted, deleted = model.simulate_deletes(before)
    counts = [
        Counter(table for table, _ in ids)
        for ids in (rows, requested, restricted, deleted, rows.keys() - deleted)
    ]
    expected = [(table, *(count[table] for count in counts)) for table in TABLES]
    assert to_multiset(delete_rows(spark, messy, str(tmp_path))) == to_multiset(
        expected
    )

    remaining_rows = {key: dict(row) for key, row in rows.items() if key not in deleted}
    for (table, _), row in remaining_rows.items():
        if (
            table == "deployments"
            and (table, tuple(row[column] for column in PREVIOUS_DEPLOYMENT_KEY))
            in deleted
        ):
            row.update(dict.fromkeys(PREVIOUS_DEPLOYMENT_KEY))
    after = read_tables(tmp_path, [*TABLES, "quarantine"])
    assert model.index_rows_by_id(after) == remaining_rows
    assert model.find_orphans(remaining_rows) <= model.find_orphans(rows)

    quarantine_reasons = {
        row["request_id"]: row["reason"] for row in after["quarantine"]
    }
    for request in model.requests(before, "delete"):
        key = model.row_id(request["table_name"], request["payload"])
        reason = (
            "no_such_row"
            if key not in requested
            else "restricted" if key in restricted else None
        )
        assert quarantine_reasons.get(request["request_id"]) == reason


def test_decommission_deletes_local_volumes_and_keeps_distributed_volumes(
    spark, tmp_path
):
    inventory = make_inventory(
        spark,
        nodes=[
            (name, "10.0.0.1", "Drain", "os", "root")
            for name in ("idle", "spare", "busy")
        ],
        containers=[("c", "dead", "busy", "web")],
        storage_volumes=[
            ("v", "local", 1, "/v", "idle", None),
            ("v", "distributed", 1, "/v", "idle", None),
        ],
        volume_mounts=[
            ("c", "web", kind, "v", "/m", "rw-") for kind in ("local", "distributed")
        ],
        distributed_allocations=[
            ("idle", "v"),
            ("spare", "v"),
            ("idle", "w"),
            ("busy", "w"),
        ],
    )
    report = decommission_nodes(spark, inventory, str(tmp_path))
    assert to_multiset(report) == to_multiset(
        [
            ("idle", 0, True, 1, 1, 2, 1),
            ("spare", 0, True, 0, 0, 1, 1),
            ("busy", 1, False, 0, 0, 0, 0),
        ]
    )
    remaining = read_tables(
        tmp_path,
        ["nodes", "storage_volumes", "volume_mounts", "distributed_allocations"],
    )
    assert set(model.index_rows_by_id(remaining)) == {
        ("nodes", ("busy",)),
        ("storage_volumes", ("v", "distributed")),
        ("volume_mounts", ("c", "web", "distributed", "v")),
        ("distributed_allocations", ("busy", "w")),
    }
