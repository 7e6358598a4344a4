from collections import Counter

import pytest

from fleetledger.plans.capacity.drain import plan_node_drain
from tests.support import model
from tests.support.tables import (
    to_multiset,
    make_inventory,
    read_tables,
    collect_records,
)


def apply_drain_plan(plan, tables):
    rows = model.index_rows_by_id(tables)
    for step in sorted(plan, key=lambda step: step["step"]):
        if step["action"] == "copy_volume":
            allocation = {
                "hostname": step["to_host"],
                "volume_name": step["volume_name"],
            }
            assert allocation not in tables["distributed_allocations"]
            tables["distributed_allocations"].append(allocation)
        elif step["action"] == "drop_copy":
            allocation = {
                "hostname": step["from_host"],
                "volume_name": step["volume_name"],
            }
            tables["distributed_allocations"].remove(allocation)
        else:
            row = rows[
                model.row_id(
                    (
                        "containers"
                        if step["action"] == "move_container"
                        else "storage_volumes"
                    ),
                    step,
                )
            ]
            assert row["hostname"] == step["from_host"]
            row["hostname"] = step["to_host"]


@pytest.mark.parametrize("dataset", ["typical", "messy"])
def test_plan_empties_draining_nodes_without_new_violations(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    before = read_tables(folder)
    after = read_tables(folder)
    states = {node["hostname"]: node["state"] for node in before["nodes"]}
    plan = collect_records(plan_node_drain(spark, folder))
    apply_drain_plan(plan, after)

    assert {states[step["from_host"]] for step in plan if step["from_host"]} == {
        "Drain"
    }
    assert {
        states[step["to_host"]] for step in plan if step["action"] != "drop_copy"
    } == {"Ready"}
    local_volumes = [
        volume for volume in after["storage_volumes"] if volume["kind"] == "local"
    ]
    hosted_rows = after["containers"] + local_volumes + after["distributed_allocations"]
    assert all(states.get(row["hostname"]) != "Drain" for row in hosted_rows)
    assert model.find_misplaced_mounts(after) <= model.find_misplaced_mounts(before)

    initial_copies = Counter(
        allocation["volume_name"] for allocation in before["distributed_allocations"]
    )
    ready_copies = Counter(
        a["volume_name"]
        for a in after["distributed_allocations"]
        if states.get(a["hostname"]) == "Ready"
    )
    assert all(
        ready_copies[s["volume_name"]] >= min(2, initial_copies[s["volume_name"]])
        for s in plan
        if s["action"] == "drop_copy"
    )


def nodes(**states):
    return [(name, "10.0.0.1", state, "os", "root") for name, state in states.items()]


def test_plan_spreads_replicas_and_prefers_data_locality(spark):
    inventory = make_inventory(
        spark,
        nodes=nodes(old="Drain", a="Ready", b="Ready", c="Ready"),
        containers=[
            ("staying", "running", "a", "web"),
            ("first", "running", "old", "web"),
            ("second", "running", "old", "web"),
            ("only", "running", "old", "db"),
        ],
        storage_volumes=[("data", "distributed", 500, "/v", None, None)],
        volume_mounts=[("only", "db", "distributed", "data", "/m", "rw-")],
        distributed_allocations=[("old", "data"), ("a", "data")],
    )
    plan = plan_node_drain(spark, inventory, min_copies=1).select(
        "action", "service_name", "to_host", "copied_kb"
    )
    moves = [
        ("move_container", "web", "b", 0),
        ("move_container", "web", "c", 0),
        ("move_container", "db", "a", 0),
    ]
    assert to_multiset(plan) == to_multiset([*moves, ("drop_copy", None, None, 0)])


def test_plan_selects_only_node_with_all_volumes_among_many_candidates(spark):
    volume_hosts = {"even": range(0, 200, 2), "odd": [*range(1, 200, 2), 78]}
    inventory = make_inventory(
        spark,
        nodes=nodes(old="Drain", **{f"n{node_id}": "Ready" for node_id in range(200)}),
        containers=[("only", "running", "old", "db")],
        storage_volumes=[
            (volume, "distributed", 500, "/v", None, None) for volume in volume_hosts
        ],
        volume_mounts=[
            ("only", "db", "distributed", volume, f"/{volume}", "rw-")
            for volume in volume_hosts
        ],
        distributed_allocations=[
            (f"n{node_id}", volume)
            for volume in volume_hosts
            for node_id in volume_hosts[volume]
        ],
    )
    assert to_multiset(
        plan_node_drain(spark, inventory).select("action", "to_host")
    ) == to_multiset([("move_container", "n78")])


def test_plan_is_blocked_when_no_node_is_ready(spark):
    inventory = make_inventory(
        spark,
        nodes=nodes(old="Drain", broken="Down"),
        containers=[("only", "running", "old", "db")],
        distributed_allocations=[("old", "data")],
    )
    assert to_multiset(
        plan_node_drain(spark, inventory).select("step", "action")
    ) == to_multiset([(2, "blocked"), (3, "blocked")])


def make_fleet(spark, num_ready, containers, mounts=(), volume_hosts=None):
    """Build an inventory with ready nodes `n0`, `n1`, ... and a draining node `old`.

    `mounts` contains (container, service, distributed volume) tuples.
    """
    volume_hosts = volume_hosts or {}
    return make_inventory(
        spark,
        nodes=nodes(
            old="Drain", **{f"n{node_id}": "Ready" for node_id in range(num_ready)}
        ),
        containers=[
            (name, "running", host, service) for name, service, host in containers
        ],
        storage_volumes=[
            (volume, "distributed", 500, "/v", None, None) for volume in volume_hosts
        ],
        volume_mounts=[
            (name, service, "distributed", volume, f"/{volume}", "rw-")
            for name, service, volume in mounts
        ],
        distributed_allocations=[
            (f"n{node_id}", volume)
            for volume in volume_hosts
            for node_id in volume_hosts[volume]
        ],
    )


def arrivals(spark, inventory):
    """Count planned container moves by service and target node."""
    move_counts = {}
    for step in collect_records(
        plan_node_drain(spark, inventory).filter("action = 'move_container'")
    ):
        move_counts.setdefault(step["service_name"], Counter())[
            int(step["to_host"][1:])
        ] += 1
    return move_counts


def test_plan_places_one_replica_per_node_regardless_of_volume_replication(spark):
    volume_hosts = {f"s{count}": range(count) for count in (3, 20, 32, 33)}
    replicas = [(f"c{n}", service) for service in volume_hosts for n in range(20)]
    mounts = [(name, service, service) for name, service in replicas]
    # These replicas each have a dedicated volume, allocated to overlapping sets of nodes.
    volume_hosts |= {f"own{n}": range(n + 1) for n in range(4)}
    replicas += [(f"c{n}", "apart") for n in range(4)]
    mounts += [(f"c{n}", "apart", f"own{n}") for n in range(4)]
    moves = arrivals(
        spark,
        make_fleet(
            spark, 40, [(*replica, "old") for replica in replicas], mounts, volume_hosts
        ),
    )
    assert all(set(counts.values()) == {1} for counts in moves.values())
    assert all(
        len(moves[f"s{count}"]) == 20 and max(moves[f"s{count}"]) < count
        for count in (20, 32, 33)
    )
    assert (
        len(moves["s3"]) == 20
        and moves["s3"].keys() >= {0, 1, 2}
        and len(moves["apart"]) == 4
    )


def test_plan_spreads_more_replicas_evenly_without_extra_scratch_writes(
    spark, scratch_writes
):
    write_counts = []
    for count in (10, 1030):
        mounts = [(f"c{n}", "web", "data") for n in range(count)]
        inventory = make_fleet(
            spark,
            100,
            [(name, "web", "old") for name, _, _ in mounts],
            mounts,
            {"data": range(100)},
        )
        moves = arrivals(spark, inventory)["web"]
        assert moves.total() == count and {moves[node] for node in range(100)} == {
            count // 100,
            count // 100 + 1,
        }
        write_counts.append(len(scratch_writes) - sum(write_counts))
    assert write_counts[1] <= write_counts[0]


def test_node_load_includes_planned_moves_of_other_services(spark):
    existing = [(f"c{n}", "resident", "n0") for n in range(4)]
    evicted = [("only", f"s{n}", "old") for n in range(20)]
    mounts = [("only", f"s{n}", "data") for n in range(8)]
    moves = arrivals(
        spark, make_fleet(spark, 4, existing + evicted, mounts, {"data": [0, 1]})
    )
    assert sum(moves.values(), Counter()) == {0: 2, 1: 6, 2: 6, 3: 6}
