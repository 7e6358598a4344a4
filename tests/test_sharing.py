from collections import defaultdict

import pytest

from fleetledger.plans.storage.sharing import (
    bad_write_spread,
    node_sync_groups,
    storage_sharing_groups,
)
from tests.support import model
from tests.support.tables import to_multiset, read_tables


@pytest.fixture(params=["typical", "messy"])
def folder(request):
    return request.getfixturevalue(request.param)


def service_volume_pairs(tables, index, permission):
    mounts = (
        mount
        for mount in tables["volume_mounts"]
        if mount["permissions"][index : index + 1] == permission
    )
    return {
        (mount["service_name"], (mount["kind"], mount["volume_name"]))
        for mount in mounts
    }


def test_services_are_grouped_by_shared_writable_volumes(spark, folder):
    tables = read_tables(folder)
    services = {row["service_name"] for row in tables["services"]}
    groups = model.groups(
        services,
        (edge for edge in service_volume_pairs(tables, 1, "w") if edge[0] in services),
    )
    expected = [(service, min(group), len(group)) for service, group in groups.items()]
    assert to_multiset(storage_sharing_groups(spark, folder)) == to_multiset(expected)


def test_nodes_are_grouped_by_shared_distributed_volumes(spark, folder):
    tables = read_tables(folder)
    nodes = {row["hostname"] for row in tables["nodes"]}
    edges = [
        tuple(row.values())
        for row in tables["distributed_allocations"]
        if row["hostname"] in nodes
    ]
    expected = [
        (
            node,
            min(group),
            len(group),
            len({volume for host, volume in edges if host in group}),
        )
        for node, group in model.groups(nodes, edges).items()
    ]
    assert to_multiset(node_sync_groups(spark, folder)) == to_multiset(expected)


def test_bad_writes_propagate_from_writers_to_readers(spark, folder):
    tables = read_tables(folder)
    superseded = {
        (row["prev_deployment_name"], row["prev_environment"])
        for row in tables["deployments"]
    }
    failed = {
        model.row_id("deployments", row)[1]
        for row in tables["deployments"]
        if row["outcome"] == "failed"
    }
    current_failures = failed - superseded
    source_services = {
        service
        for service, name, environment in map(dict.values, tables["deployed_services"])
        if environment == "produzione" and (name, environment) in current_failures
    }
    successors = defaultdict(list)
    for service, volume in service_volume_pairs(tables, 1, "w"):
        successors[service].append(volume)
    for service, volume in service_volume_pairs(tables, 0, "r"):
        successors[volume].append(service)
    distances = model.shortest_path_lengths(successors, source_services)
    expected = [
        (service, distance // 2)
        for service, distance in distances.items()
        if isinstance(service, str)
    ]
    assert to_multiset(bad_write_spread(spark, folder)) == to_multiset(expected)
