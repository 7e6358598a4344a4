from collections import Counter, defaultdict

import pytest

from fleetledger import open_inventory
from fleetledger.plans.capacity import estimates
from tests.support.tables import read_tables, collect_tuples

REQUIRED_TABLES = ("nodes", "containers", "volume_mounts", "storage_volumes")


@pytest.fixture(scope="module", params=["large", "messy"])
def stored(spark, request):
    folder = request.getfixturevalue(request.param)
    return folder, read_tables(folder, REQUIRED_TABLES)


def node_values(tables, column):
    """Map each container key to its node's `column` value, skipping containers whose node is missing."""
    values_by_host = {node["hostname"]: node[column] for node in tables["nodes"]}
    matched_containers = (
        container
        for container in tables["containers"]
        if container["hostname"] in values_by_host
    )
    return {
        (row["container_name"], row["service_name"]): values_by_host[row["hostname"]]
        for row in matched_containers
    }


def test_admin_reach_is_within_five_percent(spark, stored):
    folder, tables = stored
    admins = node_values(tables, "admin_username")
    services = defaultdict(set)
    volumes = defaultdict(set)
    for (_, service), admin in admins.items():
        services[admin].add(service)
    for container, service, kind, volume, *_ in map(
        dict.values, tables["volume_mounts"]
    ):
        volumes[admins.get((container, service))].add((kind, volume))

    actual = collect_tuples(estimates.approx_admin_reach(spark, folder))
    assert {admin: containers for admin, containers, _, _ in actual} == Counter(
        admins.values()
    )
    for admin, _, *approx_counts in actual:
        for approx, exact in zip(
            approx_counts, (len(services[admin]), len(volumes[admin])), strict=True
        ):
            assert abs(approx - exact) <= max(2, 0.05 * exact)


def test_percentile_rank_error_is_within_half_a_percent(spark, stored):
    folder, tables = stored
    os_by_container = node_values(tables, "os")
    sizes = {
        (volume["kind"], volume["volume_name"]): volume["size_kb"]
        for volume in tables["storage_volumes"]
    }
    footprints = defaultdict(Counter)
    for container, service, kind, volume, *_ in map(
        dict.values, tables["volume_mounts"]
    ):
        if (kind, volume) in sizes and (container, service) in os_by_container:
            footprints[os_by_container[container, service]][
                container, service
            ] += sizes[kind, volume]

    actual = collect_tuples(estimates.approx_footprint_percentiles(spark, folder))
    assert {row[:3] for row in actual} == {
        (os, len(kb), max(kb.values())) for os, kb in footprints.items()
    }
    for os, count, _, *percentiles in actual:
        values = list(footprints[os].values())
        for quantile, percentile in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert percentile in values
            assert (
                sum(value <= percentile for value in values) / count >= quantile - 0.005
            )
            assert (
                sum(value < percentile for value in values) / count <= quantile + 0.005
            )


def test_hot_volumes_include_all_heavy_hitters_and_exclude_rarely_mounted_volumes(
    spark, stored
):
    folder, tables = stored
    mount_counts = Counter(
        (mount["kind"], mount["volume_name"]) for mount in tables["volume_mounts"]
    )
    tolerance = 0.0005 * mount_counts.total()
    inventory = open_inventory(spark, folder)
    repartitioned = inventory.replace(
        volume_mounts=inventory["volume_mounts"].repartition(5)
    )
    actual = {
        (kind, name): count
        for kind, name, count in collect_tuples(
            estimates.approx_hot_volumes(spark, repartitioned)
        )
    }
    assert actual.keys() >= {
        volume for volume, count in mount_counts.items() if count >= 2 * tolerance
    }
    assert all(
        mount_counts[volume] >= tolerance
        and abs(count - mount_counts[volume]) <= tolerance
        for volume, count in actual.items()
    )
