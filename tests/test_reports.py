import csv
from pathlib import Path

import pytest

from fleetledger.plans.reporting import exports, lookups, views
from fleetledger.sources.outputs import resolve_current_version
from tests.support.tables import to_multiset, make_inventory, collect_tuples


def read_exported_records(spark, output_dir: Path, report_name: str) -> list[list[str]]:
    """Read the header and records of an export with Python's CSV parser instead of Spark's."""
    records = []
    for path in sorted(
        Path(
            resolve_current_version(spark, f"{output_dir}/{report_name}").removeprefix(
                "file:"
            )
        ).glob("*.csv")
    ):
        with path.open(newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[bool(records) :]
    return records


@pytest.fixture
def storage(spark):
    return make_inventory(
        spark,
        storage_volumes=[
            ("data", "local", 10, "/v", "n1", None),
            ("data", "global", 2**31 - 1, "/v", None, "10.0.0.1"),
            ("logs", "distributed", 5, "/v", None, None),
        ],
        volume_mounts=[
            ("c1", "web", "local", "data", "/a", "r--"),
            ("c1", "web", "global", "data", "/a", "r--"),
            ("c1", "api", "global", "data", "/a", "r-x"),
            ("c2", "api", "distributed", "logs", "/a", "r--"),
            ("c2", "api", "distributed", "unknown", "/b", "rw-"),
            ("c3", "api", "local", "unknown", "/b", "r--"),
        ],
    )


def test_footprint_matches_volume_sizes_by_kind_and_exports_in_order(
    spark, storage, tmp_path
):
    expected = [
        ("c2", "api", 5, 5),
        ("c1", "api", 2**31 - 1, 2**31 - 1),
        ("c1", "web", 2**31 + 9, 10),
    ]
    assert (
        collect_tuples(
            exports.container_storage_footprint(spark, storage, str(tmp_path))
        )
        == expected
    )
    header, *records = read_exported_records(
        spark, tmp_path, "container_storage_footprint"
    )
    assert header == ["container_name", "service_name", "total_size_kb", "min_size_kb"]
    assert records == [list(map(str, row)) for row in expected]


def test_read_only_containers_have_only_read_permission_on_existing_volumes(
    spark, storage
):
    assert to_multiset(exports.read_only_containers(spark, storage)) == to_multiset(
        [("c1", "web", 2, 2), ("c2", "api", 1, 1)]
    )


def test_views_are_available_to_sql(spark, storage):
    statement = (
        "SELECT num_read_only FROM read_only_mount_counts WHERE service_name = :service"
    )
    assert collect_tuples(views.run_sql(spark, storage, statement, service="api")) == [
        (1,)
    ]
    assert (
        collect_tuples(
            views.run_sql(spark, storage, statement, service="api' OR '1' = '1")
        )
        == []
    )
    assert [
        spark.table(name).count()
        for name in ("mounts", "mount_counts", "global_mounts")
    ] == [4, 3, 2]


def test_environments_are_counted_per_owner_across_replicated_services(spark):
    inventory = make_inventory(
        spark,
        services=[
            ("a", "i", 2, "ann"),
            ("b", "i", 3, "ann"),
            ("c", "i", 2, "bo"),
            ("d", "i", 1, "bo"),
        ],
        deployed_services=[
            ("a", "r", "test"),
            ("b", "r", "Test"),
            ("c", "r", "test"),
            ("d", "r", "sviluppo"),
        ],
    )
    assert collect_tuples(exports.multi_environment_developers(spark, inventory)) == [
        ("ann", 2)
    ]
    report_df = exports.run_report(
        spark, inventory, name="multi_environment_developers", parameters=("3", "1")
    )
    assert collect_tuples(report_df) == [("ann", 1)]


def test_means_are_compared_exactly_and_rounded_once(spark, tmp_path):
    service_counts = {
        "half": [2] + [1] * 199,
        "below": [2] + [1] * 200,
        "level": [1] * 300,
        "more": [3] + [1] * 199,
    }
    inventory = make_inventory(
        spark,
        developers=[(name, "made-up-hash", "senior") for name in service_counts],
        deployments=[
            (f"{name}{index}", "failed", "test", num_services, name, None, None)
            for name in service_counts
            for index, num_services in enumerate(service_counts[name])
        ],
    )
    report_df = exports.deployment_outcomes_by_developer(
        spark, inventory, str(tmp_path), threshold=1
    )
    assert collect_tuples(report_df) == [
        ("below", 201, 1.0),
        ("more", 200, 1.01),
        ("half", 200, 1.01),
    ]
    means = [
        record[2]
        for record in read_exported_records(
            spark, tmp_path, "deployment_outcomes_by_developer"
        )
    ]
    assert means == ["avg_services", "1.00", "1.01", "1.01"]


def test_critical_nodes_keeps_ties_and_includes_unknown_hosts_in_maximum(spark):
    nodes = [(name, "10.0.0.1", "Down", "os", "root") for name in ("b", "a", "c")]
    placements = [
        ("1", "b", "x"),
        ("1", "b", "y"),
        ("2", "a", "x"),
        ("2", "a", "y"),
        ("3", "c", "x"),
        ("4", "c", "x"),
    ]
    containers = [(name, "dead", host, service) for name, host, service in placements]
    inventory = make_inventory(spark, nodes=nodes, containers=containers)
    assert collect_tuples(exports.critical_nodes(spark, inventory)) == [
        ("a", 2, "root"),
        ("b", 2, "root"),
    ]
    containers += [("9", "dead", "unknown", service) for service in "xyz"]
    assert (
        collect_tuples(
            exports.critical_nodes(
                spark, make_inventory(spark, nodes=nodes, containers=containers)
            )
        )
        == []
    )


def test_reexport_replaces_previous_export_and_empty_reports_have_header(
    spark, storage, tmp_path
):
    first_result = to_multiset(
        exports.export_reports_csv(spark, storage, str(tmp_path))
    )
    assert (
        to_multiset(exports.export_reports_csv(spark, storage, str(tmp_path)))
        == first_result
    )
    assert read_exported_records(spark, tmp_path, "critical_nodes") == [
        ["hostname", "num_services", "admin_username"]
    ]


@pytest.mark.parametrize(
    "wrong",
    [
        {"no_such_report": ()},
        {"multi_environment_developers": ("2 OR 1 = 1", "2")},
        {"multi_environment_developers": ("2", "2.0")},
        {"read_only_containers": ("1",)},
    ],
)
def test_invalid_request_fails_before_writing_output(spark, storage, tmp_path, wrong):
    with pytest.raises(ValueError):
        exports.export_reports_csv(
            spark, storage, str(tmp_path), {"critical_nodes": (), **wrong}
        )
    assert not list(tmp_path.iterdir())


def test_services_are_sorted_by_replicas_descending_then_name(spark, messy):
    sort_keys = [
        (-replicas, name)
        for name, _, replicas, _ in collect_tuples(
            lookups.services_by_replicas(spark, messy)
        )
    ]
    assert sort_keys == sorted(sort_keys)
