"""Edge-case tests for each job, using small synthetic inventories and hand-computed expected results."""

from datetime import UTC, datetime, timedelta

import pytest

from fleetledger.catalog import jobs
from tests.support.tables import INPUT_TABLES, to_multiset, write_tables

MICROSECOND_IN_MINUTES = 1 / 60_000_000


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, expected, **tables):
        source = write_tables(
            tmp_path / job_name, {**dict.fromkeys(INPUT_TABLES, ()), **tables}
        )
        assert to_multiset(jobs()[job_name](spark, source)) == to_multiset(expected)

    return assert_job_output


def at(minute):
    return (
        None
        if minute is None
        else datetime(2025, 3, 3, tzinfo=UTC) + timedelta(minutes=minute)
    )


def node(name, state="Ready", admin="root"):
    return name, "10.0.0.1", state, "os", admin


def make_service(name, replicas=1, owner="ann", image="image"):
    return name, image, replicas, owner


def container(name, of, host, state="running"):
    return name, state, host, of


def volume(name, kind, size_kb=10, host=None, server=None):
    return name, kind, size_kb, "/v", host, server


def mount(container_name, of, kind, volume_name, permissions="rw-", path="/m"):
    return container_name, of, kind, volume_name, path, permissions


def make_deployment(
    name, environment="test", previous=(None, None), outcome="success", developer="ann"
):
    return name, outcome, environment, 1, developer, *previous


def make_change(
    number, minute, op, container_name="c", state=None, host=None, of="web", delay=0
):
    return (
        number,
        at(minute),
        at((minute or 0) + delay),
        op,
        container_name,
        of,
        host,
        state,
    )


def write(number, table, op="insert", batch=1, **payload):
    return number, batch, at(0), op, table, payload or None


def test_all_volumes(check):
    check(
        "all_volumes",
        [
            ("local", "v", 10, "/v", "a", None, 1, 3, 2),
            ("global", "v", 10, "/v", None, "ip", 0, 0, 0),
            ("distributed", "v", 10, "/v", None, None, 2, 0, 0),
            ("local", "lost", 10, "/v", None, None, 0, 0, 0),
        ],
        storage_volumes=[
            volume("v", kind, 10, "a", "ip")
            for kind in ("local", "global", "distributed")
        ]
        + [volume("lost", "local")],
        distributed_allocations=[("a", "v"), ("b", "v"), ("a", "lost")],
        volume_mounts=[
            mount(name, service, "local", "v")
            for name, service in (("1", "web"), ("2", "web"), ("1", "db"))
        ],
    )


def test_delete_set_null_clears_references_and_preserves_partially_null_and_dangling_keys(
    check,
):
    unchanged_rows = [
        make_deployment("a"),
        make_deployment("b", "prod"),
        make_deployment("half", previous=("b", None)),
    ]
    unchanged_rows += [make_deployment("loose", previous=("absent", "test"))]
    delete_keys = [("b", "test"), ("b", "test"), ("absent", "test"), ("a", None)]
    check(
        "delete_set_null",
        [(*make_deployment("c"), True), *((*row, False) for row in unchanged_rows)],
        deployments=[
            make_deployment("b", previous=("a", "test")),
            make_deployment("c", previous=("b", "test")),
            *unchanged_rows,
        ],
        write_requests=[
            write(
                i,
                "deployments",
                "delete",
                deployment_name=name,
                environment=environment,
            )
            for i, (name, environment) in enumerate(delete_keys)
        ],
    )


def test_container_state_history_keeps_zero_length_intervals(check):
    check(
        "container_state_history",
        [
            (1, "c", "web", "created", at(0), at(0)),
            (2, "c", "web", "running", at(0), at(40)),
            (3, "c", "web", "running", at(50), None),
        ],
        container_changes=[
            make_change(2, 0, "update", state="running"),
            *[make_change(1, 0, "create", state="created")] * 2,
            make_change(4, 15, "update"),
            make_change(5, 25, "update", state="running"),
            make_change(6, 40, "delete"),
            make_change(7, 45, "delete"),
            make_change(3, 50, "create", state="running"),
            make_change(8, None, "update", state="dead"),
            make_change(9, 60, "restart", state="dead"),
        ],
    )


def test_check_not_null(check):
    volume_payload = {"volume_name": "", "size_kb": " ", "physical_path": "/"}
    deployment_payload = dict.fromkeys(
        ["deployment_name", "outcome", "environment", "num_services", "developer"], "1"
    )
    check(
        "check_not_null",
        [(1, "admins", "username"), (1, "admins", "password_hash")]
        + [(2, "storage_volumes", "hostname"), (3, "storage_volumes", "server_ip")],
        write_requests=[
            *[write(1, "admins")] * 2,
            *(
                write(i, "storage_volumes", kind=kind, **volume_payload)
                for i, kind in enumerate(["local", "global", "Local"], 2)
            ),
            write(5, "deployments", **deployment_payload),
            write(6, "admins", "INSERT"),
        ],
    )


def test_local_mount_violations(check):
    check(
        "local_mount_violations",
        [("far", "web", "v", "A", "a")],
        containers=[
            container("near", "web", "a"),
            container("far", "web", "A", "dead"),
        ],
        storage_volumes=[
            volume("v", "local", host="a"),
            volume("lost", "local"),
            volume("g", "global", host="z"),
        ],
        volume_mounts=[
            mount(name, "web", "local", "v") for name in ("near", "far", "absent")
        ]
        + [
            mount("far", "web", "local", "lost"),
            mount("far", "web", "global", "g"),
            mount("far", "web", "local", "g"),
        ],
    )


def test_deployment_roots_handles_partially_null_keys_and_cycles(check):
    check(
        "deployment_roots",
        [
            ("a", "test", "a", "test", 0, False),
            ("a", "prod", "a", "test", 1, True),
            ("half", "test", "half", "test", 0, True),
            ("loop", "test", None, None, None, False),
            ("tail", "test", None, None, None, True),
        ],
        deployments=[
            make_deployment("a", previous=("absent", "test")),
            make_deployment("a", "prod", ("a", "test")),
            make_deployment("half", previous=("a", None)),
            make_deployment("loop", previous=("loop", "test")),
            make_deployment("tail", previous=("loop", "test")),
        ],
    )


def test_untested_production_services(check):
    check(
        "untested_production_services",
        [("live", name, "bo", "failed") for name in ("failed", "later", "unseen")],
        deployments=[
            make_deployment("passed"),
            make_deployment("failed", previous=("passed", "test"), outcome="failed"),
            make_deployment("live", "produzione", ("failed", "test"), "failed", "bo"),
            make_deployment("later", previous=("live", "produzione")),
        ],
        deployed_services=[
            (name, name, "test") for name in ("passed", "failed", "later")
        ]
        + [
            (name, "live", "produzione")
            for name in ("passed", "failed", "later", "unseen")
        ]
        + [("unseen", "absent", "produzione")],
    )


def test_current_release_health(check):
    check(
        "current_release_health",
        [
            ("new", "test", "success", 2, 5, 2, 1),
            ("empty", "test", "success", 0, 0, 0, 0),
        ],
        deployments=[
            make_deployment("old"),
            make_deployment("new", previous=("old", "test")),
            make_deployment("empty", previous=("new", None)),
        ]
        + [make_deployment("loop", previous=("loop", "test"))],
        services=[make_service("web", 3), make_service("db", 2)],
        deployed_services=[(name, "new", "test") for name in ("web", "db", "absent")]
        + [("web", "old", "test")],
        containers=[
            container("1", "web", "a"),
            container("2", "web", "a"),
            container("1", "db", "a", "Running"),
        ],
    )


def test_developer_portfolio(check):
    check(
        "developer_portfolio",
        [("ann", "lead", 1, 2, 2, 1, 1), ("bo", "junior", 0, 0, 0, 0, 0)],
        developers=[("ann", "made-up-hash", "lead"), ("bo", "made-up-hash", "junior")],
        services=[make_service("own", 9), make_service("foreign", owner="left")],
        containers=[
            container("1", "own", "a"),
            container("2", "own", "a", "dead"),
            container("1", "foreign", "a"),
        ],
        deployments=[
            make_deployment("x", outcome="failed"),
            make_deployment("y", outcome="Failed"),
        ],
        deployed_services=[
            (service, deployment, "test")
            for service in ("own", "foreign", "absent")
            for deployment in "xy"
        ],
    )


def test_image_version_spread(check):
    images = [
        "reg:5000/app",
        "reg:5000/app:latest@sha256:1",
        "reg:5000/app:2",
        "app@sha256:1",
        "a:b:",
    ]
    check(
        "image_version_spread",
        [("reg:5000/app", "latest", 2, 3, 2, 2), ("reg:5000/app", "2", 1, 0, 0, 2)]
        + [("app", "latest", 1, 0, 0, 1), ("a:b", "", 1, 0, 0, 1)],
        services=[make_service(f"s{i}", image=image) for i, image in enumerate(images)],
        containers=[
            container("1", "s0", "a"),
            container("1", "s1", "a"),
            container("2", "s1", "b", "dead"),
        ],
    )


def test_node_failure_impact(check):
    check(
        "node_failure_impact",
        [("a", "root", 3, 1, 2, 2**32 - 2), ("idle", "root", 0, 0, 0, 0)],
        nodes=[node("a", "Down"), node("idle")],
        containers=[container("1", service, "a") for service in ("alone", "spread")]
        + [
            container("2", "alone", "b", "paused"),
            container("2", "spread", "b"),
            container("1", "off", "a", "dead"),
        ],
        storage_volumes=[
            volume("v", kind, 2**31 - 1, "a")
            for kind in ("local", "global", "distributed")
        ]
        + [volume("safe", "distributed")],
        distributed_allocations=[
            ("a", "v"),
            ("a", "safe"),
            ("b", "safe"),
            ("a", "absent"),
        ],
    )


def test_service_availability(check):
    hosts_by_service = {
        "down": ["drain", "absent"],
        "degraded": ["a"],
        "single_node": ["a", "a"],
        "ok": ["a", "b", "b"],
    }
    expected_counts = {
        "down": (0, 0),
        "degraded": (1, 1),
        "single_node": (2, 1),
        "ok": (3, 2),
    }
    check(
        "service_availability",
        [(name, "ann", 2, *expected_counts[name], name) for name in hosts_by_service],
        nodes=[node("a"), node("b"), node("drain", "Drain")],
        services=[make_service(name, 2) for name in hosts_by_service],
        containers=[
            container(str(i), name, host)
            for name in hosts_by_service
            for i, host in enumerate(hosts_by_service[name])
        ]
        + [container("x", "degraded", "b", "paused")],
    )


def test_admin_workload_breaks_ties_by_code_point(check):
    check(
        "admin_workload",
        [
            ("root", 2, 1, 3, 2, "Z"),
            ("idle", 1, 0, 0, 0, None),
            ("none", 0, 0, 0, 0, None),
        ],
        admins=[(name, "made-up-hash") for name in ("root", "idle", "none")],
        nodes=[
            node("a"),
            node("Z", "ready"),
            node("empty", admin="idle"),
            node("stray", admin="absent"),
        ],
        containers=[
            container("1", "web", "a"),
            container("2", "web", "a"),
            container("1", "db", "Z", "dead"),
        ],
    )


def test_unused_volumes(check):
    check(
        "unused_volumes",
        [
            ("global", "v", "unmounted", 10),
            ("distributed", "v", "idle", 20),
            ("distributed", "bare", "idle", 0),
        ],
        storage_volumes=[
            volume("v", kind) for kind in ("local", "global", "distributed")
        ]
        + [volume("bare", "distributed")],
        distributed_allocations=[("a", "v"), ("b", "v")],
        containers=[
            container("on", "web", "a"),
            container("off", "web", "a", "paused"),
        ],
        volume_mounts=[
            mount("on", "web", "local", "v"),
            mount("off", "web", "local", "v"),
        ]
        + [
            mount("off", "web", "distributed", "v"),
            mount("on", "absent", "distributed", "bare"),
        ],
    )


def test_under_replicated_volumes(check):
    check(
        "under_replicated_volumes",
        [("thin", 10, 3, 1, 1), ("bare", 10, 0, 0, 0)],
        nodes=[node("a"), node("b"), node("c", "Drain")],
        storage_volumes=[
            *(volume(name, "distributed") for name in ("safe", "thin", "bare")),
            volume("thin", "local"),
        ],
        distributed_allocations=[
            ("a", "safe"),
            ("b", "safe"),
            ("a", "thin"),
            ("c", "thin"),
            ("absent", "thin"),
        ],
        volume_mounts=[
            *(mount(name, "web", "distributed", "thin") for name in "12"),
            mount("1", "db", "local", "thin"),
        ],
    )


def test_storage_server_impact(check):
    check(
        "storage_server_impact",
        [("ip", 2, 30, 3, 2), ("ip ", 1, 5, 0, 0)],
        storage_volumes=[
            volume("x", "global", 10, server="ip"),
            volume("y", "global", 20, server="ip"),
        ]
        + [
            volume("z", "global", 5, server="ip "),
            volume("lost", "global"),
            volume("x", "local", server="ip"),
        ],
        volume_mounts=[
            mount("1", "web", "global", "x"),
            mount("1", "web", "global", "y"),
        ]
        + [
            mount("2", "web", "global", "x"),
            mount("1", "db", "global", "x"),
            mount("1", "other", "local", "x"),
        ],
    )


def test_shared_write_volumes(check):
    service_permissions = [
        ("web", "rw-"),
        ("web", "-w-"),
        ("web", "r--"),
        ("db", "?w"),
        ("reader", "rW-"),
        ("blind", "R-x"),
    ]
    check(
        "shared_write_volumes",
        [("global", "v", 2, 3, 1)],
        volume_mounts=[
            mount(str(i), service, "global", "v", permissions)
            for i, (service, permissions) in enumerate(service_permissions)
        ]
        + [mount(name, "web", "local", "v") for name in "12"],
    )


def test_mount_path_conflicts_distinguishes_parent_directory_from_name_prefix(check):
    paths = {
        "a": "/data//",
        "b": "/data",
        "db": "/data/db",
        "two": "/data2",
        "like": "/d_ta",
        "root": "/",
    }
    expected_conflicts = [
        ("a", "b", "same"),
        ("a", "db", "nested"),
        ("b", "db", "nested"),
    ]
    expected_conflicts += [("root", name, "nested") for name in paths if name != "root"]
    check(
        "mount_path_conflicts",
        [
            (
                "c",
                "web",
                "local",
                outer,
                "local",
                inner,
                conflict_type,
                paths[outer],
                paths[inner],
            )
            for outer, inner, conflict_type in expected_conflicts
        ],
        volume_mounts=[
            mount("c", "web", "local", name, path=path) for name, path in paths.items()
        ]
        + [mount("c", "db", "local", "elsewhere", path="/data")],
    )


def test_stream_container_state_orders_by_event_time(check):
    check(
        "stream_container_state",
        [
            ("quiet", "web", "running", "a", None),
            ("moved", "web", "running", "b", 3),
            ("new", "web", "dead", None, 6),
        ],
        containers=[container(name, "web", "a") for name in ("quiet", "gone", "moved")],
        container_changes=[
            make_change(1, 9, "delete", "gone"),
            make_change(2, 5, "update", "gone", "running"),
            make_change(3, 1, "update", "moved", host="b"),
            make_change(6, 2, "create", "new"),
            make_change(5, 2, "delete", "new"),
            make_change(4, 1, "update", "new", "dead"),
            make_change(7, None, "delete", "quiet"),
        ],
    )


def test_stream_replica_counts_changes_only_when_container_is_added_or_removed(check):
    check(
        "stream_replica_counts",
        [("web", 3, 1, -1), ("db", 0, 1, 6)],
        services=[make_service("web", 1), make_service("db", 5)],
        containers=[container(name, "web", "a") for name in "123"],
        container_changes=[
            make_change(1, 0, "create", "1"),
            *(
                make_change(change_id, 0, "delete", name)
                for change_id, name in ((2, "2"), (2, "2"), (3, "3"), (4, "absent"))
            ),
            make_change(5, 0, "update", of="db"),
            make_change(6, 0, "create", of="absent"),
        ],
    )


def test_stream_placement_alerts(check):
    check(
        "stream_placement_alerts",
        [
            (1, at(0), "c", "web", "b", "not_ready", "ready", "root"),
            (2, None, None, "web", "A", "unknown_node", None, None),
        ],
        nodes=[node("a"), node("b", "ready")],
        container_changes=[
            *[make_change(1, 0, "create", state="created", host="b")] * 2,
            make_change(2, None, "update", None, "running", "A"),
            make_change(3, 1, "update", state="running", host="a"),
            make_change(4, 2, "update", state="dead", host="b"),
            make_change(5, 3, "update", state="running"),
        ],
    )


def test_stream_hourly_churn_at_window_and_lateness_boundaries(check):
    check(
        "stream_hourly_churn",
        [("web", at(0), 2, 1, 0, 1, 0), ("web", at(60), 1, 0, 1, 0, 1)],
        container_changes=[
            make_change(1, 0, "create", state="dead", delay=10),
            *[make_change(2, 60 - MICROSECOND_IN_MINUTES, "update", state="dead")] * 2,
            make_change(3, 60, "delete", delay=10 + MICROSECOND_IN_MINUTES),
            make_change(4, 61, "restart"),
        ],
    )


def test_stream_crash_loops_allows_gap_of_exactly_ten_minutes(check):
    crash_minutes = {
        "c": [0, 10, 20, 30 + MICROSECOND_IN_MINUTES, 31],
        "ties": [5, 5, 5],
        "twice": [1, 2],
    }
    crashes = [
        (name, minute) for name in crash_minutes for minute in crash_minutes[name]
    ]
    changes = [
        make_change(change_id, minute, "update", name, "dead")
        for change_id, (name, minute) in enumerate(crashes)
    ]
    check(
        "stream_crash_loops",
        [("c", "web", at(0), at(20), 3), ("ties", "web", at(5), at(5), 3)],
        container_changes=[
            *changes,
            changes[-1],
            make_change(98, 15, "delete"),
            make_change(99, 3, "create", "twice", "dead"),
        ],
    )


def test_stream_start_delays_allows_delay_of_exactly_five_minutes(check):
    check(
        "stream_start_delays",
        [
            (1, "c", "web", at(4 - MICROSECOND_IN_MINUTES), None, None),
            (2, "c", "web", at(4), at(9), 300_000_000),
            (3, "c", "web", at(9), at(9), 0),
            (4, "c", "web", at(11), None, None),
        ],
        container_changes=[
            make_change(change_id, minute, "create")
            for change_id, minute in enumerate(
                [4 - MICROSECOND_IN_MINUTES, 4, 9, 11], 1
            )
        ]
        + [
            make_change(5, 10, "update", state="running"),
            make_change(6, 9, "update", state="running"),
            make_change(7, 5, "delete"),
        ],
    )


def test_stream_checked_mounts(check):
    cases = [
        (9, "c", "local", "near", "r--", "duplicate"),
        (1, "c", "local", "near", "long", "invalid"),
        (2, "absent", "local", "absent", "r--", "unknown_container"),
        (3, "c", "global", "near", "r--", "unknown_volume"),
        (4, "c", "local", "lost", "r--", "misplaced"),
        (5, "c", "distributed", "far", "r--", "misplaced"),
        (6, "c", "global", "mounted", "r--", "duplicate"),
        (7, "c", "local", "near", "r--  ", "accepted"),
    ]
    fields = ["container_name", "kind", "volume_name", "permissions"]
    check(
        "stream_checked_mounts",
        [(case[0], case[-1]) for case in cases],
        containers=[container("c", "web", "a")],
        storage_volumes=[volume("near", "local", host="a"), volume("lost", "local")]
        + [volume("far", "distributed"), volume("mounted", "global")],
        distributed_allocations=[("b", "far")],
        volume_mounts=[mount("c", "web", "global", "mounted")],
        write_requests=[
            write(
                request_id,
                "volume_mounts",
                service_name="web",
                mount_path="/m",
                **dict(zip(fields, values)),
            )
            for request_id, *values in cases * 2
        ],
    )


def test_stream_release_checks(check):
    deployment_key = {"deployment_name": "r", "environment": "test"}
    check(
        "stream_release_checks",
        [
            (5, "r", "test", 2, 2, "ok"),
            (6, "r", "test", None, 2, "miscounted"),
            (7, "r", "test", 2, 0, "empty"),
        ]
        + [(8, "r", None, 1, 0, "empty")],
        write_requests=[
            *(
                write(i, "deployed_services", service_name=name, **deployment_key)
                for i, name in enumerate(["a", "a", "b", None])
            ),
            write(4, "deployed_services", service_name="a", deployment_name="r"),
            *[write(5, "deployments", num_services=" +2 ", **deployment_key)] * 2,
            write(6, "deployments", num_services="2.0", **deployment_key),
            write(7, "deployments", batch=2, num_services="2", **deployment_key),
            write(8, "deployments", num_services="1", deployment_name="r"),
        ],
    )
