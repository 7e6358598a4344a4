import ipaddress
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetledger import Inventory, open_inventory
from fleetledger.plans.generation import rows as generators
from fleetledger.plans.generation.inventories import sample_inventory, seed_inventory
from fleetledger.plans.generation.spot_checks import node_inspectors, probe_containers
from fleetledger.schema import TABLES
from tests.support import model
from tests.support.session import configured
from tests.support.tables import (
    to_multiset,
    make_inventory,
    read_tables,
    collect_records,
    collect_tuples,
)

UUID_PATTERN = re.compile(
    "-".join(f"[0-9a-f]{{{length}}}" for length in (8, 4, 4, 4, 12))
)
PATH_PATTERN = re.compile(r"(/[a-z]+){4}\.[a-z]+")


def assert_matches_distribution(samples, probs):
    """Assert that `samples` contains only expected outcomes, at roughly their expected frequencies.

    `probs` maps outcomes to probabilities. A list of outcomes implies a uniform distribution.
    """
    counts = Counter(samples)
    probs = probs if isinstance(probs, dict) else dict.fromkeys(probs, 1 / len(probs))
    assert counts.keys() <= probs.keys()
    for outcome, prob in probs.items():
        expected = prob * counts.total()
        assert abs(counts[outcome] - expected) <= 6 * math.sqrt(expected) + 6


def column(rows, name):
    return [row[name] for row in rows]


def load_shuffled_inventory(spark, folder):
    inventory = open_inventory(spark, folder)
    tables = {
        name: inventory[name]
        .repartition(3)
        .sortWithinPartitions(F.hash(*TABLES[name].key))
        for name in TABLES
    }
    return Inventory(spark, tables=tables)


def assert_first_new_key_wins(attempts, key_columns, existing_keys):
    existing_keys = set(existing_keys)
    for index, attempt in enumerate(sorted(attempts, key=lambda row: row["attempt"])):
        assert attempt["attempt"] == index
        key = tuple(attempt[name] for name in key_columns)
        if attempt["status"] == "skipped":
            assert set(attempt.values()) == {index, "skipped", None}
        else:
            assert attempt["status"] == (
                "rejected" if key in existing_keys else "inserted"
            )
            existing_keys.add(key)


def test_generate_nodes(spark, messy):
    tables = read_tables(messy)
    nodes = collect_records(generators.generate_nodes(spark, messy, attempts=5000))
    assert sorted(column(nodes, "attempt")) == list(range(5000))
    assert (
        len(set(column(nodes, "hostname")) - set(column(tables["nodes"], "hostname")))
        == 5000
    )
    assert all(
        ipaddress.IPv4Address(node["ip_address"])
        and not model.broken_rule("nodes", node)
        for node in nodes
    )
    pairs = [
        (state, admin["username"])
        for state in ("Ready", "Down", "Drain")
        for admin in tables["admins"]
    ]
    assert_matches_distribution(
        ((node["state"], node["admin_username"]) for node in nodes), pairs
    )
    assert generators.generate_nodes(spark, messy).count() == len(tables["nodes"])


def test_generate_containers(spark, messy):
    tables = read_tables(messy)
    containers = collect_records(
        generators.generate_containers(spark, messy, attempts=50_000)
    )
    assert (
        len(
            {
                name
                for name in column(containers, "container_name")
                if UUID_PATTERN.fullmatch(name)
            }
        )
        == 50_000
    )
    assert_matches_distribution(
        column(containers, "state"), ["running", "created", "paused", "dead"]
    )
    pairs = [
        (node["hostname"], service["service_name"])
        for node in tables["nodes"]
        for service in tables["services"]
    ]
    assert_matches_distribution(
        ((row["hostname"], row["service_name"]) for row in containers), pairs
    )


def test_generate_volumes(spark, messy):
    hosts = column(read_tables(messy)["nodes"], "hostname")
    volumes = collect_records(generators.generate_volumes(spark, messy))
    volumes_per_node = {"local": 10, "global": 10, "distributed": 100}
    assert {(row["kind"], row["attempt"]) for row in volumes} == {
        (kind, attempt)
        for kind, count in volumes_per_node.items()
        for attempt in range(count * len(hosts))
    }
    assert len(
        {
            name
            for name in column(volumes, "volume_name")
            if UUID_PATTERN.fullmatch(name)
        }
    ) == len(volumes)
    for volume in volumes:
        assert (
            PATH_PATTERN.fullmatch(volume["physical_path"])
            and 1000 <= volume["size_kb"] <= 10_000_000
        )
        assert (volume["hostname"] is not None) == (volume["kind"] == "local")
        assert bool(
            volume["server_ip"] and ipaddress.IPv4Address(volume["server_ip"])
        ) == (volume["kind"] == "global")
    assert_matches_distribution(filter(None, column(volumes, "hostname")), hosts)
    assert_matches_distribution(
        (size // 1_000_001 for size in column(volumes, "size_kb")), range(10)
    )


def test_generate_allocations(spark, messy):
    tables = read_tables(messy)
    attempts = collect_records(
        generators.generate_allocations(spark, messy, attempts=30_000)
    )
    volumes = [
        row["volume_name"]
        for row in tables["storage_volumes"]
        if row["kind"] == "distributed"
    ]
    pairs = [
        (node["hostname"], volume) for node in tables["nodes"] for volume in volumes
    ]
    assert_matches_distribution(
        ((row["hostname"], row["volume_name"]) for row in attempts), pairs
    )
    assert_first_new_key_wins(
        attempts,
        ["hostname", "volume_name"],
        to_multiset(tables["distributed_allocations"]),
    )


@pytest.mark.parametrize(
    ("kind", "generate"),
    [
        ("global", generators.generate_global_mounts),
        ("local", generators.generate_local_mounts),
        ("distributed", generators.generate_distributed_mounts),
    ],
)
def test_generated_mounts_match_placement_rule_distribution(
    spark, messy, kind, generate
):
    tables = read_tables(messy)
    volumes = [row for row in tables["storage_volumes"] if row["kind"] == kind]
    probs = defaultdict(float)
    for volume in volumes:
        name = volume["volume_name"]
        allocated_hosts = [
            row["hostname"]
            for row in tables["distributed_allocations"]
            if row["volume_name"] == name
        ]
        hosts = allocated_hosts if kind == "distributed" else [volume["hostname"]]
        for host in hosts:
            candidates = [
                row
                for row in tables["containers"]
                if kind == "global" or row["hostname"] == host
            ]
            for row in candidates:
                probs[row["container_name"], row["service_name"], name] += (
                    1 / len(volumes) / len(hosts) / len(candidates)
                )
    probs[None, None, None] = max(0.0, 1 - sum(probs.values()))

    key_columns = ["container_name", "service_name", "volume_name"]
    attempts = collect_records(generate(spark, messy, seed=7, attempts=30_000))
    assert_matches_distribution(
        (tuple(row[name] for name in key_columns) for row in attempts), probs
    )
    assert_matches_distribution(
        filter(None, column(attempts, "permissions")),
        ["r--", "rwx", "-w-", "--x", "rw-", "-wx"],
    )
    assert all(
        PATH_PATTERN.fullmatch(row["mount_path"])
        for row in attempts
        if row["status"] != "skipped"
    )
    existing_keys = [
        tuple(row[name] for name in key_columns)
        for row in tables["volume_mounts"]
        if row["kind"] == kind
    ]
    assert_first_new_key_wins(attempts, key_columns, existing_keys)


def test_generated_rows_depend_on_seed_but_not_on_partitioning(spark, messy):
    baseline = to_multiset(generators.generate_distributed_mounts(spark, messy, seed=1))
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            to_multiset(
                generators.generate_distributed_mounts(
                    spark, load_shuffled_inventory(spark, messy), seed=1
                )
            )
            == baseline
        )
    assert (
        to_multiset(generators.generate_distributed_mounts(spark, messy, seed=2))
        != baseline
    )


def test_empty_parent_table_yields_no_rows_or_skipped_attempts(spark):
    inventory = make_inventory(spark, nodes=[("n", "10.0.0.1", "Ready", "os", "root")])
    assert generators.generate_nodes(spark, inventory).isEmpty()
    assert generators.generate_containers(spark, inventory).isEmpty()
    assert to_multiset(
        generators.generate_allocations(spark, inventory)
    ) == to_multiset((n, None, None, "skipped") for n in range(10))


def test_repeated_seeding_adds_only_valid_rows(spark, tiny, tmp_path):
    inventory = open_inventory(spark, tiny)
    before = read_tables(tiny, TABLES)
    for target in (tmp_path / "once", tmp_path / "twice"):
        summary = seed_inventory(
            spark, inventory, str(target), nodes=20, attempts={"local_mounts": 5000}
        )
        inventory = inventory.overlay(target)
        after = {table: collect_records(inventory[table]) for table in TABLES}

        rows_before, rows_after = model.index_rows_by_id(
            before
        ), model.index_rows_by_id(after)
        assert len(rows_after) == sum(map(len, after.values()))
        assert all(rows_after[key] == row for key, row in rows_before.items())
        inserted_keys = rows_after.keys() - rows_before.keys()
        assert not inserted_keys & (
            model.find_orphans(rows_after) | model.find_misplaced_mounts(after)
        )
        assert not any(
            model.broken_rule(key[0], rows_after[key]) for key in inserted_keys
        )

        counts = {
            table: table_counts for table, *table_counts in collect_tuples(summary)
        }
        assert sum(inserted for _, inserted, _, _ in counts.values()) == len(
            inserted_keys
        )
        assert (counts["nodes"], counts["distributed_volumes"]) == (
            [20, 20, 0, 0],
            [2000, 2000, 0, 0],
        )
        attempted, inserted, skipped, duplicates = counts["local_mounts"]
        assert attempted == 5000 and inserted > 0 and duplicates > 0
        hosts = set(column(after["containers"], "hostname"))
        is_mountable = [
            row["hostname"] in hosts
            for row in after["storage_volumes"]
            if row["kind"] == "local"
        ]
        prob = sum(is_mountable) / len(is_mountable)
        assert_matches_distribution(
            {"drawn": attempted - skipped, "skipped": skipped},
            {"drawn": prob, "skipped": 1 - prob},
        )
        rejected = read_tables(target, ["rejected_attempts"])["rejected_attempts"]
        assert Counter(column(rejected, "table_name")) == +Counter(
            {table: n[3] for table, n in counts.items()}
        )
        before = after


def test_sample_contains_selected_services_and_their_dependencies(
    spark, messy, tmp_path
):
    actual_keys = to_multiset(
        sample_inventory(spark, messy, str(tmp_path), seed=3, fraction=0.3)
    )
    rows = model.index_rows_by_id(read_tables(messy))
    expected_keys = {
        key
        for key in rows
        if key[0] == "services" and ("services", key[1][0]) in actual_keys
    }
    assert expected_keys

    def add_children(table, parent_table):
        edges = (
            (key, parent)
            for key in rows
            if key[0] == table
            for parent, _ in model.parents(table, rows[key])
        )
        expected_keys.update(
            [
                key
                for key, parent in edges
                if parent[0] == parent_table and parent in expected_keys
            ]
        )

    def add_parents():
        expected_keys.update(
            [
                p
                for key in expected_keys
                for p, _ in model.parents(key[0], rows[key])
                if p in rows
            ]
        )

    add_children("containers", "services")
    add_children("volume_mounts", "containers")
    add_parents()
    add_children("distributed_allocations", "storage_volumes")
    add_parents()
    add_parents()
    assert actual_keys == to_multiset(
        (table, "|".join(key)) for table, key in expected_keys
    )
    written = read_tables(
        tmp_path, TABLES.keys() - {"deployments", "deployed_services"}
    )
    assert model.index_rows_by_id(written) == {key: rows[key] for key in expected_keys}
    assert (
        to_multiset(
            sample_inventory(
                spark, load_shuffled_inventory(spark, messy), seed=3, fraction=0.3
            )
        )
        == actual_keys
    )


def test_samples_ten_percent_of_services_by_default(spark, typical):
    num_sampled = (
        sample_inventory(spark, typical).filter("table_name = 'services'").count()
    )
    num_excluded = open_inventory(spark, typical)["services"].count() - num_sampled
    assert_matches_distribution(
        {"in": num_sampled, "out": num_excluded}, {"in": 0.1, "out": 0.9}
    )


def test_spot_checks_cover_every_node_and_running_service(spark, typical):
    tables = read_tables(typical)
    inspectors = collect_records(node_inspectors(spark, typical))
    assert sorted(column(inspectors, "hostname")) == sorted(
        column(tables["nodes"], "hostname")
    )
    assert_matches_distribution(
        column(inspectors, "inspector"), column(tables["admins"], "username")
    )

    probes = collect_tuples(probe_containers(spark, typical))
    containers = {
        (row["service_name"], row["container_name"], row["hostname"])
        for row in tables["containers"]
    }
    expected_services = set(column(tables["services"], "service_name")) & {
        service for service, _, _ in containers
    }
    assert set(probes) <= containers
    assert sorted(service for service, _, _ in probes) == sorted(expected_services)
