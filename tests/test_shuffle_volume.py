"""Tests for shuffle volume with automatic broadcast joins disabled. All names and paths are synthetic."""

import random
from contextlib import suppress
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, when, xxhash64

from fleetledger.catalog import jobs
from fleetledger.operators import joins, sampling
from fleetledger.sources.scratch import materialize
from tests.support.session import configured
from tests.support.tables import (
    INPUT_TABLES,
    to_multiset,
    make_df,
    collect_records,
    write_tables,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MB = 10**6


@pytest.fixture
def shuffle_files(spark):
    """Return a function that reports the size of each shuffle file created by the test and still on disk."""
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in manager.localDirs()]

    def get_file_sizes():
        file_sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return file_sizes

    preexisting_files = get_file_sizes()
    return lambda: {
        file: size
        for file, size in get_file_sizes().items()
        if file not in preexisting_files
    }


@pytest.fixture
def measured(spark, tmp_path, monkeypatch, shuffle_files):
    """Return a function that runs a job on the given tables and returns its rows and shuffle size in bytes."""
    recorded_sizes = {}
    original_write = DataFrameWriter.parquet

    def write_and_record_shuffle(writer, path):
        original_write(writer, path)
        recorded_sizes.update(shuffle_files())

    def run_job(name, tables, **parameters):
        with configured(spark, NO_BROADCAST_SETTINGS):
            result_df = jobs()[name](
                spark, write_tables(tmp_path / "my inventory", tables), **parameters
            )
            return collect_records(result_df), sum(
                {**recorded_sizes, **shuffle_files()}.values()
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_shuffle)
    return run_job


def make_incompressible_text(seed, length=4000):
    """Generate random text so that compression cannot hide the cost of shuffling it."""
    return random.Random(seed).randbytes(length // 2).hex()


def make_small_inventory(**more):
    tables = {
        "admins": [("root", "x")],
        "developers": [("ann", "x", "lead")],
        "services": [("web", "image", 1, "ann")],
        "nodes": [
            ("n1", "10.0.0.1", "Ready", "os", "root"),
            ("n2", "10.0.0.2", "Drain", "os", "root"),
        ],
        "containers": [("c", "running", "n2", "web")],
        "storage_volumes": [("v", "global", 1, "/v", None, "10.0.0.9")],
        "volume_mounts": [("c", "web", "global", "lost", "/m", "r--")],
    }
    return {name: tables.get(name, []) + more.get(name, []) for name in INPUT_TABLES}


def with_unrelated_mounts(kind="global", **more):
    """Build the small inventory plus 2,000 valid mounts (16 MB of keys) and their 90 containers and volumes (0.4 MB)."""
    containers = [make_incompressible_text(n) for n in range(40)]
    volumes = [make_incompressible_text(n) for n in range(40, 90)]
    pairs = random.Random(0).sample(list(product(containers, volumes)), 2000)
    return make_small_inventory(
        containers=[(name, "running", "n1", "web") for name in containers],
        storage_volumes=[(name, kind, 1, "/v", "n1", "10.0.0.9") for name in volumes],
        volume_mounts=[
            (container, "web", kind, volume, "/m", "r--") for container, volume in pairs
        ],
        **more,
    )


def test_seeding_from_packed_parents_cleans_up_shuffle_files(
    spark, tmp_path, monkeypatch, shuffle_files
):
    monkeypatch.setattr(sampling, "MANY_PARENTS", 100)
    with configured(spark, NO_BROADCAST_SETTINGS):
        result_df = jobs()["seed_inventory"](
            spark, write_tables(tmp_path, make_small_inventory()), nodes=200
        )
        assert sum(shuffle_files().values()) < 0.1 * MB
    assert {
        row["table_name"]: row["num_inserted"] for row in collect_records(result_df)
    }["distributed_volumes"] == 20_000


def test_packed_and_indexed_candidates_produce_same_samples(spark, monkeypatch):
    df = spark.range(3000).selectExpr("id", "nullif(id % 7, 6) AS team")
    candidates_df = spark.range(2500).selectExpr(
        "least(id % 50, 4) AS team", "string(nullif(id % 2400, 9)) AS name"
    )
    sample_hash = when(col("id") > 5, xxhash64("id"))

    def sample_with_thresholds(parent_threshold, max_packed_group):
        monkeypatch.setattr(sampling, "MANY_PARENTS", parent_threshold)
        monkeypatch.setattr(sampling, "MAX_PACKED_GROUP", max_packed_group)
        global_sample_df = sampling.sample_parent(
            df, candidates_df.select("name"), sample_hash
        )
        return to_multiset(global_sample_df), to_multiset(
            sampling.sample_within_group(df, candidates_df, ["team"], sample_hash)
        )

    assert (
        sample_with_thresholds(10**6, 0)
        == sample_with_thresholds(1, 10**6)
        == sample_with_thresholds(1, 100)
    )


def test_repair_does_not_shuffle_valid_mounts(measured):
    repairs, shuffle_bytes = measured("repair_inventory", with_unrelated_mounts())
    assert (
        sorted(row["row_key"] for row in repairs) == ["c|web|global|lost", "web"]
        and shuffle_bytes < 8 * MB
    )


@pytest.mark.parametrize("blocks", [1, 2**18])
def test_bloom_filter_joins_are_exact_regardless_of_saturation(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(joins, "FILTER_BLOCKS", blocks)
    df = make_df(
        spark,
        "key string, value int",
        [(None, -1), *((str(n % 900), n) for n in range(1000))],
    )
    lookup_df = materialize(
        make_df(
            spark,
            "key string, note int",
            [(None, -1), *((str(3 * n % 600), n) for n in range(250))],
        )
    )
    with configured(spark, NO_BROADCAST_SETTINGS):
        for join_fn, how in (
            (joins.among, "semi"),
            (joins.without, "anti"),
            (joins.sparse_lookup, "left"),
        ):
            assert to_multiset(join_fn(df, lookup_df, "key")) == to_multiset(
                df.join(lookup_df, "key", how)
            )


def test_rebuild_does_not_shuffle_full_input_rows(measured):
    volumes = [
        (str(n), "global", 1, make_incompressible_text(n, 250), None, "10.0.0.9")
        for n in range(20_000)
    ]
    counts, shuffle_bytes = measured(
        "rebuild_inventory", make_small_inventory(storage_volumes=volumes)
    )
    assert sum(row["num_rejected"] for row in counts) == 1 and shuffle_bytes < 4 * MB


def test_audit_does_not_shuffle_valid_mounts(measured):
    scores, shuffle_bytes = measured("audit_scorecard", with_unrelated_mounts())
    assert sum(row["num_findings"] for row in scores) == 2 and shuffle_bytes < 8 * MB


def test_placement_audit_does_not_shuffle_containers_without_local_mounts(measured):
    tables = make_small_inventory(
        containers=[
            (make_incompressible_text(n), "running", "n1", "web") for n in range(500)
        ],
        storage_volumes=[("disk", "local", 1, "/v", "n1", None)],
        volume_mounts=[("c", "web", "local", "disk", "/d", "r--")],
    )
    violations, shuffle_bytes = measured("local_mount_violations", tables)
    assert [row["container_name"] for row in violations] == ["c"] and shuffle_bytes < MB


def test_cycle_detection_does_not_shuffle_chain_endpoints(measured):
    edges = [
        ("a", "b"),
        ("b", "a"),
        ("tail", "a"),
        *((make_incompressible_text(n), None) for n in range(250)),
    ]
    edges += [
        (make_incompressible_text(250 + n), make_incompressible_text(n))
        for n in range(250)
    ]
    deployments = [
        (name, "success", "test", 1, "ann", previous, previous and "test")
        for name, previous in edges
    ]
    cycle_members, shuffle_bytes = measured(
        "deployment_cycles", make_small_inventory(deployments=deployments)
    )
    assert sorted(
        (row["deployment_name"], row["cycle_length"]) for row in cycle_members
    ) == [("a", 2), ("b", 2)]
    assert shuffle_bytes < MB


def make_tables_with_request(op, table, **payload_fields):
    payload = {"container_name": "c", "service_name": "web", **payload_fields}
    request = {
        "request_id": 1,
        "batch_id": 1,
        "op": op,
        "table_name": table,
        "payload": payload,
    }
    return with_unrelated_mounts(write_requests=[request])


def test_cascade_delete_shuffles_only_affected_rows(measured):
    deleted_rows, shuffle_bytes = measured(
        "delete_cascade", make_tables_with_request("delete", "containers")
    )
    assert (
        sorted(row["row_key"] for row in deleted_rows) == ["c|web", "c|web|global|lost"]
        and shuffle_bytes < MB
    )


def test_scoring_does_not_shuffle_all_patterns_for_each_feature(measured):
    mounts = [
        ("c", "web", "global", str(n), make_incompressible_text(n), "r--")
        for n in range(250)
    ]
    scores, shuffle_bytes = measured(
        "unusual_mount_scores", make_small_inventory(volume_mounts=mounts)
    )
    assert len(scores) == 251 and shuffle_bytes < 10 * MB


def test_delete_does_not_shuffle_retained_rows(measured):
    counts, shuffle_bytes = measured(
        "delete_rows", make_tables_with_request("delete", "containers")
    )
    assert sum(row["num_removed"] for row in counts) == 2 and shuffle_bytes < MB


def test_mount_generation_shuffles_keys_only_for_conflicting_samples(measured):
    tables = make_small_inventory(
        containers=[
            (make_incompressible_text(n), "running", "n1", "web") for n in range(40)
        ],
        storage_volumes=[
            (str(n), "distributed", 1, "/v", None, None) for n in range(1000)
        ],
        distributed_allocations=[("n1", str(n)) for n in range(1000)],
    )
    mounts, shuffle_bytes = measured(
        "generate_distributed_mounts", tables, attempts=1000
    )
    assert {row["status"] for row in mounts} == {
        "inserted",
        "rejected",
    } and shuffle_bytes < 3 * MB


def test_foreign_key_check_shuffles_parent_keys_instead_of_child_rows(measured):
    orphans, shuffle_bytes = measured("check_foreign_keys", with_unrelated_mounts())
    assert [row["parent_key"] for row in orphans] == [
        "lost|global"
    ] and shuffle_bytes < 2 * MB


def test_node_drain_does_not_shuffle_unaffected_mounts(measured):
    plan, shuffle_bytes = measured("plan_node_drain", with_unrelated_mounts("local"))
    assert [(row["container_name"], row["to_host"]) for row in plan] == [
        ("c", "n1")
    ] and shuffle_bytes < 2 * MB


def make_tables_with_mount_request():
    return make_tables_with_request(
        "insert",
        "volume_mounts",
        kind="global",
        volume_name="v",
        mount_path="/v",
        permissions="r--",
    )


def test_request_batch_does_not_shuffle_existing_mounts(measured):
    verdicts, shuffle_bytes = measured(
        "stream_checked_mounts", make_tables_with_mount_request()
    )
    assert [row["verdict"] for row in verdicts] == ["accepted"] and shuffle_bytes < MB


def test_insert_does_not_shuffle_existing_keys(measured):
    verdicts, shuffle_bytes = measured(
        "insert_skip_invalid", make_tables_with_mount_request()
    )
    assert [row["accepted"] for row in verdicts] == [True] and shuffle_bytes < MB


def test_accepted_request_payloads_are_shuffled_once(measured):
    payloads = [
        {
            "username": f"admin{n % 499}",
            "password_hash": "x",
            "image": make_incompressible_text(n),
        }
        for n in range(500)
    ]
    requests = [
        {
            "request_id": n,
            "batch_id": n,
            "op": "insert",
            "table_name": "admins",
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]
    verdicts, shuffle_bytes = measured(
        "insert_skip_invalid", make_small_inventory(write_requests=requests)
    )
    assert [
        (row["request_id"], row["reason"]) for row in verdicts if not row["accepted"]
    ] == [(499, "duplicate_key")]
    assert len(verdicts) == 500 and shuffle_bytes < 3 * MB
