import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetledger.catalog import read_reference_sql, jobs
from fleetledger.plans.changes.merges import merge_container_changes
from fleetledger.schema import FEEDS
from fleetledger.sources import folders
from fleetledger.sources.scratch import materialize
from fleetledger.streaming import tables
from fleetledger.streaming.containers import (
    stream_container_state,
    stream_replica_counts,
)
from fleetledger.streaming.runner import StreamJob
from fleetledger.streaming.tables import UpsertTable
from tests.support.tables import (
    make_arrow_table,
    assert_matches_sql,
    to_multiset,
    make_df,
    read_tables,
)

STREAMING_JOBS = {
    name: job for name, job in jobs().items() if name.startswith("stream_")
}


def copy_without_feeds(source_dir: str, dest_dir: Path) -> Path:
    shutil.copytree(
        source_dir,
        dest_dir,
        ignore=shutil.ignore_patterns(*(f"{feed}.parquet" for feed in FEEDS)),
    )
    for feed in FEEDS:
        (dest_dir / f"{feed}.parquet").mkdir()
    return dest_dir


def write_feed_batch(
    source_dir: str, dest_dir: Path, batch_index: int, num_batches: int
) -> None:
    for feed in FEEDS:
        feed_table = pq.read_table(f"{source_dir}/{feed}.parquet")
        pq.write_table(
            feed_table[batch_index::num_batches],
            dest_dir / f"{feed}.parquet" / f"part-{batch_index}.parquet",
        )


def delete_last_commit(target: Path) -> None:
    """Force a replay by simulating a stop after a batch is written but before Spark records its commit."""
    for commits_dir in target.glob("_checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_matches_reference_after_multiple_batches_restart_and_replay(
    spark, messy, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(tables, "BUCKET_ROWS", 60)
    source = copy_without_feeds(messy, tmp_path / "source")
    target = tmp_path / "target"
    write_feed_batch(messy, source, 0, 3)
    write_feed_batch(messy, source, 1, 3)
    STREAMING_JOBS[name](spark, source, str(target), files_per_batch=1)
    delete_last_commit(target)
    write_feed_batch(messy, source, 2, 3)
    result_df = STREAMING_JOBS[name](spark, source, str(target), files_per_batch=1)
    assert_matches_sql(result_df, read_reference_sql(STREAMING_JOBS[name]), messy)


@pytest.mark.parametrize(
    "name",
    [
        "stream_container_state",
        "stream_replica_counts",
        "stream_crash_loops",
        "stream_checked_mounts",
    ],
)
def test_small_batch_scans_only_matching_buckets(
    spark, messy, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(tables, "BUCKET_ROWS", 30)
    source = copy_without_feeds(messy, tmp_path / "source")
    target = tmp_path / "target"
    write_feed_batch(messy, source, 0, 1)
    STREAMING_JOBS[name](spark, source, str(target))

    input_tables = read_tables(messy)
    mount = next(row for row in input_tables["volume_mounts"] if row["kind"] == "local")
    changed_at = next(
        row["changed_at"]
        for row in input_tables["container_changes"]
        if row["changed_at"]
    )
    new_row_by_feed = {
        "container_changes": {
            **mount,
            "change_id": 10**9,
            "changed_at": changed_at,
            "op": "update",
            "state": "dead",
        },
        "write_requests": {
            "request_id": 10**9,
            "op": "insert",
            "table_name": "volume_mounts",
            "payload": mount,
        },
    }
    for feed, row in new_row_by_feed.items():
        pq.write_table(
            make_arrow_table(FEEDS[feed], [row]),
            source / f"{feed}.parquet" / "last.parquet",
        )
    file_counts = []
    original_scan_version = UpsertTable._scan_version

    def scan_and_record_file_counts(table, version, matching):
        df = original_scan_version(table, version, matching)
        scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        if (
            spark.streams.active
            and scan.nodeName().startswith("Scan")
            and "_bucket=" in "".join(df.inputFiles())
        ):
            file_counts.append(
                (scan.selectedPartitions().totalNumberOfFiles(), len(df.inputFiles()))
            )
        return df

    monkeypatch.setattr(UpsertTable, "_scan_version", scan_and_record_file_counts)
    STREAMING_JOBS[name](spark, source, str(target))
    assert file_counts and all(
        scanned_files <= 1 < total_files for scanned_files, total_files in file_counts
    )


def test_scratch_tables_do_not_accumulate_across_batches(
    spark, messy, tmp_path, scratch_writes
):
    source = copy_without_feeds(messy, tmp_path / "source")
    scratch_table_counts = []
    for batch_index in range(20):
        write_feed_batch(messy, source, batch_index, 20)

    def process_batch(batch_df, batch_id):
        materialize(batch_df)
        scratch_table_counts.append(
            sum(folders.exists(spark, path) for path in scratch_writes)
        )

    with StreamJob(
        spark, source, str(tmp_path / "target"), files_per_batch=1, poll_seconds=0
    ) as job:
        job.for_each_batch("copies", job.feed("container_changes"), process_batch)
    assert scratch_table_counts == [2] * 20
    assert not any(folders.exists(spark, path) for path in scratch_writes)


def test_failure_between_table_commits_does_not_lose_data(
    spark, messy, tmp_path, monkeypatch
):
    original_commit = UpsertTable.commit

    def fail_on_counter_commit(table, batch_id, upserts, deletes=None):
        if "replica_counter" in upserts.columns:
            raise OSError("storage is unavailable")
        original_commit(table, batch_id, upserts, deletes)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="unavailable"
    ):
        patch.setattr(UpsertTable, "commit", fail_on_counter_commit)
        stream_replica_counts(spark, messy, str(tmp_path))
    assert not spark.streams.active
    assert_matches_sql(
        stream_replica_counts(spark, messy, str(tmp_path)),
        read_reference_sql(stream_replica_counts),
        messy,
    )


def test_stream_and_batch_merge_quarantine_same_rows(spark, messy, tmp_path):
    stream_container_state(spark, messy, str(tmp_path / "stream"))
    merge_container_changes(spark, messy, str(tmp_path / "batch"))
    stream_quarantine_df = spark.read.parquet(
        str(tmp_path / "stream" / "quarantine")
    ).select("change_id", "reason")
    batch_quarantine_rows = read_tables(tmp_path / "batch", ["quarantine"])[
        "quarantine"
    ]
    assert to_multiset(stream_quarantine_df) == to_multiset(
        (row["change_id"], row["reason"]) for row in batch_quarantine_rows
    )


def test_upserts_and_deletes_persist_after_compaction_and_reopening(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_FACTOR", 2)
    ddl = "name string, value int"
    table = UpsertTable(spark, str(tmp_path), ddl, ["name"])
    assert table.read().isEmpty()
    table.initialize(make_df(spark, ddl, [("a", 0), ("b", 0), ("c", 0)]))
    expected_states = [{"a": 0, "b": 0, "c": 0}]
    for batch_id, (upsert_key, delete_key) in enumerate(
        ["ab", "dx", "ba", "ed", "ac", "dx", "fe"]
    ):
        table.commit(
            batch_id,
            make_df(spark, ddl, [(upsert_key, batch_id)]),
            make_df(spark, ddl, [(delete_key, None)]),
        )
        expected_states.append(
            {
                name: value
                for name, value in {**expected_states[-1], upsert_key: batch_id}.items()
                if name != delete_key
            }
        )

    reopened = UpsertTable(spark, str(tmp_path), ddl, ["name"])
    reopened.initialize(make_df(spark, ddl, [("ignored", 0)]))
    reopened.commit(6, make_df(spark, ddl, [("ignored", 0)]))
    assert [to_multiset(reopened.read(before_batch)) for before_batch in range(8)] == [
        to_multiset(state.items()) for state in expected_states
    ]
    scanned_versions = {
        Path(file).parent.name.partition("-")[0]
        for file in reopened.read().inputFiles()
    }
    assert scanned_versions == {f"v{version:08d}" for version in (0, 4, 6, 7)}
