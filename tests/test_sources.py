import csv
import json
import sqlite3
from types import SimpleNamespace

import pytest

from fleetledger import open_inventory
from fleetledger.parallel import run_concurrently
from fleetledger.sources import folders
from fleetledger.sources.csv import export_csv, read_csv, read_large_csv
from fleetledger.sources.outputs import publish, versions
from fleetledger.sources.scratch import (
    materialize,
    release,
    released_on_exit,
    get_checkpoint_dir,
)
from tests.support.session import configured
from tests.support.tables import to_multiset, make_df, collect_tuples

# Synthetic strings that exercise edge cases in CSV writers and readers.
EDGE_CASE_STRINGS = [
    "",
    None,
    " x ",
    ",",
    '"',
    '""',
    "\\",
    'a\\"b',
    "a\nb",
    "a\r\nb",
    "\r",
    "#x",
    "﻿x",
    "😀",
    "null",
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [
        (first, second) for first in EDGE_CASE_STRINGS for second in EDGE_CASE_STRINGS
    ]
    export_csv(make_df(spark, "first string, second string", rows), str(tmp_path))
    assert to_multiset(read_csv(spark, str(tmp_path))) == to_multiset(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_with_multiline_records_is_read_in_multiple_splits(
    spark, tmp_path, scratch_writes, line_end
):
    def quote_field(text):
        return "" if text is None else '"' + text.replace('"', '""') + '"'

    rows = [
        (first, second) for first in EDGE_CASE_STRINGS for second in EDGE_CASE_STRINGS
    ] * 20 + [("long", 'a ""\n\n,b\n' * 3000)]
    lines = ["first,second", *(",".join(map(quote_field, row)) for row in rows), ""]
    (tmp_path / "dump.csv").write_bytes(line_end.join(lines).encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert to_multiset(read_large_csv(spark, str(tmp_path))) == to_multiset(rows)
    assert spark.read.parquet(scratch_writes[0]).select("split").distinct().count() > 8


def test_csv_without_multiline_records_is_split_without_shuffle(
    spark, tmp_path, scratch_writes
):
    (tmp_path / "dump.csv").write_text("first,second\n" + '"a ""b"", c",\n' * 5000)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        row_counts = to_multiset(
            read_large_csv(spark, str(tmp_path)).selectExpr("*", "spark_partition_id()")
        )
    assert {row[:2] for row in row_counts} == {
        ('a "b", c', None)
    } and row_counts.total() == 5000
    assert len(row_counts) > 8 and not scratch_writes


@pytest.mark.parametrize(
    "broken",
    ['a,b\n1,"never closed\n2,3\n', "a,b\n1,2,3\n", 'a,b\n"1"x,2\n', "b,a\n1,2\n"],
)
def test_malformed_record_or_mismatched_header_raises(spark, tmp_path, broken):
    (tmp_path / "first.csv").write_text(
        'a,b\n"two\nlines",and some more text than the other file has\n'
    )
    (tmp_path / "second.csv").write_text(broken)
    with pytest.raises(Exception, match="Unexpected header or malformed record"):
        collect_tuples(read_large_csv(spark, str(tmp_path)))


def test_current_pointer_file_resolves_to_latest_export(spark, tmp_path):
    for name in ("old", "new"):
        export_csv(make_df(spark, "name string", [(name,)]), str(tmp_path))
    files = (tmp_path / (tmp_path / "_CURRENT").read_text()).glob("*.csv")
    assert [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ] == [{"name": "new"}]


def test_only_scratch_tables_are_released(spark, tmp_path, scratch_writes):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    with released_on_exit() as retain:
        retained_df = retain(materialize(input_df))
        run_concurrently(spark, [lambda: materialize(retained_df)])
    release(input_df)
    assert [folders.exists(spark, path) for path in scratch_writes] == [True, False]
    assert input_df.count() == retained_df.count() == 3


def test_failed_publish_is_not_visible_and_successful_publish_replaces_previous(
    spark, tmp_path
):
    def publish_admin(name, fail=False):
        with publish(spark, str(tmp_path)) as output:
            output.write(
                "admins",
                make_df(
                    spark,
                    "username string, password_hash string",
                    [(name, "made-up-hash")],
                ),
            )
            if fail:
                raise OSError("stopped half way")

    def read_published_usernames():
        return collect_tuples(
            open_inventory(spark, tmp_path)["admins"].select("username")
        )

    publish_admin("first")
    with pytest.raises(OSError):
        publish_admin("partial", fail=True)
    assert read_published_usernames() == [("first",)]
    publish_admin("second")
    assert read_published_usernames() == [("second",)]
    assert list(versions(spark, str(tmp_path))) == [1, 2]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
