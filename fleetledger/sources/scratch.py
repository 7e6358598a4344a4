"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.folders import get_filesystem_and_path

# Maps each DataFrame returned by `materialize` to its directory. Only these directories are ever deleted.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPE: ContextVar[list[DataFrame] | None] = ContextVar("scratch_scope", default=None)
_DISK_SAVING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, grouped by application ID for easy cleanup."""
    return f"{get_checkpoint_dir(spark)}/fleetledger-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads it back, in `read_session` if given.

    Unlike `checkpoint()`, a Parquet table has accurate size statistics and supports column pruning. This matters
    in iterative jobs, where size estimates multiply with every join until they are meaningless.
    """
    scratch_dir = new_folder(df.sparkSession)
    df.write.parquet(scratch_dir)
    table = (
        (read_session or df.sparkSession).read.schema(df.schema).parquet(scratch_dir)
    )
    _FOLDERS[table] = scratch_dir
    if (scope := _SCOPE.get()) is not None:
        scope.append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. DataFrames not returned by `materialize` are ignored."""
    for table in tables:
        if scratch_dir := _FOLDERS.pop(table, None):
            fs, path = get_filesystem_and_path(table.sparkSession, scratch_dir)
            fs.delete(path, True)


def replace_materialized(table: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize `df` as the next iteration's state, then release the previous state in `table`."""
    new_table = materialize(df)
    release(table)
    return new_table


@contextmanager
def released_on_exit() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release the tables materialized inside the block when it exits.

    Yields a function that exempts a table from cleanup and moves it to the enclosing scope, if there is one.
    """
    outer_scope, tables = _SCOPE.get(), []

    def retain(table: DataFrame) -> DataFrame:
        tables.remove(table)
        if outer_scope is not None:
            outer_scope.append(table)
        return table

    token = _SCOPE.set(tables)
    try:
        yield retain
    finally:
        _SCOPE.reset(token)
        release(*tables)


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Reduce disk usage inside the block with zstd compression and shuffle file cleanup after each action."""
    original_conf = {name: spark.conf.get(name) for name in _DISK_SAVING_SETTINGS}
    try:
        for name, value in _DISK_SAVING_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def materialize_in_order(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, preserving its sort order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class ScratchTable:
    """An append-only table for iterative jobs. Reading it is a single scan, regardless of the number of appends."""

    def __init__(self, initial_df: DataFrame):
        self._parts = [materialize(initial_df)]

    def append(self, df: DataFrame) -> None:
        self._parts.append(materialize(df))

    def newest(self) -> DataFrame:
        """Return the rows of the most recent `append`."""
        return self._scan(self._parts[-1:])

    def read(self) -> DataFrame:
        return self._scan(self._parts)

    def _scan(self, parts: list[DataFrame]) -> DataFrame:
        first_part = self._parts[0]
        return first_part.sparkSession.read.schema(first_part.schema).parquet(
            *(_FOLDERS[part] for part in parts)
        )
