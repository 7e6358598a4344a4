"""Shared runner for streaming jobs: read feeds, start queries and await their termination."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetledger.schema import FEEDS
from fleetledger.sources.inventory import Source, open_inventory
from fleetledger.sources.outputs import resolve_target
from fleetledger.sources.scratch import materialize, released_on_exit
from fleetledger.streaming.tables import UpsertTable

FILES_PER_BATCH = 1000

# State store defaults, applied to each query unless already set in the session.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


class StreamJob:
    """Context manager for a job's streaming queries. On exit it awaits them all, and stops them all if one fails."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        target: str | None,
        files_per_batch: int,
        poll_seconds: int,
    ):
        self.inventory = open_inventory(spark, source)
        self._spark = spark
        self._target = resolve_target(spark, target, self.inventory.locations)
        self._files_per_batch = files_per_batch
        self._trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        try:
            active_queries = [] if error else self._queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in self._queries:
                query.stop()

    def feed(self, name: str) -> DataFrame:
        """Read a feed as a stream. The path is passed as a glob so it can be a single file or a growing directory."""
        path = self.inventory.path(name)
        # Raise maxFileAge: by default Spark ignores files more than a week older than the newest one.
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=self._files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(FEEDS[name]).parquet(f"{path[:-1]}[{path[-1]}]")

    def table(
        self,
        name: str,
        ddl: str,
        key: Sequence[str],
        rising: str | None = None,
        bucket_by: Sequence[str] = (),
    ) -> UpsertTable:
        return UpsertTable(
            self._spark, f"{self._target}/{name}", ddl, key, rising, bucket_by
        )

    def index(self, name: str, df: DataFrame, key: Sequence[str]) -> UpsertTable:
        """Return a bucketed snapshot of `df` for key lookups in micro-batches. It is built on the first run only."""
        table = self.table(
            f"_indexes/{name}", ", ".join(map(" ".join, df.dtypes)), key, bucket_by=key
        )
        table.initialize(df)
        return table

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call `process_batch` with each micro-batch's new or updated rows and its batch ID.

        The rows are written to a scratch table first. They can then be reused without rerunning the stateful
        operators, and in the caller's session, where adaptive query execution handles skewed keys.
        That table and any that `process_batch` materializes are released when the batch ends.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with released_on_exit():
                process_batch(materialize(batch_df, self._spark), batch_id)

        self._start(
            name, stream.writeStream.outputMode("update").foreachBatch(run_batch)
        )

    def append(self, name: str, stream: DataFrame) -> None:
        """Append the stream to a plain Parquet table with exactly-once semantics."""
        self._start(
            name,
            stream.writeStream.format("parquet").option(
                "path", f"{self._target}/{name}"
            ),
        )

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        checkpoint_dir = f"{self._target}/_checkpoints/{name}"
        with _state_settings(self._spark):
            self._queries.append(
                writer.trigger(**self._trigger).start(checkpointLocation=checkpoint_dir)
            )


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the state store defaults temporarily, which suffices as a query copies the session config at startup."""
    with _SETTINGS_LOCK:
        missing_settings = [
            setting
            for setting in STATE_SETTINGS
            if spark.conf.get(setting, None) is None
        ]
        try:
            for setting in missing_settings:
                spark.conf.set(setting, STATE_SETTINGS[setting])
            yield
        finally:
            for setting in missing_settings:
                spark.conf.unset(setting)
