"""A keyed Parquet table that supports upserts and deletes from micro-batches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64

from fleetledger.operators.frames import empty, union_all
from fleetledger.operators.joins import filter_matched, prefilter_by_keys
from fleetledger.sources import folders
from fleetledger.sources.outputs import publish, versions
from fleetledger.sources.scratch import materialize, released_on_exit

# Every 16th version compacts the previous 15, every 256th the previous 255, and so on. Both read amplification
# (directories opened) and write amplification (rewrites per row) grow logarithmically with the batch count.
MERGE_FACTOR = 16
# Target rows per bucket, and so the rows that a single-key lookup scans per version. Buckets exceed this size
# once their count reaches MAX_BUCKETS, which keeps them few enough to list and collect.
BUCKET_ROWS = 250_000
MAX_BUCKETS = 2**17
# A bucketed version has a marker file named with this prefix followed by its bucket count.
_BUCKET_COUNT_PREFIX = "_BUCKETS-"


class UpsertTable:
    """A merge-on-read table. Version 0 holds the initial rows, and version n + 1 the changes from micro-batch n.

    A batch replayed after a restart reads the table as it was before that batch, and its commit is skipped
    if the first attempt already committed. Each batch is therefore applied exactly once, even across tables.

    Two layouts enable data skipping. `rising` may name a column whose values increase over time; a read that
    matches on it skips files outside the requested range. With `bucket_by`, a large version is partitioned
    into directories by the hash of those columns, and a read that matches on them scans only the buckets
    for its keys. In both cases, the columns must be immutable for a given key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ddl: str,
        key: Sequence[str],
        rising: str | None = None,
        bucket_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._key = list(key)
        self._rising = rising
        self._bucket_by = list(bucket_by)
        self._ddl = f"{ddl}, _deleted boolean, _version bigint"
        self._columns = empty(spark, ddl).columns
        self._versions = versions(spark, folder)
        self._open = lru_cache(4 * MERGE_FACTOR)(self._open_version)

    def initialize(self, df: DataFrame) -> None:
        """Write `df` as the initial snapshot, unless the table already has a committed version."""
        if not self._versions:
            self._write(0, self._stamped(df.select(*self._columns), 0, deleted=False))

    def commit(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply one micro-batch. Each key may appear at most once across `upserts` and `deletes`."""
        version = batch_id + 1
        if version in self._versions:
            return
        changes = self._stamped(upserts.select(*self._columns), version, deleted=False)
        if deletes is not None:
            changes = union_all(
                [
                    changes,
                    self._stamped(deletes.select(*self._key), version, deleted=True),
                ]
            )
        if to_compact := [
            n
            for n in self._layers(batch_id)
            if n > version - _count_batches_in_version(version)
        ]:
            changes = self._newest(changes.unionByName(self._scan(to_compact)))
        self._write(version, changes)

    def read(
        self, before_batch: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot just before micro-batch `before_batch`.

        `matching` filters the result with a semi join on its columns. The filter is applied before versions
        are merged, so only matching rows are shuffled; its columns must be immutable for a given key.
        """
        delta_versions = self._layers(
            max(self._versions, default=0) if before_batch is None else before_batch
        )
        changes = self._scan(delta_versions, matching)
        df = (self._newest(changes) if len(delta_versions) > 1 else changes).filter(
            "NOT _deleted"
        )
        if 0 in self._versions:
            df = df.unionByName(
                self._scan([0], matching).join(changes, self._key, "anti")
            )
        return df.select(*self._columns)

    def _layers(self, max_version: int) -> list[int]:
        """Return the minimal list of versions that covers all changes up to `max_version`."""
        delta_versions = []
        for version in sorted(self._versions, reverse=True):
            if 0 < version <= max_version:
                delta_versions.append(version)
                max_version = version - _count_batches_in_version(version)
        return delta_versions

    def _scan(
        self, version_numbers: Sequence[int], matching: DataFrame | None = None
    ) -> DataFrame:
        if not version_numbers:
            return empty(self._spark, self._ddl)
        df = union_all(
            self._scan_version(number, matching) for number in version_numbers
        )
        if matching is None:
            return df
        if self._rising in matching.columns:
            lower_bound, upper_bound = matching.agg(
                F.min(self._rising), F.max(self._rising)
            ).first()
            df = df.filter(col(self._rising).between(lower_bound, upper_bound))
        return filter_matched(
            prefilter_by_keys(df, matching, matching.columns),
            matching,
            matching.columns,
        )

    def _scan_version(self, number: int, matching: DataFrame | None) -> DataFrame:
        df, buckets = self._open(number)
        if (
            buckets > 1
            and matching is not None
            and self._bucket_by
            and {*self._bucket_by} <= {*matching.columns}
        ):
            bucket_ids = [
                str(bucket)
                for (bucket,) in matching.select(self._bucket(buckets))
                .distinct()
                .collect()
            ]
            df = df.filter(f"_bucket IN ({', '.join(bucket_ids) or 'NULL'})")
        return df.drop("_bucket")

    def _open_version(self, number: int) -> tuple[DataFrame, int]:
        """Return a version's DataFrame and bucket count. Batches reuse the result to avoid relisting its files."""
        version_dir = self._versions[number]
        markers = folders.glob(self._spark, f"{version_dir}/{_BUCKET_COUNT_PREFIX}*")
        buckets = int(markers[0].rpartition(_BUCKET_COUNT_PREFIX)[2]) if markers else 1
        return self._spark.read.schema(self._ddl).parquet(version_dir), buckets

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self._bucket_by), lit(buckets)).alias("_bucket")

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*changes.columns), "_version").alias("row")
        return changes.groupBy(*self._key).agg(latest_row).select("row.*")

    def _write(self, number: int, df: DataFrame) -> None:
        with publish(
            self._spark, self._folder, number=number
        ) as output, released_on_exit():
            buckets = 1
            if self._bucket_by:
                df = materialize(df)
                buckets = min(df.count() // BUCKET_ROWS + 1, MAX_BUCKETS)
            if buckets > 1:
                bucketed_df = df.select("*", self._bucket(buckets)).repartition(
                    "_bucket"
                )
                bucketed_df.write.partitionBy("_bucket").parquet(output.folder)
                folders.touch(
                    self._spark, f"{output.folder}/{_BUCKET_COUNT_PREFIX}{buckets}"
                )
            else:
                (
                    df.sortWithinPartitions(self._rising) if self._rising else df
                ).write.parquet(output.folder)
        self._versions[number] = output.folder

    @staticmethod
    def _stamped(df: DataFrame, number: int, deleted: bool) -> DataFrame:
        return df.selectExpr("*", f"{deleted} AS _deleted", f"{number}L AS _version")


def _count_batches_in_version(number: int) -> int:
    """Return how many micro-batches a version covers: the largest power of `MERGE_FACTOR` that divides `number`."""
    return (
        1
        if number % MERGE_FACTOR
        else MERGE_FACTOR * _count_batches_in_version(number // MERGE_FACTOR)
    )
