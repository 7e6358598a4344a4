"""Atomic, versioned outputs.

A run writes to a new directory, `<target>/v<number>-<token>`, and commits by creating a marker file there.
Readers use the highest committed version. A successful run therefore supersedes the previous one atomically,
an interrupted run is never visible, and no files have to be deleted while they are being read.

For external tools, the text file `<target>/_CURRENT` holds the name of the latest committed directory.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetledger.parallel import run_concurrently
from fleetledger.sources import folders
from fleetledger.sources.scratch import new_folder

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"
CURRENT_VERSION_POINTER = "_CURRENT"
_COMMITTED_VERSION_PATTERN = re.compile(
    rf"(?P<folder>.*/v(?P<number>\d+)-[0-9a-f]+)/{COMMIT_MARKER}"
)


@dataclass(frozen=True)
class Output:
    """The output directory of a version that is being written."""

    spark: SparkSession
    folder: str

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table as Parquet and return a DataFrame that reads it back."""
        path = f"{self.folder}/{name}.parquet"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Call `write` concurrently for several independent tables."""
        write_tasks = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks), strict=True))

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables of this version concurrently, creating any that do not exist."""
        writers = {
            f"{self.folder}/{name}.parquet": df.write.mode("append")
            for name, df in tables.items()
        }
        run_concurrently(
            self.spark,
            [partial(writer.parquet, path) for path, writer in writers.items()],
        )


def versions(spark: SparkSession, target: str) -> dict[int, str]:
    """Map each committed version number of `target` to its directory, oldest first."""
    matches = map(
        _COMMITTED_VERSION_PATTERN.fullmatch,
        folders.glob(spark, f"{target}/v[0-9]*-*/{COMMIT_MARKER}"),
    )
    return dict(
        sorted((int(match["number"]), match["folder"]) for match in matches if match)
    )


def resolve_current_version(spark: SparkSession, location: str) -> str:
    """Return the path of the latest committed version of `location`, or `location` itself if it has none."""
    return next(reversed(versions(spark, location).values()), location)


def resolve_target(
    spark: SparkSession, target: str | None, inputs: Iterable[str] = ()
) -> str:
    """Return `target` after checking that it does not overlap the inputs, or a new scratch path if it is None."""
    if target is None:
        return new_folder(spark)
    for location in inputs:
        if folders.paths_overlap(spark, target, location):
            raise ValueError(f"The target {target} overlaps the input {location}")
    return target.rstrip("/")


@contextmanager
def publish(
    spark: SparkSession,
    target: str | None,
    inputs: Iterable[str] = (),
    number: int | None = None,
) -> Iterator[Output]:
    """Write the next version of `target`, or version `number`, committing it only if the block succeeds."""
    target = resolve_target(spark, target, inputs)
    if number is None:
        number = max(versions(spark, target), default=0) + 1
    version_name = f"v{number:08d}-{uuid.uuid4().hex[:12]}"
    output = Output(spark, f"{target}/{version_name}")
    yield output
    folders.touch(spark, f"{output.folder}/{COMMIT_MARKER}")
    folders.write_text(spark, f"{target}/{CURRENT_VERSION_POINTER}", version_name)
    log.info("Published %s", output.folder)
