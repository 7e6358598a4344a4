"""Access inventory tables and feeds by name, as lazy DataFrames with fixed schemas."""

from __future__ import annotations

import os
from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetledger.operators.frames import empty, union_all
from fleetledger.schema import ALL_TABLES, FEEDS, SPLIT_TABLE_NAMES, TABLES
from fleetledger.sources import folders, outputs

SCHEMAS = {**{name: table.ddl for name, table in ALL_TABLES.items()}, **FEEDS}
_SPLIT_TABLE_ORIGINS = {
    part: (name, kind)
    for name, parts in SPLIT_TABLE_NAMES.items()
    for kind, part in parts.items()
}


class Inventory:
    """A set of tables supplied as DataFrames, read from `<location>/<name>.parquet`, or a mix of both.

    Volumes and mounts can be read in the merged or split layout, regardless of which one is stored. Without a
    location, tables that were not supplied are empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.locations: tuple[str, ...] = () if location is None else (location,)
        self._folder = (
            None
            if location is None
            else outputs.resolve_current_version(spark, location)
        )
        self._given = dict(tables or {})
        self._scans: dict[str, DataFrame] = {}
        if unknown_tables := self._given.keys() - SCHEMAS.keys():
            raise KeyError(f"Unknown tables: {', '.join(sorted(unknown_tables))}")

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name in _SPLIT_TABLE_ORIGINS:
            merged_name, kind = _SPLIT_TABLE_ORIGINS[name]
            if self._holds(merged_name):
                return (
                    self._held(merged_name)
                    .filter(col("kind") == kind)
                    .select(*ALL_TABLES[name].columns)
                )
        if name in SPLIT_TABLE_NAMES and any(
            self._holds(part) for part in SPLIT_TABLE_NAMES[name].values()
        ):
            split_dfs = [
                self[part].withColumn("kind", lit(kind))
                for kind, part in SPLIT_TABLE_NAMES[name].items()
            ]
            return union_all(split_dfs).select(*ALL_TABLES[name].columns)
        return self._held(name)

    def replace(self, **tables: DataFrame) -> Inventory:
        """Return a copy of this inventory with the given tables replaced. The original is not modified."""
        updated = Inventory(self.spark, tables={**self._given, **tables})
        updated.locations, updated._folder, updated._scans = (
            self.locations,
            self._folder,
            self._scans,
        )
        return updated

    def overlay(self, source: Source) -> Inventory:
        """Return a copy overridden by the tables in `source`, e.g. the target of a job that writes only some tables."""
        other = open_inventory(self.spark, source)
        names = [
            name
            for name in TABLES
            if any(map(other._holds, (name, *SPLIT_TABLE_NAMES.get(name, {}).values())))
        ]
        if not names:
            raise ValueError(f"No inventory table found in {source}")
        combined = self.replace(**{name: other[name] for name in names})
        combined.locations += other.locations
        return combined

    def path(self, name: str) -> str:
        """Return the storage path of a table or feed."""
        if self._folder is None:
            raise ValueError(
                f"{name} has no path: this inventory was not opened from a folder"
            )
        return outputs.resolve_current_version(
            self.spark, f"{self._folder}/{name}.parquet"
        )

    def publish(self, target: str | None) -> AbstractContextManager[outputs.Output]:
        """Start an output derived from this inventory, rejecting a target that overlaps its input paths."""
        return outputs.publish(self.spark, target, self.locations)

    def _holds(self, name: str) -> bool:
        if name in self._given:
            return True
        return self._folder is not None and folders.exists(
            self.spark, f"{self._folder}/{name}.parquet"
        )

    def _held(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if self._folder is None:
            return empty(self.spark, SCHEMAS[name])
        if name not in self._scans:
            self._scans[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self._scans[name]


Source = str | os.PathLike | Inventory


def open_inventory(spark: SparkSession, source: Source) -> Inventory:
    """Normalize a job's input, either a directory path or an `Inventory`, to an `Inventory`."""
    return (
        source
        if isinstance(source, Inventory)
        else Inventory(spark, os.fspath(source).rstrip("/"))
    )
