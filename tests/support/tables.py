"""Helpers for converting small tables between Python rows, Parquet, Spark and DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetledger.schema import FEEDS, TABLES
from fleetledger.sources.inventory import SCHEMAS, Inventory
from fleetledger.sources.outputs import resolve_current_version

Rows = list[dict]
Tables = dict[str, Rows]

INPUT_TABLES = (*TABLES, *FEEDS)


def make_arrow_table(ddl: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples in column order. Columns missing from a mapping are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def make_inventory(
    spark: SparkSession, **tables: Iterable[Mapping | tuple]
) -> Inventory:
    return Inventory(
        spark,
        tables={
            name: make_df(spark, SCHEMAS[name], rows) for name, rows in tables.items()
        },
    )


def write_tables(directory: Path, tables: Tables) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), directory / f"{name}.parquet"
        )
    return str(directory)


def read_tables(location: str | Path, names: Iterable[str] = INPUT_TABLES) -> Tables:
    """Read tables from a directory or its current version, bypassing the library's table readers."""
    directory = resolve_current_version(
        SparkSession.active(), str(location)
    ).removeprefix("file:")
    return {
        name: pq.read_table(f"{directory}/{name}.parquet").to_pylist() for name in names
    }


def collect_records(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in collect_records(df)]


def to_multiset(rows: DataFrame | Iterable[Mapping | tuple]) -> Counter:
    """Return a multiset of rows for order-independent comparison, rounding doubles to ten significant digits."""
    rows = collect_tuples(rows) if isinstance(rows, DataFrame) else rows
    row_values = (row.values() if isinstance(row, Mapping) else row for row in rows)
    return Counter(
        tuple(float(f"{c:.9e}") if isinstance(c, float) else c for c in row)
        for row in row_values
    )


def assert_matches_sql(
    result: DataFrame, sql: str, directory: str, tables: Iterable[str] = INPUT_TABLES
) -> None:
    """Assert that `result` has the same columns, types and rows as `sql` run in DuckDB on `tables` in `directory`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in tables:
            conn.read_parquet(f"{directory}/{name}.parquet").create_view(name)
        actual = conn.from_arrow(result.toArrow())
        expected = conn.sql(sql)
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        (actual_rows, actual_floats), (expected_rows, expected_floats) = (
            _separate_floats(actual.fetchall()),
            _separate_floats(expected.fetchall()),
        )
        assert actual_rows == expected_rows
        assert actual_floats == pytest.approx(expected_floats, rel=1e-12)


def _separate_floats(rows: list[tuple]) -> tuple[Counter, list[float]]:
    """Split rows into non-float values and consistently ordered floats, since sums vary by rounding error."""
    parts = [
        (
            [c for c in row if not isinstance(c, float)],
            [c for c in row if isinstance(c, float)],
        )
        for row in rows
    ]
    parts.sort(key=lambda part: (repr(part[0]), part[1]))
    return to_multiset(non_floats for non_floats, _ in parts), [
        value for _, floats in parts for value in floats
    ]
