"""Helpers for running Python functions in Spark tasks and materializing intermediate results."""

from __future__ import annotations

import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetledger.sources.scratch import materialize, sparing_disk

# Number of rows held as Python objects at a time. The rest of the batch stays in Arrow buffers.
ROWS_PER_BATCH = 256
BATCH_BYTES = 16_000_000

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def with_row_results(
    df: DataFrame, ddl: str, func: Callable[..., tuple], *inputs: Column | str
) -> DataFrame:
    """Like `with_batch_results`, but `func` maps one row's `inputs` to a tuple of output values."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def apply_per_row(*columns: pa.Array) -> list[pa.Array]:
        batches = rows_to_batches(
            (func(*row) for row in _columns_to_rows(columns)), schema
        )
        return [
            column.combine_chunks()
            for column in pa.Table.from_batches(batches, schema).columns
        ]

    return with_batch_results(df, ddl, apply_per_row, *inputs)


def with_batch_results(
    df: DataFrame, ddl: str, func: Callable[..., list], *inputs: Column | str
) -> DataFrame:
    """Add the columns in `ddl`. `func` takes the `inputs` as Arrow arrays and returns one array per new column.

    Only the input columns are sent to the Python workers. Existing columns with the same names are overwritten.
    """
    prepare_executors(df)
    schema = StructType.fromDDL(ddl)

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(func(*batch.flatten()), schema.names)

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from duplicating it in a filter.
    udf = arrow_udf(process_batch, schema).asNondeterministic()
    input_struct = struct(
        *(
            (col(c) if isinstance(c, str) else c).alias(f"_{n}")
            for n, c in enumerate(inputs)
        )
    )
    result_col = unique_column_name(df)
    return (
        df.withColumn(result_col, udf(input_struct))
        .withColumns({name: col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def flat_map(
    df: DataFrame, ddl: str, func: Callable[..., Iterable[tuple]]
) -> DataFrame:
    """Call `func` with the values of each input row and return all the rows it yields."""
    return map_rows(
        df, ddl, lambda rows: (output_row for row in rows for output_row in func(*row))
    )


def map_rows(
    df: DataFrame, ddl: str, func: Callable[[Iterator[tuple]], Iterator[tuple]]
) -> DataFrame:
    """Call `func` with the rows of each Arrow batch and return the rows it yields."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from rows_to_batches(func(_columns_to_rows(batch.columns)), schema)

    return map_batches(df, ddl, process_batches)


def map_partitions(
    df: DataFrame, ddl: str, func: Callable[[Iterator[tuple]], Iterator[tuple]]
) -> DataFrame:
    """Call `func` with the rows of each partition and return the rows it yields."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return map_batches(
        df, ddl, lambda batches: rows_to_batches(func(batches_to_rows(batches)), schema)
    )


def map_batches(
    df: DataFrame,
    ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making this library available on the executors first."""
    prepare_executors(df)
    return df.mapInArrow(func, ddl)


def rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert Python rows to Arrow batches of up to `ROWS_PER_BATCH` rows."""
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(
            [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), schema)
            ],
            schema,
        )


def build_record_batch(
    schema: pa.Schema, num_rows: int, **columns: object
) -> pa.RecordBatch:
    """Build a batch from NumPy or Arrow arrays. Other values are repeated per row, and missing columns are null."""

    def to_array(value: object, data_type: pa.DataType) -> pa.Array:
        is_array = isinstance(value, np.ndarray | pa.Array)
        return (
            pa.array(value, data_type)
            if is_array
            else pa.repeat(pa.scalar(value, data_type), num_rows)
        )

    return pa.record_batch(
        [to_array(columns.get(field.name), field.type) for field in schema], schema
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Must be called on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Lazily convert Arrow batches to Python rows, up to `ROWS_PER_BATCH` at a time."""
    return (row for batch in batches for row in _columns_to_rows(batch.columns))


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` as a compact scratch table in shared storage and clean up its upstream shuffle files.

    Later steps recover from the table, so an operator only needs enough local disk for its largest step.
    """
    with sparing_disk(df.sparkSession):
        return materialize(df)


def unique_column_name(df: DataFrame, name: str = "_result") -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def prepare_executors(df: DataFrame) -> None:
    """Ship this library to the executors once per application, so it does not have to be installed on them.

    Also caps the Arrow batch size unless the session already sets it, as a worker holds several copies of a batch.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)
    sc = df.sparkSession.sparkContext
    if sc in _PREPARED_CONTEXTS:
        return
    package_dir = Path(__file__).resolve().parents[1]
    archive_path = Path(
        SparkFiles.getRootDirectory(), f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    with zipfile.ZipFile(archive_path, "x") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    sc.addPyFile(str(archive_path))
    _PREPARED_CONTEXTS.add(sc)


def _columns_to_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), ROWS_PER_BATCH):
        yield from zip(
            *(
                _to_python_values(column.slice(start, ROWS_PER_BATCH))
                for column in columns
            )
        )


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to Python values, returning integer lists as NumPy arrays."""
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return [np.asarray(cell.values) if cell.is_valid else None for cell in column]
    return column.to_pylist()
