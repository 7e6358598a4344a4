"""Round-trip-safe CSV I/O: RFC 4180 quoting, no whitespace trimming, and nulls distinct from empty strings."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat,
    expr,
    format_string,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    when,
)

from fleetledger.sources.outputs import resolve_current_version, publish
from fleetledger.sources.scratch import materialize

_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}
_CELL_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",\n]*+),'


def export_csv(df: DataFrame, target: str | None, inputs: Iterable[str] = ()) -> str:
    """Publish `df` as a new version of `target` and return that version's directory.

    Every file has a header, even if there are no rows. For sorted input, reading the files in filename
    order preserves the row order.
    """
    with publish(df.sparkSession, target, inputs) as output:
        df.write.csv(
            output.folder,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **_DIALECT,
        )
    return output.folder


def read_csv(
    spark: SparkSession, location: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read CSV files, or the current version of an export, with all columns as strings.

    Column names come from the header unless `columns` is given. A header mismatch raises an error.
    Each file is read in order by a single task, which suits exports. Use `read_large_csv` for large dumps.
    """
    return _scan(
        spark, resolve_current_version(spark, location), columns, multi_line=True
    )


def read_large_csv(spark: SparkSession, location: str) -> DataFrame:
    """Like `read_csv`, but read large files in parallel, even with multiline fields. Row order is not preserved.

    A multiline record runs from one line with an odd number of quotes to the next such line. The number of
    those lines before an input split therefore determines whether the split starts inside a record.
    """
    location = resolve_current_version(spark, location)
    quote_parity = (length("value") - length(replace("value", lit('"')))) % 2
    single_line_df = _scan(spark, location, None, multi_line=False)
    if spark.read.text(location).filter(quote_parity == 1).isEmpty():
        return single_line_df

    split_window = Window.partitionBy("file", "split").orderBy("line")
    lines = materialize(
        spark.read.text(location, lineSep="\n")
        .selectExpr(
            "value",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
        )
        .withColumns({"line": monotonically_increasing_id(), "is_odd": quote_parity})
        .withColumns(
            {
                "line": row_number().over(split_window),
                "odd_lines": F.sum("is_odd").over(split_window),
            }
        )
    )
    splits = lines.groupBy("file", "split").agg(F.sum("is_odd").alias("own"))
    splits = splits.selectExpr(
        "file",
        "split",
        "sum(own) OVER (PARTITION BY file ORDER BY split) - own AS before",
    )
    lines = lines.join(materialize(splits), ["file", "split"]).withColumns(
        {
            "odd_lines": expr("odd_lines + before"),
            "is_header": expr("split = 0 AND line = 1"),
        }
    )
    is_single_line = expr("is_odd = 0 AND odd_lines % 2 = 0")
    multiline_records = (
        lines.filter(~is_single_line)
        .groupBy("file", expr("(odd_lines + 1) DIV 2"))
        .agg(
            array_join(
                expr("sort_array(collect_list(struct(split, line, value))).value"), "\n"
            ).alias("value"),
            bool_or("is_header").alias("is_header"),
        )
    )
    record_columns = ["file", "value", "is_header"]
    return _split_cells(
        lines.filter(is_single_line)
        .select(*record_columns)
        .union(multiline_records.select(*record_columns)),
        single_line_df.columns,
    )


def _split_cells(records: DataFrame, columns: list[str]) -> DataFrame:
    """Parse CSV records into columns, failing on malformed quoting, a wrong field count or a header mismatch."""
    unquote_sql = """if(cell LIKE '"%', replace(substr(cell, 2, length(cell) - 2), '""', '"'), nullif(cell, ''))"""
    parsed = (
        records.withColumn("value", regexp_replace("value", r"\r\z", ""))
        .filter("value != ''")
        .withColumn(
            "cells", regexp_extract_all(concat("value", lit(",")), lit(_CELL_PATTERN))
        )
        .withColumn(
            "whole",
            expr(f"size(cells) = {len(columns)} AND array_join(cells, ',') = value"),
        )
        .withColumn("cells", expr(f"transform(cells, cell -> {unquote_sql})"))
    )
    is_expected_header = col("is_header") & (
        lower(array_join("cells", ",")) == ",".join(columns).lower()
    )
    error = raise_error(
        format_string(
            "Unexpected header or malformed record in %s: %s", "file", "value"
        )
    )
    validated_cells = when(col("whole") & ~col("is_header"), col("cells")).otherwise(
        error
    )
    data_rows = parsed.filter(~is_expected_header).select(
        validated_cells.alias("cells")
    )
    return data_rows.select(
        *(col("cells")[index].alias(column) for index, column in enumerate(columns))
    )


def _scan(
    spark: SparkSession, location: str, columns: Iterable[str] | None, multi_line: bool
) -> DataFrame:
    return spark.read.csv(
        location,
        schema=(
            None
            if columns is None
            else ", ".join(f"`{column}` string" for column in columns)
        ),
        multiLine=multi_line,
        enforceSchema=False,
        mode="FAILFAST",
        # Unquoted empty fields are always null. The default nullValue would also turn a quoted "" into null.
        nullValue=uuid.uuid4().hex,
        **_DIALECT,
    )
