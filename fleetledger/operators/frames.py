"""Small helpers for building and aggregating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, from_json, lit


def empty(spark: SparkSession, ddl: str) -> DataFrame:
    """Return a DataFrame with schema `ddl` that the optimizer can recognize as empty."""
    return (
        spark.range(1)
        .select(from_json(lit("{}"), ddl).alias("row"))
        .select("row.*")
        .limit(0)
    )


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def filter_max_with_ties(df: DataFrame, metric: str) -> DataFrame:
    """Return all rows with the maximum value of `metric`, without ranking them in a single partition."""
    return df.filter(col(metric) == df.agg(F.max(metric)).scalar())


def union_table_names(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one `table_name` row for each row of each table, without reading any source columns."""
    return union_all(
        df.select(lit(name).alias("table_name")) for name, df in tables.items()
    )


def count_rows_by_table(table_names: Iterable[str], **measures: DataFrame) -> DataFrame:
    """Return one row per table name, with a column per keyword counting that DataFrame's rows by `table_name`."""
    spark = next(iter(measures.values())).sparkSession
    names = list(table_names)
    names_df = spark.range(1, numPartitions=1).select(
        explode(lit(names)).alias("table_name")
    )
    tagged_dfs = [
        df.select("table_name", lit(column).alias("measure"))
        for column, df in measures.items()
    ]
    return (
        union_all([names_df, *tagged_dfs])
        .filter(col("table_name").isin(names))
        .groupBy("table_name")
        .agg(*(count_if(col("measure") == column).alias(column) for column in measures))
    )
