"""Dry-run validation of insert requests: report the constraints each row would violate if written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from fleetledger.functions.rules import build_request_checks, request_key_sql
from fleetledger.functions.text import row_key
from fleetledger.operators.joins import with_match_flag
from fleetledger.operators.keys import ROW_ID_COLUMNS, filter_existing_keys
from fleetledger.sources.feeds import filter_requests
from fleetledger.sources.inventory import Inventory, Source, open_inventory
from fleetledger.sources.scratch import materialize


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find primary keys that would be duplicated if all insert requests, valid or not, were applied."""
    inventory = open_inventory(spark, source)
    request_keys = materialize(
        filter_requests("insert", inventory["write_requests"])
        .selectExpr("request_id", "table_name", f"{request_key_sql()} AS key")
        .filter("NOT exists(key, part -> part IS NULL)")
        .groupBy(*ROW_ID_COLUMNS)
        .agg(
            count_distinct("request_id").alias("num_requests"),
            F.min("request_id").alias("first_request_id"),
        )
    )
    return (
        with_match_flag(
            request_keys,
            filter_existing_keys(inventory, request_keys),
            ROW_ID_COLUMNS,
            "is_stored",
            unique=True,
        )
        .filter("is_stored OR num_requests > 1")
        .select(
            "table_name",
            row_key("key").alias("row_key"),
            col("is_stored").cast("bigint").alias("num_stored"),
            "num_requests",
            "first_request_id",
        )
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find required columns that are null in insert requests. Empty strings do not count as null."""
    failures = _find_failed_checks(open_inventory(spark, source), "not_null")
    return failures.select("request_id", "table_name", "column_name").distinct()


def check_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Find counts and sizes below 1, and unknown volume kinds, in insert requests."""
    failures = _find_failed_checks(open_inventory(spark, source), "range")
    return failures.selectExpr(
        "request_id", "table_name", "column_name", "sent AS bad_value"
    ).distinct()


def check_type_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Find incoming strings that are too long, and numbers that are malformed or overflow their column type."""
    failures = _find_failed_checks(open_inventory(spark, source), "length", "integer")
    columns = (
        "request_id",
        "table_name",
        "column_name",
        "rule",
        "length(sent) AS num_chars",
    )
    return failures.selectExpr(*columns).distinct()


def _find_failed_checks(inventory: Inventory, *rules: str) -> DataFrame:
    """Return one row per failed check in a single pass, so that only failures are shuffled for deduplication."""
    checks_sql = ", ".join(
        f"if({failure_condition}, struct('{rule}' AS rule, '{column}' AS column_name, {column} AS sent), NULL)"
        for rule, column, failure_condition in build_request_checks(rules)
    )
    requests = filter_requests("insert", inventory["write_requests"])
    return requests.selectExpr(
        "request_id", "table_name", f"inline(array_compact(array({checks_sql})))"
    )
