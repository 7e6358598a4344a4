"""Validation and filtering for the two feeds. All functions support both batch and streaming input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetledger.functions.rules import safe_cast_sql
from fleetledger.schema import CONTAINER_KEY, PAYLOAD_COLUMNS, TABLES


def request_error_reason() -> Column:
    """Return the error reason for a write request with an unknown op or table, or null otherwise."""
    return F.expr(
        f"""CASE WHEN (op IN ('insert', 'delete')) IS NOT TRUE THEN 'unknown_op'
                 WHEN (table_name IN {tuple(TABLES)}) IS NOT TRUE THEN 'unknown_table' END"""
    )


def filter_requests(op: str, write_requests: DataFrame, *tables: str) -> DataFrame:
    """Filter requests by `op` and `tables` (all known tables by default) and flatten the payload into columns.

    Requests delivered more than once are not deduplicated.
    """
    condition = (col("op") == op) & col("table_name").isin(*(tables or TABLES))
    return write_requests.filter(condition).selectExpr(
        "request_id", "batch_id", "table_name", "payload.*"
    )


def payload() -> Column:
    """Rebuild the `payload` struct from the columns of a flattened request."""
    return F.expr(f"struct({', '.join(PAYLOAD_COLUMNS)}) AS payload")


def extract_payload_rows(requests: DataFrame, table: str) -> DataFrame:
    """Extract the rows for `table` from flattened requests and cast them to its schema."""
    kind_columns = TABLES[table].kind_columns
    exprs = {column: safe_cast_sql(column) for column in TABLES[table].columns}
    exprs.update(
        {
            column: f"if(kind = '{kind}', {column}, NULL)"
            for column, kind in kind_columns.items()
        }
    )
    return requests.filter(f"table_name = '{table}'").selectExpr(
        *(f"{expr} AS {c}" for c, expr in exprs.items())
    )


def change_error_reason() -> Column:
    """Return the error reason for an invalid container change, or null if it is valid."""
    return F.expr(
        """CASE WHEN (op IN ('create', 'update', 'delete')) IS NOT TRUE THEN 'unknown_op'
                WHEN changed_at IS NULL THEN 'missing_time'
                WHEN container_name IS NULL OR service_name IS NULL THEN 'missing_key' END"""
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return changes with no `change_error_reason`, using simple conditions that allow predicate pushdown."""
    return changes.filter(
        """op IN ('create', 'update', 'delete')
           AND changed_at IS NOT NULL AND container_name IS NOT NULL AND service_name IS NOT NULL"""
    )


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return invalid changes with a `reason` column, deduplicated by `change_id`."""
    invalid_changes = changes.withColumn("reason", change_error_reason()).filter(
        "reason IS NOT NULL"
    )
    return invalid_changes.dropDuplicates(["change_id"])


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Compute the net change for each container, ordering its changes by event time and then change id.

    Returns `present` (the last change is not a delete), `last_change_id`, and the latest non-null `new_state`
    and `new_hostname` among its creates and updates. These use `max`, so they are partially aggregated before
    the shuffle and are unaffected by duplicates or arrival order.
    """
    latest_sql = "max(if(op != 'delete' AND {0} IS NOT NULL, struct(changed_at, change_id, {0}), NULL)).{0}"
    return (
        filter_valid_changes(changes)
        .groupBy(*CONTAINER_KEY)
        .agg(
            F.expr("max(struct(changed_at, change_id, op)) AS last"),
            *(
                F.expr(f"{latest_sql.format(column)} AS new_{column}")
                for column in ("state", "hostname")
            ),
        )
        .selectExpr(
            *CONTAINER_KEY,
            "last.op != 'delete' AS present",
            "last.change_id AS last_change_id",
            "new_state",
            "new_hostname",
        )
    )
