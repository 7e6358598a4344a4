"""Validate and ingest insert requests, with the same result as applying them sequentially.

The two jobs differ in their *unit* of atomicity: a single request or a whole batch.
Both publish the ten tables with the accepted rows appended, `quarantine` with the payload and reason of the
requests that were not applied, and `set_aside` with those whose op or table is unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from fleetledger.functions.rules import (
    first_failed_rule_sql,
    key_sql,
    parent_key_sql,
    build_request_checks,
)
from fleetledger.operators.admission import admit_in_order
from fleetledger.operators.frames import union_all
from fleetledger.operators.joins import (
    among,
    with_match_flag,
    filter_unmatched,
    lookup_join,
    without,
)
from fleetledger.operators.keys import ROW_ID_COLUMNS, filter_existing_keys
from fleetledger.parallel import run_concurrently
from fleetledger.schema import FOREIGN_KEYS, TABLES
from fleetledger.sources.feeds import (
    payload,
    request_error_reason,
    extract_payload_rows,
    filter_requests,
)
from fleetledger.sources.inventory import Inventory, Source, open_inventory
from fleetledger.sources.scratch import materialize, released_on_exit


def insert_skip_invalid(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert the first valid row for each key and reject all other rows with a reason.

    Requests are evaluated in `request_id` order. An invalid request does not reserve its key, a parent inserted
    later does not satisfy a foreign key, and a rejection cascades to dependent requests.
    """
    requests = _ingest(open_inventory(spark, source), target, unit="request_id")
    return requests.selectExpr(
        "request_id", "table_name", "NOT refused AS accepted", "reason"
    )


def insert_strict(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply insert batches atomically, in `batch_id` order: one invalid row rejects its whole batch.

    Within a batch, rows may reference each other in any order. A corrected retry can commit later.
    """
    requests = _ingest(open_inventory(spark, source), target, unit="batch_id")
    batches = requests.groupBy("batch_id").agg(
        count("*").alias("num_requests"), count("reason").alias("num_bad")
    )
    return batches.withColumn("committed", col("num_bad") == 0)


def _ingest(inventory: Inventory, target: str | None, unit: str) -> DataFrame:
    """Validate and apply the requests. Return each with its own `reason` and whether its unit was `refused`."""
    feed = inventory["write_requests"]
    with inventory.publish(target) as output, released_on_exit() as keep:

        def write_existing_and_unroutable() -> None:
            unroutable = (
                feed.withColumn("reason", request_error_reason())
                .filter("reason IS NOT NULL")
                .distinct()
            )
            output.write_all(
                {
                    "set_aside": unroutable,
                    **{table: inventory[table] for table in TABLES},
                }
            )

        # Validation runs as a series of small jobs, leaving capacity to copy the existing rows concurrently.
        results, _ = run_concurrently(
            inventory.spark,
            [
                lambda: _validate_requests(inventory, feed, unit),
                write_existing_and_unroutable,
            ],
        )
        accepted = keep(results).filter("NOT refused")
        new_rows = {table: extract_payload_rows(accepted, table) for table in TABLES}
        quarantine = results.filter("refused").select(
            "request_id", "batch_id", "table_name", payload(), "reason"
        )
        output.append_all({"quarantine": quarantine, **new_rows})
    return results


def _validate_requests(inventory: Inventory, feed: DataFrame, unit: str) -> DataFrame:
    requests = materialize(
        filter_requests("insert", feed)
        .distinct()
        .selectExpr(
            "*",
            f"{unit} AS unit",
            f"{first_failed_rule_sql(build_request_checks())} AS broken_rule",
        )
    )
    reasons = materialize(
        _find_rejection_reasons(_extract_key_dependencies(inventory, requests))
    )
    # Only the requests of rejected units are shuffled with their payloads.
    rejected = among(requests, reasons, "unit").join(
        reasons.drop("unit"), "request_id", "left"
    )
    accepted = without(requests, reasons, "unit").withColumn("refused", lit(False))
    return materialize(union_all([rejected.withColumn("refused", lit(True)), accepted]))


def _extract_key_dependencies(inventory: Inventory, requests: DataFrame) -> DataFrame:
    """Return one row for the key each request inserts (`offers`) and one for each parent key it references.

    References satisfied by an existing row are omitted, and `key` is replaced with a numeric surrogate key.
    `is_stored` flags keys already in the inventory, and `offers_in_unit` counts the unit's inserts of the key.
    """
    dependencies = requests.selectExpr(
        "request_id", "unit", "broken_rule", f"inline({_key_dependencies_sql()})"
    )
    dependencies = dependencies.filter("key IS NOT NULL")
    keys = materialize(
        dependencies.select(*ROW_ID_COLUMNS)
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )
    keys = with_match_flag(
        keys,
        filter_existing_keys(inventory, keys),
        ROW_ID_COLUMNS,
        "is_stored",
        unique=True,
    )
    dependencies = materialize(
        lookup_join(dependencies, keys, ROW_ID_COLUMNS)
        .filter("offers OR NOT is_stored")
        .drop(*ROW_ID_COLUMNS)
        .withColumnRenamed("number", "key")
    )
    insert_counts = (
        dependencies.filter("offers")
        .groupBy("unit", "key")
        .agg(count("*").alias("offers_in_unit"))
    )
    return materialize(
        lookup_join(dependencies, insert_counts, ["unit", "key"], "left").fillna(
            {"offers_in_unit": 0}
        )
    )


def _find_rejection_reasons(dependencies: DataFrame) -> DataFrame:
    """Return the invalid requests, each with its `unit` and the first applicable `reason`."""
    key_conflict_sql = "offers AND (is_stored OR offers_in_unit > 1)"
    needs_other_unit_sql = "NOT offers AND offers_in_unit = 0"
    known_invalid = dependencies.filter(
        f"broken_rule IS NOT NULL OR ({key_conflict_sql})"
    )
    candidates = filter_unmatched(
        dependencies.filter(f"offers OR ({needs_other_unit_sql})"),
        known_invalid,
        "unit",
    )
    inserted_keys = admit_in_order(
        candidates.select("unit", "key", "offers").distinct()
    )
    return (
        lookup_join(
            dependencies,
            inserted_keys.withColumnRenamed("unit", "added_by"),
            "key",
            "left",
        )
        .withColumn("added_earlier", expr("(added_by < unit) IS TRUE"))
        .groupBy("request_id", "unit", "broken_rule")
        .agg(
            expr(
                f"bool_or(({key_conflict_sql}) OR (offers AND added_earlier)) AS duplicate"
            ),
            expr(f"bool_or({needs_other_unit_sql} AND NOT added_earlier) AS orphan"),
        )
        .selectExpr(
            "request_id",
            "unit",
            """CASE WHEN broken_rule IS NOT NULL THEN broken_rule
                    WHEN duplicate THEN 'duplicate_key'
                    WHEN orphan THEN 'missing_parent' END AS reason""",
        )
        .filter("reason IS NOT NULL")
    )


def _key_dependencies_sql() -> str:
    def key_struct_sql(table: str, key: str, is_insert: bool) -> str:
        return f"struct('{table}' AS table_name, {key} AS key, {is_insert} AS offers)"

    cases = []
    for table in TABLES:
        parent_keys = [
            key_struct_sql(fk.parent, parent_key_sql(fk), False)
            for fk in FOREIGN_KEYS
            if fk.child == table
        ]
        cases.append(
            f"WHEN '{table}' THEN array({', '.join([key_struct_sql(table, key_sql(table), True), *parent_keys])})"
        )
    return f"CASE table_name {' '.join(cases)} END"
