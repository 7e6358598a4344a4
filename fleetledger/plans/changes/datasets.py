"""Create an inventory, or load an export into one while enforcing the schema's constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetledger.functions.rules import first_failed_rule_sql, build_table_checks
from fleetledger.operators.frames import (
    union_table_names,
    count_rows_by_table,
    union_all,
)
from fleetledger.operators.joins import prefilter_by_keys
from fleetledger.operators.keys import (
    ROW_ID_COLUMNS,
    find_orphan_rows,
    to_row_keys,
    from_row_keys,
    expand_to_dependents,
    exclude_rows_by_key,
)
from fleetledger.plans.reporting.exports import run_reports
from fleetledger.plans.reporting.views import register_views
from fleetledger.schema import FOREIGN_KEYS, SPLIT_TABLE_NAMES, SPLIT_TABLES, TABLES
from fleetledger.sources.inventory import Inventory, Source, open_inventory
from fleetledger.sources.scratch import materialize


def create_dataset(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the fourteen tables of `source` without validation and return their row counts.

    Volumes and mounts of an unknown kind have no table; `rebuild_inventory` quarantines them. With
    `Inventory(spark)` as the source, this resets the target to empty tables.
    """
    inventory = open_inventory(spark, source)
    with inventory.publish(target) as output:
        written = output.write_all({table: inventory[table] for table in SPLIT_TABLES})
    return count_rows_by_table(SPLIT_TABLES, num_rows=union_table_names(written))


def rebuild_inventory(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Validate an export, load it into the fourteen tables, register the views and run the reports.

    A row is rejected if it fails a row-level rule or references a missing or rejected parent, including
    transitively through a version chain. Placement, counter drift and allowed-value checks never reject a row.
    The version also contains `quarantine` (rejected rows with their reason) and the five exports in `reports`.
    """
    export = open_inventory(spark, source)
    with export.publish(target) as output:
        rejected = materialize(_find_rejected_rows(export))
        validated = Inventory(
            spark,
            tables={
                table: exclude_rows_by_key(export, table, rejected) for table in TABLES
            },
        )
        quarantine = union_all(
            _get_quarantined_rows(export, table, rejected) for table in TABLES
        )
        written = output.write_all(
            {
                "quarantine": quarantine,
                **{table: validated[table] for table in SPLIT_TABLES},
            }
        )
        quarantine = written.pop("quarantine")
        loaded = Inventory(spark, tables=written)
        run_reports(spark, loaded, f"{output.folder}/reports")
    register_views(spark, loaded)
    return count_rows_by_table(
        SPLIT_TABLES,
        num_offered=union_table_names({table: export[table] for table in SPLIT_TABLES}),
        num_loaded=union_table_names(written),
        num_rejected=quarantine.selectExpr(f"{_split_table_sql()} AS table_name"),
    )


def _find_rejected_rows(export: Inventory) -> DataFrame:
    """Return each rejected row's key and `reason`: a row-level rule, 'missing_parent' or 'rejected_parent'."""
    rule_violations = [
        to_row_keys(
            export[table],
            table,
            f"{first_failed_rule_sql(build_table_checks(table))} AS rule",
        ).filter("rule IS NOT NULL")
        for table in TABLES
    ]
    invalid_rows = materialize(
        union_all([*rule_violations, find_orphan_rows(export).select(*ROW_ID_COLUMNS)])
        .groupBy(*ROW_ID_COLUMNS)
        .agg(expr("coalesce(max(rule), 'missing_parent') AS reason"))
    )
    rejected = expand_to_dependents(export, invalid_rows, FOREIGN_KEYS)
    return rejected.join(invalid_rows, list(ROW_ID_COLUMNS), "left").fillna(
        {"reason": "rejected_parent"}
    )


def _get_quarantined_rows(
    export: Inventory, table: str, rejected: DataFrame
) -> DataFrame:
    """Return the rejected rows of `table` with all their columns and their `reason`."""
    key = list(TABLES[table].key)
    reasons = from_row_keys(rejected, table, "reason")
    return to_row_keys(
        prefilter_by_keys(export[table], reasons, key).join(reasons, key), table, "*"
    )


def _split_table_sql() -> str:
    cases = " ".join(
        f"WHEN table_name = '{table}' AND kind = '{kind}' THEN '{split_table}'"
        for table, tables_by_kind in SPLIT_TABLE_NAMES.items()
        for kind, split_table in tables_by_kind.items()
    )
    return f"CASE {cases} ELSE table_name END"
