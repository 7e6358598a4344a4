"""Reconcile the two denormalized counters, which avoid a recount on every read but drift when rows change."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fleetledger.operators.joins import with_totals
from fleetledger.schema import MAX_COUNTER, TABLES
from fleetledger.sources.inventory import Inventory, Source, open_inventory
from fleetledger.sources.scratch import materialize

_COUNT_IN_RANGE_SQL = f"actual_count BETWEEN 1 AND {MAX_COUNTER}"


@dataclass(frozen=True)
class CounterSpec:
    """A counter `column` in `table` that should equal the number of rows in `counted` with the same key."""

    table: str
    column: str
    counted: str

    def recount(self, inventory: Inventory) -> DataFrame:
        """Return the table's rows with `stored_count`, `actual_count`, `drift` and the `new_count` to store."""
        key = TABLES[self.table].key
        actual_counts = (
            inventory[self.counted].groupBy(*key).agg(count("*").alias("actual_count"))
        )
        return with_totals(inventory[self.table], key, actual_counts).selectExpr(
            "*",
            f"{self.column} AS stored_count",
            f"actual_count - {self.column} AS drift",
            f"smallint(if({_COUNT_IN_RANGE_SQL}, actual_count, {self.column})) AS new_count",
        )


REPLICA_COUNTER = CounterSpec("services", "num_replicas", counted="containers")
SERVICE_COUNTER = CounterSpec(
    "deployments", "num_services", counted="deployed_services"
)


def reconcile_replica_counts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Recount each service's containers, report the drift and refresh the stored replica counter.

    Publishes `services`, plus `unrepresentable` for services whose count is outside the counter's range (0, or
    above 32767). Those services keep their stored value.
    """
    return _reconcile_counter(REPLICA_COUNTER, open_inventory(spark, source), target)


def reconcile_service_counts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Recount each deployment's services, report the drift and refresh the stored service counter.

    Publishes `deployments` and `unrepresentable`, like `reconcile_replica_counts`.
    """
    return _reconcile_counter(SERVICE_COUNTER, open_inventory(spark, source), target)


def _reconcile_counter(
    counter: CounterSpec, inventory: Inventory, target: str | None
) -> DataFrame:
    table = TABLES[counter.table]
    with inventory.publish(target) as output:
        recounted = materialize(counter.recount(inventory))
        report = recounted.select(
            *table.key, "stored_count", "actual_count", "drift", "new_count"
        )
        refreshed = recounted.withColumn(counter.column, col("new_count")).select(
            *table.columns
        )
        output.write_all(
            {
                counter.table: refreshed,
                "unrepresentable": report.filter(f"NOT ({_COUNT_IN_RANGE_SQL})"),
            }
        )
    return report
