"""Build container state history (SCD Type 2) from the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, expr, lag, lead, row_number

from fleetledger.functions.times import time_bucket
from fleetledger.schema import CONTAINER_KEY
from fleetledger.sources.feeds import filter_valid_changes
from fleetledger.sources.inventory import Source, open_inventory

TIME_BUCKET_SECONDS = 600


def container_state_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the intervals that each container spent in each state. `valid_to` is null for the current one.

    An interval starts at a state transition and ends at the next transition or delete.

    To limit skew from frequently changing containers, intervals are first computed per container and ten-minute
    bucket. Only a bucket's first and last intervals depend on other buckets, so only those share a partition in
    the second window.
    """
    order_columns = ("changed_at", "change_id")
    bucket_window = Window.partitionBy(*CONTAINER_KEY, "slot").orderBy(*order_columns)
    # Treat a delete as a transition to null. Duplicate rows are not transitions, so no deduplication is needed.
    transitions = (
        filter_valid_changes(open_inventory(spark, source)["container_changes"])
        .filter("op = 'delete' OR state IS NOT NULL")
        .selectExpr(
            *order_columns, *CONTAINER_KEY, "if(op = 'delete', NULL, state) AS state"
        )
        .withColumn("slot", time_bucket("changed_at", TIME_BUCKET_SECONDS))
        .withColumn("is_turn", _is_state_change(bucket_window))
        .filter("is_turn")
        .withColumns(
            {
                "ends_at": lead("changed_at").over(bucket_window),
                "place": row_number().over(bucket_window),
            }
        )
    )

    interior_row_salt = expr("if(place > 1 AND ends_at IS NOT NULL, change_id, NULL)")
    cross_bucket_window = Window.partitionBy(*CONTAINER_KEY, "own_partition").orderBy(
        *order_columns
    )
    # When an interval continues into later buckets, propagate its end time back to its first row.
    cross_bucket_end = expr("lead(if(is_turn, changed_at, ends_at)) IGNORE NULLS").over(
        cross_bucket_window
    )
    return (
        transitions.withColumn("own_partition", interior_row_salt)
        .withColumn(
            "is_turn", (col("place") > 1) | _is_state_change(cross_bucket_window)
        )
        .withColumn("valid_to", coalesce("ends_at", cross_bucket_end))
        .filter("is_turn AND state IS NOT NULL")
        .selectExpr(
            "change_id", *CONTAINER_KEY, "state", "changed_at AS valid_from", "valid_to"
        )
    )


def _is_state_change(window: WindowSpec) -> Column:
    is_first_row = lag("change_id").over(window).isNull()
    return is_first_row | ~col("state").eqNullSafe(lag("state").over(window))
