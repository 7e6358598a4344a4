"""Traverse chains of any length in which every node has at most one parent."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from fleetledger.operators.joins import lookup_join
from fleetledger.sources.scratch import ScratchTable

# Each pass multiplies the distance covered by this factor, using JUMPS_PER_PASS - 1 joins. Pointer doubling
# needs fewer joins overall, but 2.5 times as many passes, each of which writes a table.
JUMPS_PER_PASS = 6


def fold_to_end(
    edges: DataFrame, combine: Callable[[Column, Column], Column] = operator.add
) -> DataFrame:
    """Find the end of each node's chain and fold the values along it, using pointer jumping.

    `edges` has one row per `node`, with its `parent` and a `value`. A chain ends at a node whose parent is
    null or has no row. `combine(nearer, farther)` must be associative and preserve the value's type.

    Returns `node`, `end` and the `value` folded from the node to its end, inclusive. Nodes in or leading
    into a cycle have no end and are dropped. The number of passes is logarithmic in the length of the
    longest chain. The first pass evaluates `edges` twice.
    """
    value = col("value")
    parent_found = col("next_end").isNotNull()
    updated_columns = [
        col("node"),
        expr("next_parent AS parent"),
        expr("coalesce(next_end, end) AS end"),
        when(parent_found, combine(value, col("next_value")))
        .otherwise(value)
        .alias("value"),
        # Looking up a missing parent also counts as a step.
        expr("steps + coalesce(next_steps, int(parent IS NOT NULL)) AS steps"),
    ]

    def advance_pointers(active_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        next_hops = lookup_df.toDF(
            "parent", "next_parent", "next_end", "next_value", "next_steps"
        )
        for _ in range(JUMPS_PER_PASS - 1):
            active_df = lookup_join(
                active_df, next_hops, "parent", "left", spread_nulls_by="node"
            ).select(updated_columns)
        return active_df

    initial_df = edges.selectExpr(
        "node", "parent", "node AS end", "value", "1L AS steps"
    )
    walks = ScratchTable(advance_pointers(initial_df, initial_df))
    stride = JUMPS_PER_PASS
    # A chain longer than `stride` has a node exactly that far from its end. A cycle has none, so the loop terminates.
    while not walks.newest().filter(f"parent IS NULL AND steps = {stride}").isEmpty():
        active_df = walks.newest().filter("parent IS NOT NULL")
        walks.append(
            advance_pointers(
                active_df, active_df.union(walks.read().filter("parent IS NULL"))
            )
        )
        stride *= JUMPS_PER_PASS
    return walks.read().filter("parent IS NULL").select("node", "end", "value")
