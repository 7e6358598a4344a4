"""Query the ancestors of a node without materializing the transitive closure.

A chain of n nodes has n^2/2 ancestor pairs, so the pairs must not be an intermediate result. Instead the
graph is decomposed into disjoint *paths* that run from a leaf towards the root, and each node gets a `position`
on its path. A node's ancestors are then a few position ranges, one for each path on its route to the root, and
ancestor queries become comparisons with per-path aggregates.

Where branches merge, the path of the leaf with the smallest hash continues. A branch is chosen with probability
proportional to its leaf count, so the route from any node is expected to change paths at most ln(leaves) times.
A chain without branches is a single path. A cycle always lies at the top of one path, which then links to itself.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, max_by

from fleetledger.operators.chains import JUMPS_PER_PASS, fold_to_end
from fleetledger.operators.frames import union_all
from fleetledger.operators.joins import with_match_flag, lookup_join
from fleetledger.sources.scratch import materialize


class Ancestry:
    """Path decomposition of `nodes`, which has a unique bigint `node` and a nullable `parent` that references it.

    `placed` is `nodes` with each node's `path` and `position`. Positions start at 0 and increase towards the
    root. `nodes` is read several times, so it should be materialized.
    """

    def __init__(self, nodes: DataFrame):
        self.placed = materialize(
            nodes.join(_place(nodes.select("node", "parent")), "node")
        )

    def cycle_members(self) -> DataFrame:
        """Return the rows of `placed` that are part of a cycle, with `cycle_length`. Each cycle has one `path`."""
        cycles = self._paths.filter("next_path = path").selectExpr(
            "path", "entry", "last - entry + 1 AS cycle_length"
        )
        return (
            lookup_join(self.placed, cycles, "path")
            .filter("position >= entry")
            .drop("entry")
        )

    def legs(self, df: DataFrame) -> DataFrame:
        """Explode each row's `path` and `position` into one row per path on its route to the root.

        Each `leg`, numbered from 0, runs along `path` from position `first` to the path's top position,
        `last`. Position p is p + `shift` edges from the start. `lowest` is the lowest position visited,
        which is less than `first` if the path ends in a cycle that re-enters below `first`.
        """
        passthrough_columns = [
            column for column in df.columns if column not in ("path", "position")
        ]
        return (
            lookup_join(df, self._routes, "path")
            .selectExpr(
                *passthrough_columns, "position", "posexplode(route) AS (leg, part)"
            )
            .withColumn("first", expr("if(leg = 0, position, part.first)"))
            .selectExpr(
                *passthrough_columns,
                "leg",
                "part.path",
                "first",
                "part.last",
                "part.shift - position AS shift",
                "least(first, part.loop_start) AS lowest",
            )
        )

    def stretches(self, df: DataFrame) -> DataFrame:
        """Return each row's ancestors as non-empty, disjoint ranges (`path`, `first`, `last`, `shift`).

        A node in a cycle is its own ancestor, at a distance equal to the cycle length.
        """
        parent_positions = df.withColumn("position", col("position") + 1)
        legs = self.legs(parent_positions).withColumn("shift", col("shift") + 1)
        passthrough_columns = [column for column in df.columns if column != "position"]
        forward_range = "named_struct('first', first, 'last', last, 'shift', shift)"
        wraparound_range = "named_struct('first', lowest, 'last', first - 1, 'shift', shift + last - lowest + 1)"
        return legs.selectExpr(
            *passthrough_columns, f"inline(array({forward_range}, {wraparound_range}))"
        ).filter("first <= last")

    @cached_property
    def _paths(self) -> DataFrame:
        """Each path's top position, `last`, and its successor: position `entry` of `next_path`."""
        path_ends = self.placed.groupBy("path").agg(
            F.max("position").alias("last"), max_by("parent", "position").alias("node")
        )
        entry_points = self.placed.selectExpr(
            "node", "path AS next_path", "position AS entry"
        )
        return lookup_join(
            path_ends, entry_points, "node", "left", spread_nulls_by="path"
        ).drop("node")

    @cached_property
    def _routes(self) -> DataFrame:
        """The array of legs for each path, starting at its position 0."""
        path_edges = self._paths.selectExpr(
            "path AS node",
            "nullif(next_path, path) AS parent",
            "array(struct(path, last, entry, if(next_path = path, entry, NULL) AS loop_start)) AS value",
        )
        return fold_to_end(path_edges, concat).selectExpr(
            "node AS path",
            """transform(value, (part, i) -> named_struct(
                   'path', part.path,
                   'first', get(value, i - 1).entry,
                   'last', part.last,
                   'shift', aggregate(slice(value, 1, i), 0L, (sum, done) -> sum + done.last + 1 - done.entry),
                   'loop_start', part.loop_start
               )) AS route""",
        )


def _place(edges: DataFrame) -> DataFrame:
    """Assign a `path` and `position` to each node.

    Every node propagates a candidate label (`claim`) to its ancestors, and each node keeps the smallest one it
    receives. Leaves take priority over inner nodes, which are chosen only in a cycle with no incoming edges.
    Labels propagate by pointer jumping: at the start of a pass, `jump` is the ancestor `stride` edges away, and
    all labels from shorter distances have been received.
    """
    state = with_match_flag(
        edges, edges.selectExpr("parent AS node"), "node", "is_inner"
    ).selectExpr(
        "node",
        "parent AS jump",
        "is_inner",
        "xxhash64(node) AS lot",
        "node AS path",
        "0L AS position",
    )
    converged_dfs, stride = [], 1
    while True:
        state = materialize(_propagate_claims(state, stride))
        stride *= JUMPS_PER_PASS
        # Positions on a path are contiguous, so if no path reaches this position, none extends beyond it.
        if state.filter(f"position >= {stride}").isEmpty():
            return union_all([*converged_dfs, state]).select("node", "path", "position")
        converged_dfs.append(state.filter("NOT in_play"))
        state = state.filter("in_play")


def _propagate_claims(state: DataFrame, stride: int) -> DataFrame:
    """Run one pass of `_place`. A node stays active (`in_play`) if an extended jump starts or ends at it."""
    jumps = state.filter("jump IS NOT NULL").select("node", "jump")
    walks = state.withColumnsRenamed({"node": "stop_0", "jump": "stop_1"})
    for hop in range(1, JUMPS_PER_PASS):
        next_hops = jumps.toDF(f"stop_{hop}", f"stop_{hop + 1}")
        walks = lookup_join(
            walks, next_hops, f"stop_{hop}", "left", spread_nulls_by="stop_0"
        )
    hop_columns = ", ".join(f"stop_{hop}" for hop in range(JUMPS_PER_PASS + 1))
    return (
        walks.selectExpr("*", f"posexplode(array({hop_columns})) AS (stop, node)")
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            expr(
                f"min(struct(is_inner, lot, path, position + stop * {stride}L AS position)) AS claim"
            ),
            expr(f"max(if(stop = 0, stop_{JUMPS_PER_PASS}, NULL)) AS jump"),
            expr(f"max(stop) = {JUMPS_PER_PASS} AS landed_on"),
        )
        .selectExpr(
            "node", "jump", "claim.*", "jump IS NOT NULL OR landed_on AS in_play"
        )
    )
