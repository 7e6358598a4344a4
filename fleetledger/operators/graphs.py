"""Connectivity and reachability on a bipartite graph of members and shared hubs.

Services are linked by shared volumes, and nodes by the volumes they hold replicas of. A hub with k members
implies k^2 edges, so both operators work directly on the (member, hub) rows and never generate all member pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from fleetledger.operators.joins import filter_matched, filter_unmatched, lookup_join
from fleetledger.sources.scratch import ScratchTable, materialize, replace_materialized

POINTER_HOPS = 4
# BFS prunes its edges each time the visited set grows by this factor, so the number of rewrites is logarithmic.
PRUNING_GROWTH = 4


def connected_components(members: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Label each `member` with its connected `component`, identified by one representative member.

    `hub_edges` has the columns `member` and `hub`, and may contain duplicates. Each pass contracts members into
    a randomly chosen neighbour, which is expected to remove a constant fraction of them. The number of passes is
    therefore logarithmic in the component size, regardless of diameter, and the graph shrinks with each pass.
    """
    hub_representatives = hub_edges.groupBy("hub").agg(F.min("member").alias("other"))
    edges = materialize(
        _normalize_edges(lookup_join(hub_edges, hub_representatives, "hub"))
    )
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(
            _contract_by_random_priority(edges, lottery=len(mappings))
        )
        mappings.append(mapping)
        reversed_edges = lookup_join(edges, mapping, "member").selectExpr(
            "other AS member", "component AS other"
        )
        edges = replace_materialized(
            edges,
            _normalize_edges(
                lookup_join(reversed_edges, mapping, "member").selectExpr(
                    "component AS member", "other"
                )
            ),
        )

    # Later mappings are smaller, so composing them in reverse order keeps all but one of the joins small.
    labels = None
    for mapping in reversed(
        [members.withColumn("component", col("member")), *mappings]
    ):
        labels = mapping if labels is None else _relabel_components(mapping, labels)
    return labels


def hop_distances(
    sources: DataFrame, sends: DataFrame, receives: DataFrame
) -> DataFrame:
    """Compute the minimum `hops` from any source to each reachable `member`, using breadth-first search.

    A hop goes from a member that `sends` to a hub to any member that `receives` from it; both have the
    columns `member` and `hub`. Each hub is expanded once, and the search runs until the frontier is empty.
    Whenever the visited set grows by a factor of `PRUNING_GROWTH`, visited members and expanded hubs are
    pruned from both DataFrames.
    """
    visited = ScratchTable(sources.distinct().selectExpr("member", "0L AS hops"))
    visited_hubs = ScratchTable(
        filter_matched(sends, visited.newest(), "member", unique=True)
        .select("hub")
        .distinct()
    )
    num_visited = num_at_last_prune = visited.newest().count()
    hops = 0
    while not visited_hubs.newest().isEmpty():
        hops += 1
        next_members = (
            filter_matched(receives, visited_hubs.newest(), "hub", unique=True)
            .select("member")
            .distinct()
        )
        visited.append(
            filter_unmatched(
                next_members, visited.read(), "member", unique=True
            ).selectExpr("*", f"{hops}L AS hops")
        )
        next_hubs = (
            filter_matched(sends, visited.newest(), "member", unique=True)
            .select("hub")
            .distinct()
        )
        visited_hubs.append(
            filter_unmatched(next_hubs, visited_hubs.read(), "hub", unique=True)
        )
        num_visited += visited.newest().count()
        if num_visited >= PRUNING_GROWTH * num_at_last_prune:
            num_at_last_prune, expanded_hubs = (
                num_visited,
                visited_hubs.read().exceptAll(visited_hubs.newest()),
            )
            sends, receives = (
                materialize(
                    filter_unmatched(
                        filter_unmatched(hub_edges, expanded_hubs, "hub", unique=True),
                        visited.read(),
                        "member",
                        unique=True,
                    )
                )
                for hub_edges in (sends, receives)
            )
    return visited.read()


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("member != other")
        .selectExpr(
            "least(member, other) AS member", "greatest(member, other) AS other"
        )
        .distinct()
    )


def _contract_by_random_priority(edges: DataFrame, lottery: int) -> DataFrame:
    """Point each member at its lowest-hash neighbour (seeded by `lottery`) and follow the pointers for a few hops.

    The pointers quickly converge on two members that point at each other. All members that reach the same
    pair are merged.
    """
    pointers = (
        edges.selectExpr(
            "inline(array(struct(member, other), struct(other AS member, member AS other)))"
        )
        .groupBy("member")
        .agg(expr(f"min(struct(xxhash64({lottery}, other), other)).other AS stop"))
    )
    walks = pointers
    next_hops = pointers.toDF("stop", "next_stop")
    for _ in range(POINTER_HOPS):
        walks = lookup_join(walks, next_hops, "stop").selectExpr(
            "member", "stop AS last_stop", "next_stop AS stop"
        )
    return walks.selectExpr("member", "least(last_stop, stop) AS component")


def _relabel_components(df: DataFrame, mapping: DataFrame) -> DataFrame:
    new_labels = mapping.selectExpr("member AS component", "component AS merged_into")
    return (
        lookup_join(df, new_labels, "component", "left")
        .withColumn("component", coalesce("merged_into", "component"))
        .drop("merged_into")
    )
