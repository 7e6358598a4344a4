"""Assign a ready node to each unit of containers that has to move.

Choosing a node for each unit independently would send them all to the same best node. Instead, competing units
and available slots are ranked separately, then joined on rank to assign all units at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    struct,
)

from fleetledger.functions.text import set_fingerprint
from fleetledger.operators.joins import (
    filter_matched,
    filter_unmatched,
    lookup_join,
    tiled_join,
    with_totals,
)
from fleetledger.operators.running import hash_bucket_and_order, running_sum
from fleetledger.operators.sampling import consecutive_sample_indices, sample_parent
from fleetledger.sources.scratch import (
    materialize,
    released_on_exit,
    replace_materialized,
)

_PLACEMENT_KEY = ["service_name", "hostname"]


def assign_units_to_nodes(
    units: DataFrame,
    moving_containers: DataFrame,
    data_hosts: DataFrame,
    ready_nodes: DataFrame,
    containers: DataFrame,
    seed: int,
) -> DataFrame:
    """Return one `hostname` per `unit`, or null if `ready_nodes` is empty.

    `units` maps each unit to its required volume set (`demand`), and `data_hosts` gives the `saved_kb` of each
    demand already on a node. `moving_containers` gives each moving container's unit and service, and
    `containers` holds all containers. The objectives, in priority order:

    1. Replica spread: a service's *limit* is the lowest per-node replica cap that fits all its replicas. No unit is
       assigned to a node where its primary service has reached the limit. The limits of its other services also
       apply, except in the final fallback step.
    2. Data locality: prefer the node with most of the unit's data. Use a node with none of it only if no data
       host has capacity.
    3. Load balance: units with the same candidates fill the least loaded nodes first. Loads include all earlier
       assignments.
    """
    plan = _PlacementPlan(units, moving_containers, ready_nodes, containers)
    max_saved_kb = data_hosts.groupBy("demand").agg(F.max("saved_kb").alias("saved_kb"))
    best_hosts = filter_matched(
        data_hosts, max_saved_kb, ["demand", "saved_kb"], unique=True
    )
    pools = materialize(
        best_hosts.groupBy("demand").agg(set_fingerprint("hostname").alias("pool"))
    )
    plan.fill_by_load(
        lookup_join(plan.waiting, pools, "demand"),
        lookup_join(best_hosts, pools, "demand"),
    )
    # This repeats only if units of the same service with different volume sets compete for a host and fill it.
    while not plan.waiting.dropna().isEmpty() and plan.use_holders_with_room(
        data_hosts
    ):
        pass
    # Units without containers add no load, so distribute them in a separate pool.
    fallback_nodes = ready_nodes.withColumn("pool", explode(lit([True, False])))
    plan.fill_by_load(
        plan.waiting.withColumn("pool", col("crew").isNull()), fallback_nodes
    )
    plan.use_any_room(seed)
    return plan.units.select("unit", "hostname")


class _PlacementPlan:
    """Placement state. `units` holds each unit's service set (`crew`), primary service and assigned `hostname`."""

    def __init__(
        self,
        units: DataFrame,
        moving_containers: DataFrame,
        ready_nodes: DataFrame,
        containers: DataFrame,
    ):
        self._ready = ready_nodes
        self._members = materialize(
            moving_containers.groupBy("unit", "service_name").agg(
                count("*").alias("replicas")
            )
        )
        service_sets = self._members.groupBy("unit").agg(
            set_fingerprint("service_name").alias("crew"),
            expr("max(struct(replicas, service_name)).service_name AS service_name"),
        )
        self.units = materialize(
            units.join(service_sets, "unit", "left").withColumn(
                "hostname", lit(None).cast("string")
            )
        )

        incoming_counts = self._members.groupBy("service_name").agg(
            F.sum("replicas").alias("arrivals")
        )
        existing_replicas = filter_matched(
            containers.groupBy(*_PLACEMENT_KEY).agg(count("*").alias("replicas")),
            ready_nodes,
            "hostname",
            unique=True,
        )
        self._staying = materialize(
            filter_matched(
                existing_replicas, incoming_counts, "service_name", unique=True
            )
        )
        # Build a histogram of nodes by replica count (`height`): count every ready node in bin 0, then shift
        # each node that has replicas to its actual bin.
        deltas_sql = "inline(array(struct(replicas AS height, 1L AS nodes), struct(0L AS height, -1L AS nodes)))"
        histogram = self._staying.selectExpr("service_name", deltas_sql)
        histogram = histogram.union(
            incoming_counts.selectExpr("service_name", "0L", f"{ready_nodes.count()}L")
        )
        self._limits = materialize(
            _compute_fill_level(histogram, incoming_counts, "service_name").toDF(
                "service_name", "limit"
            )
        )

    @property
    def waiting(self) -> DataFrame:
        return self.units.filter("hostname IS NULL").drop("hostname")

    def fill_by_load(self, units: DataFrame, nodes: DataFrame) -> None:
        """Distribute the `units` of each `pool` across its `nodes`, balancing load as evenly as possible."""
        if units.isEmpty() or self._ready.isEmpty():
            return
        with released_on_exit() as keep:
            nodes = materialize(
                lookup_join(
                    nodes.select("pool", "hostname").distinct(),
                    self._loads(),
                    "hostname",
                )
            )
            incoming_counts = units.groupBy("pool").agg(count("*").alias("arrivals"))
            fill_levels = _compute_fill_level(
                nodes.selectExpr("pool", "load AS height", "1L AS nodes"),
                incoming_counts,
                "pool",
            )
            underloaded_nodes = lookup_join(nodes, fill_levels, "pool").filter(
                "load < level"
            )
            slots = materialize(
                underloaded_nodes.selectExpr(
                    "pool", "hostname", "explode(sequence(load, level - 1)) AS load"
                )
            )
            keep(
                self._settle(
                    self._within_limits(
                        _match_by_rank(units, slots, ["pool"], ["load"])
                    )
                )
            )

    def use_holders_with_room(self, data_hosts: DataFrame) -> bool:
        """Assign units, grouped by service and volume set, to data hosts with capacity for all their services.

        Returns False if there are no such hosts.
        """
        group_keys = ["crew", "demand"]
        with released_on_exit() as keep:
            groups = (
                self.waiting.dropna()
                .groupBy(*group_keys)
                .agg(count("*").alias("size"), F.min("unit").alias("unit"))
            )
            candidates = tiled_join(
                materialize(
                    lookup_join(self._members.drop("replicas"), groups, "unit")
                ),
                data_hosts,
                "demand",
            )
            capacity_by_host = self._with_room(candidates).groupBy(
                *group_keys, "hostname", "saved_kb"
            )
            slots = materialize(
                lookup_join(
                    capacity_by_host.agg(F.min(least("room", "size")).alias("room")),
                    self._loads(),
                    "hostname",
                )
                .filter("room > 0")
                .selectExpr(
                    *group_keys,
                    "hostname",
                    "-saved_kb AS copying",
                    "explode(sequence(1, room)) AS turn",
                    "load",
                )
            )
            if slots.isEmpty():
                return False
            assignments = _match_by_rank(
                self.waiting, slots, group_keys, ["copying", "turn", "load"]
            )
            keep(self._settle(self._within_limits(assignments)))
            return True

    def use_any_room(self, seed: int) -> None:
        """Assign all remaining units, enforcing only the limit of each unit's primary service.

        For each service, sample distinct nodes: one per unassigned unit plus one per node it already occupies.
        The sample therefore contains either every ready node or at least one free node per unit.
        """
        if self.waiting.isEmpty() or self._ready.isEmpty():
            return
        with released_on_exit() as keep:
            occupied_nodes = filter_matched(
                self._replicas(), self.waiting, "service_name"
            )
            draws = self.waiting.select("service_name", "unit")
            draws = materialize(
                draws.union(
                    occupied_nodes.selectExpr("service_name", "array(hostname)")
                )
            )
            draws = running_sum(
                draws,
                ["service_name"],
                *hash_bucket_and_order(draws, "unit"),
                lit(1),
                "number",
            )
            sampled_nodes = sample_parent(
                draws,
                self._ready.select("hostname"),
                consecutive_sample_indices("service_name", seed),
            )
            slots = materialize(
                lookup_join(
                    self._with_room(sampled_nodes.select(*_PLACEMENT_KEY).distinct()),
                    self._loads(),
                    "hostname",
                )
                .filter("room > 0")
                .selectExpr(
                    *_PLACEMENT_KEY,
                    "explode(sequence(limit - room, limit - 1)) AS replicas",
                    "load",
                )
            )
            keep(
                self._settle(
                    _match_by_rank(
                        self.waiting, slots, ["service_name"], ["replicas", "load"]
                    )
                )
            )

    def _arrivals(self) -> DataFrame:
        return lookup_join(
            self._members,
            self.units.filter("hostname IS NOT NULL").select("unit", "hostname"),
            "unit",
        )

    def _loads(self) -> DataFrame:
        added_load = self._arrivals().select("hostname", "replicas")
        return (
            self._ready.union(added_load)
            .groupBy("hostname")
            .agg(F.sum("load").alias("load"))
        )

    def _replicas(self) -> DataFrame:
        all_replicas = self._staying.unionByName(self._arrivals().drop("unit"))
        return all_replicas.groupBy(*_PLACEMENT_KEY).agg(
            F.sum("replicas").alias("replicas")
        )

    def _with_room(self, placements: DataFrame) -> DataFrame:
        with_counts = lookup_join(
            lookup_join(placements, self._limits, "service_name"),
            self._replicas(),
            _PLACEMENT_KEY,
            "left",
        )
        return with_counts.withColumn(
            "room", expr("limit - coalesce(replicas, 0)")
        ).drop("replicas")

    def _within_limits(self, assignments: DataFrame) -> DataFrame:
        """Keep assignments whose services all have capacity left after earlier ones, in a deterministic order."""
        assignments = materialize(assignments)
        incoming = lookup_join(self._members, assignments, "unit").withColumnRenamed(
            "replicas", "brought"
        )
        cumulative = running_sum(
            incoming,
            _PLACEMENT_KEY,
            *hash_bucket_and_order(incoming, "unit"),
            col("brought"),
            "queue",
        )
        return filter_unmatched(
            assignments,
            self._with_room(cumulative).filter("queue - brought >= room"),
            "unit",
        )

    def _settle(self, assignments: DataFrame) -> DataFrame:
        joined = self.units.join(assignments.toDF("unit", "pick"), "unit", "left")
        self.units = replace_materialized(
            self.units,
            joined.withColumn("hostname", coalesce("hostname", "pick")).drop("pick"),
        )
        return self.units


def _compute_fill_level(
    histogram: DataFrame, incoming_counts: DataFrame, key: str
) -> DataFrame:
    """Return the lowest per-node cap (`level`) that fits all `arrivals` for each key, using water-filling.

    `histogram` gives the number of `nodes` at each current load (`height`).
    """
    window_sql = f"OVER (PARTITION BY {key} ORDER BY height)"
    bins = (
        histogram.groupBy(key, "height")
        .agg(F.sum("nodes").alias("nodes"))
        .filter("nodes > 0")
    )
    return (
        with_totals(bins, key, incoming_counts)
        .selectExpr(
            key,
            f"ceil((arrivals + sum(nodes * height) {window_sql}) / sum(nodes) {window_sql}) AS level",
        )
        .groupBy(key)
        .agg(F.min("level").alias("level"))
    )


def _match_by_rank(
    units: DataFrame, slots: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Pair the n-th `unit` of each key with the `hostname` of that key's n-th slot, sorted by `order_by`."""
    units = running_sum(
        units.select("unit", *keys),
        keys,
        *hash_bucket_and_order(units, "unit"),
        lit(1),
        "rank",
    )
    bucket, order = hash_bucket_and_order(slots, *keys, "hostname")
    slots = running_sum(slots, keys, struct(*order_by, bucket), order, lit(1), "rank")
    return units.join(slots, [*keys, "rank"]).select("unit", "hostname")
