"""Connected components over integer node ids, using union-find within tasks and pointer jumping across them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fleetledger.llm.tasks import map_batches, store
from fleetledger.operators.joins import lookup_join
from fleetledger.sources.scratch import release

LINKS_SCHEMA = "node bigint, parent bigint"
# Number of Arrow batches per union-find merge. Higher values need fewer iterations but more memory.
BATCHES_PER_MERGE = 50


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Each edge points from a `node` to a smaller `parent`. Each iteration redirects edges to their grandparents, then
    merges all parents of a node. Rows are grouped by node only, so a hub's incoming edges never form a single group.
    """
    while True:
        edges = store(edges)
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        nodes = store(
            lookup_join(edges, grandparents, "parent", "left")
            .groupBy("node")
            .agg(
                expr("collect_set(coalesce(grandparent, parent)) AS parents"),
                count("grandparent").alias("moves"),
            )
        )
        release(edges)
        if nodes.filter("moves > 0 OR size(parents) > 1").isEmpty():
            return nodes.selectExpr("node", "parents[0] AS root")
        edges = map_batches(
            nodes.select("node", "parents"), LINKS_SCHEMA, _merge_parents
        )


class UnionFind:
    """Union-find over the distinct `values`. `members` holds the internal index of each value, in input order."""

    def __init__(self, values: np.ndarray):
        self._values, self.members = np.unique(values, return_inverse=True)
        self._parents = np.arange(len(self._values))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left = self._roots(left)
            right = self._roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def links(self) -> pa.RecordBatch:
        """Return a spanning forest with one edge from each non-root value to the smallest value in its set."""
        roots = self._values[self._roots(np.arange(len(self._values)))]
        has_parent = roots != self._values
        return pa.record_batch(
            {"node": self._values[has_parent], "parent": roots[has_parent]}
        )

    def _roots(self, members: np.ndarray) -> np.ndarray:
        roots = self._parents[members]
        while not np.array_equal(ancestors := self._parents[roots], roots):
            self._parents[roots] = self._parents[ancestors]
            roots = self._parents[members] = self._parents[ancestors]
        return roots


def _merge_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while batch_group := list(islice(batches, BATCHES_PER_MERGE)):
        nodes, parents = pa.concat_batches(batch_group).columns
        children = np.repeat(nodes.to_numpy(), parents.value_lengths().to_numpy())
        union_find = UnionFind(np.concatenate([children, parents.flatten().to_numpy()]))
        union_find.unite(*np.split(union_find.members, 2))
        yield union_find.links()
