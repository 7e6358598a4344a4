"""Version chain structure: history, roots, cycles and forks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, expr, least, struct

from fleetledger.operators.chains import fold_to_end
from fleetledger.operators.frames import shuffle_partitions
from fleetledger.operators.joins import (
    with_match_flag,
    lookup_join,
    prefilter_by_keys,
    tiled_join,
)
from fleetledger.plans.lineage.versions import (
    get_previous_version_keys,
    build_version_ancestry,
    with_is_latest,
)
from fleetledger.schema import DEPLOYMENT_KEY, PREVIOUS_DEPLOYMENT_KEY
from fleetledger.sources.inventory import Source, open_inventory
from fleetledger.sources.scratch import materialize

# History is joined in blocks of this many consecutive versions, which are exploded after the join.
VERSIONS_PER_BLOCK = 64


def deployment_history(
    spark: SparkSession, source: Source, *, max_depth: int | None = None
) -> DataFrame:
    """Return all ancestors of each deployment; depth 1 is the previous version.

    A deployment in a cycle is its own ancestor, at a depth equal to the cycle length. Unless `max_depth` is
    set, the output is quadratic in chain length, but it is generated across all tasks and never shuffled.
    """
    ancestry = build_version_ancestry(open_inventory(spark, source)["deployments"])
    blocks = ancestry.placed.groupBy(
        "path", expr(f"position DIV {VERSIONS_PER_BLOCK} AS block")
    ).agg(
        collect_list(struct("position", *DEPLOYMENT_KEY, "outcome")).alias("versions")
    )
    ancestor_ranges = ancestry.stretches(
        ancestry.placed.select(*DEPLOYMENT_KEY, "path", "position")
    )
    if max_depth is not None:
        clipped_ranges = ancestor_ranges.withColumn(
            "last", least("last", max_depth - col("shift"))
        )
        ancestor_ranges = clipped_ranges.filter("first <= last")
    # Both steps below fan out a small input, so use a fixed partition count instead of one based on input size.
    ancestor_ranges = materialize(ancestor_ranges).repartition(
        shuffle_partitions(ancestor_ranges), *DEPLOYMENT_KEY
    )
    required_blocks = ancestor_ranges.selectExpr(
        "*",
        f"explode(sequence(first DIV {VERSIONS_PER_BLOCK}, last DIV {VERSIONS_PER_BLOCK})) AS block",
    )
    return (
        tiled_join(required_blocks, blocks, ["path", "block"])
        .withColumn("ancestor", explode("versions"))
        .filter("ancestor.position BETWEEN first AND last")
        .selectExpr(
            *DEPLOYMENT_KEY,
            "ancestor.deployment_name AS ancestor_name",
            "ancestor.environment AS ancestor_environment",
            "ancestor.outcome AS ancestor_outcome",
            "ancestor.position + shift AS depth",
        )
    )


def deployment_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Return each deployment's root version and depth. Both are null if the chain ends in a cycle."""
    deployments = open_inventory(spark, source)["deployments"].withColumn(
        "node", struct(*DEPLOYMENT_KEY)
    )
    parent_key_sql = "struct(prev_deployment_name AS deployment_name, prev_environment AS environment)"
    edges = deployments.selectExpr(
        "node",
        f"if(prev_deployment_name IS NULL, NULL, {parent_key_sql}) AS parent",
        "1L AS value",
    )
    return (
        with_is_latest(deployments)
        .join(fold_to_end(edges), "node", "left")
        .selectExpr(
            *DEPLOYMENT_KEY,
            "end.deployment_name AS root_name",
            "end.environment AS root_environment",
            "value - 1 AS depth",
            "is_latest",
        )
    )


def deployment_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find deployments that are their own ancestor. Each cycle is identified by its smallest deployment key."""
    # Every cycle member has both a predecessor and a successor, so chain endpoints can be pruned before traversal.
    edges = (
        open_inventory(spark, source)["deployments"]
        .select(*DEPLOYMENT_KEY, *PREVIOUS_DEPLOYMENT_KEY)
        .dropna(subset=PREVIOUS_DEPLOYMENT_KEY)
    )
    cycle_members = build_version_ancestry(
        prefilter_by_keys(edges, get_previous_version_keys(edges), DEPLOYMENT_KEY)
    ).cycle_members()
    cycle_keys = cycle_members.groupBy("path").agg(
        F.min(struct(*DEPLOYMENT_KEY)).alias("smallest")
    )
    return lookup_join(cycle_members, cycle_keys, "path").selectExpr(
        *DEPLOYMENT_KEY,
        "cycle_length",
        "smallest.deployment_name AS cycle_name",
        "smallest.environment AS cycle_environment",
    )


def deployment_forks(spark: SparkSession, source: Source) -> DataFrame:
    """Find versions with multiple successors, which violate the one-to-one constraint."""
    deployments = open_inventory(spark, source)["deployments"]
    successor_counts = (
        get_previous_version_keys(deployments)
        .groupBy(*DEPLOYMENT_KEY)
        .agg(count("*").alias("num_successors"))
    )
    return with_match_flag(
        successor_counts.filter("num_successors > 1"),
        deployments,
        DEPLOYMENT_KEY,
        "is_stored",
        unique=True,
    )
