"""Anomaly scoring of volume mounts for access audits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, struct, when

from fleetledger.functions.text import can_write
from fleetledger.operators.frames import union_all
from fleetledger.operators.joins import lookup_join, prefilter_by_keys, sparse_lookup
from fleetledger.parallel import run_concurrently
from fleetledger.schema import CONTAINER_KEY, MOUNT_KEY, VOLUME_KEY
from fleetledger.sources.inventory import Source, open_inventory
from fleetledger.sources.scratch import materialize

# Facet -> (columns that define the peer group, columns compared within that group).
FACETS = {
    "volume": (("service_name",), VOLUME_KEY),
    "path": (("service_name",), ("mount_path",)),
    "permissions": (("service_name", "mount_path"), ("permissions",)),
    "owner": (VOLUME_KEY, ("owner",)),
}
# Score multiplier for writable mounts.
WRITE_WEIGHT = 1.5


def unusual_mount_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an anomaly score for each mount relative to its peer groups.

    Replicas of a service tend to mount the same volumes at the same paths with the same permissions, and a
    volume tends to be used by one owner. For each of these facets, the surprise is the log ratio of a typical
    peer's value frequency to the mount's value frequency, floored at 0. It is 0 when all peers share a value,
    and also when all values are distinct, e.g. one volume per replica. `score` is the sum of the surprises,
    weighted for write access, and `reason` is the facet with the largest surprise. Container state and volume
    size (null if missing from the inventory) are included for triage.
    """
    inventory = open_inventory(spark, source)
    mounts = inventory["volume_mounts"]
    owners = inventory["services"].select("service_name", "developer")
    # Replicas share mount patterns, so everything except container state is computed once per pattern.
    pattern_cols = ["service_name", *VOLUME_KEY, "mount_path", "permissions"]
    patterns_with_owner = lookup_join(
        mounts.groupBy(*pattern_cols).count(), owners, "service_name", "left"
    )
    # Wrap the owner in a struct to make joins on it null-safe.
    patterns = materialize(
        patterns_with_owner.withColumns(
            {"owner": struct("developer"), "id": monotonically_increasing_id()}
        )
    )
    surprise_cols = [f"{facet}_surprise" for facet in FACETS]
    facet_scores = union_all(
        run_concurrently(
            spark, [partial(_find_rare_patterns, patterns, facet) for facet in FACETS]
        )
    )
    rare_patterns = materialize(
        facet_scores.groupBy("id").agg(
            *(F.max(col_name).alias(col_name) for col_name in surprise_cols)
        )
    )
    facet_structs_sql = ", ".join(
        f"struct({facet}_surprise AS surprise, '{facet}' AS facet)" for facet in FACETS
    )
    scored_patterns = (
        sparse_lookup(patterns, rare_patterns, "id")
        .fillna(0, surprise_cols)
        .drop("id", "count", "owner")
    )
    scored_patterns = lookup_join(
        scored_patterns,
        inventory["storage_volumes"].select(*VOLUME_KEY, "size_kb"),
        VOLUME_KEY,
        "left",
    )

    container_states = inventory["containers"].selectExpr(
        *CONTAINER_KEY, "state AS container_state"
    )
    return lookup_join(
        lookup_join(mounts, container_states, CONTAINER_KEY, "left"),
        scored_patterns,
        pattern_cols,
    ).select(
        *MOUNT_KEY,
        "mount_path",
        "permissions",
        "developer",
        "container_state",
        "size_kb",
        *surprise_cols,
        (
            expr(" + ".join(surprise_cols))
            * when(can_write(), WRITE_WEIGHT).otherwise(1)
        ).alias("score"),
        expr(
            f"if(greatest({', '.join(surprise_cols)}) > 0, greatest({facet_structs_sql}).facet, NULL) AS reason"
        ),
    )


def _find_rare_patterns(patterns: DataFrame, facet: str) -> DataFrame:
    """Return the `id` and surprise of each pattern whose facet value is rarer than typical for its peer group."""
    peer_cols, value_cols = FACETS[facet]
    keys = [*peer_cols, *value_cols]
    value_counts = materialize(
        patterns.groupBy(*keys).agg(F.sum("count").cast("double").alias("mounts"))
    )
    frequency_aggs = expr("sum(mounts * mounts) / sum(mounts) AS typical"), expr(
        "min(mounts) AS fewest"
    )
    nonuniform_groups = materialize(
        value_counts.groupBy(*peer_cols)
        .agg(*frequency_aggs)
        .filter("fewest < typical")
        .drop("fewest")
    )
    rare_values = lookup_join(
        prefilter_by_keys(value_counts, nonuniform_groups, peer_cols),
        nonuniform_groups,
        peer_cols,
    ).filter("mounts < typical")
    rare_values = materialize(
        rare_values.selectExpr(*keys, f"ln(typical / mounts) AS {facet}_surprise")
    )
    return lookup_join(
        prefilter_by_keys(patterns, rare_values, keys), rare_values, keys
    ).select("id", f"{facet}_surprise")
