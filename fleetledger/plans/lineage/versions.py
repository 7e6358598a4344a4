"""Helpers for building the deployment version graph.

Each deployment has an edge to the deployment referenced by its two `prev_` columns. There is no edge if
either column is null or the referenced deployment does not exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from fleetledger.operators.ancestry import Ancestry
from fleetledger.operators.joins import with_match_flag, lookup_join
from fleetledger.schema import DEPLOYMENT_KEY, PREVIOUS_DEPLOYMENT_KEY
from fleetledger.sources.scratch import materialize


def get_previous_version_keys(deployments: DataFrame) -> DataFrame:
    """Return each deployment's non-null previous-version key, whether or not the referenced deployment exists."""
    return (
        deployments.dropna(subset=PREVIOUS_DEPLOYMENT_KEY)
        .select(*PREVIOUS_DEPLOYMENT_KEY)
        .toDF(*DEPLOYMENT_KEY)
    )


def rename_key_to_previous(df: DataFrame) -> DataFrame:
    """Rename the deployment key columns to their `prev_` names so rows can be joined to their successors."""
    return df.withColumnsRenamed(
        dict(zip(DEPLOYMENT_KEY, PREVIOUS_DEPLOYMENT_KEY, strict=True))
    )


def with_is_latest(deployments: DataFrame) -> DataFrame:
    """Add `is_latest`, true if no deployment (including itself) references the row as its previous version."""
    flagged = with_match_flag(
        deployments,
        get_previous_version_keys(deployments),
        DEPLOYMENT_KEY,
        "superseded",
    )
    return flagged.withColumn("is_latest", ~col("superseded")).drop("superseded")


def build_version_ancestry(deployments: DataFrame) -> Ancestry:
    """Build the `Ancestry` of the deployments, assigning numeric IDs first so its passes don't shuffle strings."""
    nodes = materialize(deployments.withColumn("node", monotonically_increasing_id()))
    parents = rename_key_to_previous(
        nodes.selectExpr(*DEPLOYMENT_KEY, "node AS parent")
    )
    nodes_with_parent = lookup_join(
        nodes, parents, PREVIOUS_DEPLOYMENT_KEY, "left", spread_nulls_by="node"
    )
    return Ancestry(materialize(nodes_with_parent.drop(*PREVIOUS_DEPLOYMENT_KEY)))
