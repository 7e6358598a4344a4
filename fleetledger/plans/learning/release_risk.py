"""Failure risk prediction for releases."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log

from fleetledger.operators.joins import lookup_join
from fleetledger.plans.learning import convergence
from fleetledger.plans.lineage.versions import rename_key_to_previous, with_is_latest
from fleetledger.schema import DEPLOYMENT_KEY, PREVIOUS_DEPLOYMENT_KEY
from fleetledger.sources.inventory import Inventory, Source, open_inventory
from fleetledger.sources.scratch import materialize

FEATURES = [
    "environment",
    "seniority",
    "previous_outcome",
    "log_services",
    "developer_odds",
]
NUM_HASH_FEATURES = 4096
NUM_FOLDS = 10
# Smoothing strength: beyond this many releases, a developer's own failure rate outweighs the overall rate.
PRIOR_RELEASES = 20


def predict_deployment_failure(spark: SparkSession, source: Source) -> DataFrame:
    """Train on superseded deployments and predict `failure_risk` for the latest version of each chain.

    Uses logistic regression on features known at release time: environment, size, the developer's seniority
    and failure history, and the previous version's outcome. A latest version's outcome never affects any score.
    """
    releases = materialize(_build_release_features(open_inventory(spark, source)))
    num_labelled, num_failed = releases.agg(
        count("label"), count_if(col("label") == 1)
    ).first()
    base_rate = (num_failed + 1) / (num_labelled + 2)
    if num_failed in (0, num_labelled):
        return releases.filter("is_latest").select(
            *DEPLOYMENT_KEY, "outcome", lit(base_rate).alias("failure_risk")
        )

    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    release_features = materialize(_with_developer_odds(releases, base_rate))
    # The features have low cardinality, so train on weighted distinct combinations instead of individual releases.
    training_data = materialize(
        release_features.filter("label IS NOT NULL").groupBy(*FEATURES, "label").count()
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=convergence.GIVE_UP_AFTER, tol=1e-4
    )
    model = regression.fit(hasher.transform(training_data))
    convergence.require_convergence("The failure model", model.summary.totalIterations)
    predictions = model.transform(
        hasher.transform(release_features.filter("is_latest"))
    )
    return predictions.select(
        *DEPLOYMENT_KEY,
        "outcome",
        vector_to_array("probability")[1].alias("failure_risk"),
    )


def _build_release_features(inventory: Inventory) -> DataFrame:
    deployments = inventory["deployments"]
    previous_outcomes = rename_key_to_previous(
        deployments.selectExpr(*DEPLOYMENT_KEY, "outcome AS previous_outcome")
    )
    seniorities = inventory["developers"].selectExpr(
        "username AS developer", "seniority"
    )
    releases = lookup_join(
        with_is_latest(deployments),
        previous_outcomes,
        PREVIOUS_DEPLOYMENT_KEY,
        "left",
        spread_nulls_by="deployment_name",
    )
    return lookup_join(releases, seniorities, "developer", "left").selectExpr(
        *DEPLOYMENT_KEY,
        "outcome",
        "is_latest",
        "developer",
        "seniority",
        "previous_outcome",
        "ln(greatest(num_services, 1)) AS log_services",
        "if(NOT is_latest AND outcome IN ('failed', 'success'), double(outcome = 'failed'), NULL) AS label",
        f"pmod(xxhash64(deployment_name, environment), {NUM_FOLDS}) AS fold",
    )


def _with_developer_odds(releases: DataFrame, base_rate: float) -> DataFrame:
    """Target-encode the developer as smoothed failure log-odds, computed out-of-fold to avoid target leakage."""
    fold_counts = releases.groupBy("developer", "fold").agg(
        count("label").alias("ended"), count_if(col("label") == 1).alias("failed")
    )
    totals = fold_counts.groupBy("developer").agg(
        F.sum("ended").alias("all_ended"), F.sum("failed").alias("all_failed")
    )
    smoothed_failures = col("all_failed") - col("failed") + PRIOR_RELEASES * base_rate
    smoothed_total = col("all_ended") - col("ended") + PRIOR_RELEASES
    log_odds = F.round(
        log(smoothed_failures / (smoothed_total - smoothed_failures)), 1
    ).alias("developer_odds")
    developer_odds = lookup_join(fold_counts, totals, "developer").select(
        "developer", "fold", log_odds
    )
    return lookup_join(releases, developer_odds, ["developer", "fold"])
