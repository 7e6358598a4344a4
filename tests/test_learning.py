import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fleetledger import open_inventory
from fleetledger.plans.learning import convergence
from fleetledger.plans.learning.mount_anomalies import unusual_mount_scores
from fleetledger.plans.learning.node_profiles import node_workload_clusters
from fleetledger.plans.learning.release_risk import predict_deployment_failure
from fleetledger.plans.learning.volume_size import estimate_volume_size
from fleetledger.plans.lineage.versions import with_is_latest
from tests.support.tables import (
    to_multiset,
    make_inventory,
    read_tables,
    collect_records,
    collect_tuples,
)


def test_failure_risk_auc_and_calibration_on_held_out_latest_versions(spark, large):
    predictions = collect_tuples(predict_deployment_failure(spark, large))
    failed, succeeded = (
        np.array([row[3] for row in predictions if row[2] == label])
        for label in ("failed", "success")
    )
    auc = (np.sign(failed[:, None] - succeeded).mean() + 1) / 2
    assert auc >= 0.68
    assert np.r_[failed, succeeded].mean() == pytest.approx(
        len(failed) / (len(failed) + len(succeeded)), abs=0.05
    )


def test_latest_version_outcomes_do_not_leak_into_scores(spark, messy):
    inventory = open_inventory(spark, messy)
    deployments = with_is_latest(inventory["deployments"])
    latest_failed = deployments.withColumn(
        "outcome", expr("if(is_latest, 'failed', outcome)")
    ).drop("is_latest")
    baseline_scores, modified_scores = (
        {
            row[:2]: row[3]
            for row in collect_tuples(predict_deployment_failure(spark, source))
        }
        for source in (inventory, inventory.replace(deployments=latest_failed))
    )
    assert baseline_scores.keys() == set(
        collect_tuples(
            deployments.filter("is_latest").select("deployment_name", "environment")
        )
    )
    assert all(0 <= risk <= 1 for risk in baseline_scores.values())
    assert modified_scores == pytest.approx(baseline_scores)


def test_size_estimates_halve_median_baseline_error(spark, typical):
    sizes, predicted = np.array(
        collect_tuples(
            estimate_volume_size(spark, typical).select("size_kb", "expected_kb")
        )
    ).T
    assert (
        len(sizes)
        == open_inventory(spark, typical)["storage_volumes"]
        .filter("size_kb >= 1")
        .count()
    )
    assert (
        np.abs(np.log(predicted / sizes)).mean()
        <= 0.5 * np.abs(np.log(np.median(sizes) / sizes)).mean()
    )


def test_size_estimates_handle_high_cardinality_folders(spark):
    rng = np.random.default_rng(1)
    mean_log_sizes = rng.uniform(5, 18, 2000)
    folder_ids = rng.integers(2000, size=40_000)
    sizes = np.exp(rng.normal(mean_log_sizes[folder_ids], 0.3)).astype(int).tolist()
    volumes = [
        (f"v{n}", "global", size, f"/srv/f{folder_ids[n]}/v{n}", None, None)
        for n, size in enumerate(sizes)
    ]
    predictions = estimate_volume_size(
        spark, make_inventory(spark, storage_volumes=volumes)
    )
    sizes, predicted = np.array(
        collect_tuples(predictions.select("size_kb", "expected_kb"))
    ).T
    assert (
        np.abs(np.log(predicted / sizes)).mean()
        <= 0.2 * np.abs(np.log(np.median(sizes) / sizes)).mean()
    )


def test_size_estimates_are_leave_one_out_for_two_volumes(spark):
    volumes = [
        ("a", "local", 10, "/x", None, None),
        ("b", "local", 1000, "/x", None, None),
    ]
    predictions = estimate_volume_size(
        spark, make_inventory(spark, storage_volumes=volumes)
    )
    assert dict(
        collect_tuples(predictions.select("volume_name", "expected_kb"))
    ) == pytest.approx({"a": 1000, "b": 10})


@pytest.mark.parametrize("job", [node_workload_clusters, predict_deployment_failure])
def test_fit_raises_on_non_convergence(spark, typical, monkeypatch, job):
    monkeypatch.setattr(convergence, "GIVE_UP_AFTER", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        job(spark, typical)


def test_volume_size_does_not_leak_into_its_own_estimate(spark, messy):
    volumes = read_tables(messy)["storage_volumes"]
    estimates = []
    for size in (1, 2**31 - 1):
        volumes[0]["size_kb"] = size
        predictions = collect_records(
            estimate_volume_size(spark, make_inventory(spark, storage_volumes=volumes))
        )
        assert all(0 < row["expected_kb"] < math.inf for row in predictions)
        estimates.append(
            {
                (row["kind"], row["volume_name"]): row["expected_kb"]
                for row in predictions
            }
        )
    modified_key = volumes[0]["kind"], volumes[0]["volume_name"]
    assert estimates[0][modified_key] == pytest.approx(
        estimates[1][modified_key], rel=1e-3
    )
    assert estimates[0] != pytest.approx(estimates[1], rel=1e-3)


def within_cluster_sum_of_squares(points, labels):
    return sum(
        np.square(points[labels == n] - points[labels == n].mean(axis=0)).sum()
        for n in np.unique(labels)
    )


def test_clustering_cost_is_close_to_best_reference_kmeans_run(spark, typical):
    actual = collect_tuples(node_workload_clusters(spark, typical))
    tables = read_tables(typical)
    counts = [
        Counter(row["hostname"] for row in tables["containers"]),
        Counter(
            host
            for host, _ in {
                (row["hostname"], row["service_name"]) for row in tables["containers"]
            }
        ),
        Counter(
            row["hostname"]
            for row in tables["storage_volumes"]
            if row["kind"] == "local"
        ),
        Counter(row["hostname"] for row in tables["distributed_allocations"]),
    ]
    hosts = [node["hostname"] for node in tables["nodes"]]
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        (host, *(count[host] for count in counts)) for host in hosts
    )
    assert {row[5] for row in actual} == {0, 1, 2, 3}
    assert len({row[1:] for row in actual}) == len({row[1:5] for row in actual})

    points = np.log1p([row[1:5] for row in actual])
    rng = np.random.default_rng(0)
    best_cost = math.inf
    for _ in range(200):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(25):
            labels = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        best_cost = min(best_cost, within_cluster_sum_of_squares(points, labels))
    assert (
        within_cluster_sum_of_squares(points, np.array([row[5] for row in actual]))
        <= 1.05 * best_cost
    )


def test_models_handle_single_row_input(spark):
    inventory = make_inventory(
        spark,
        nodes=[("n", "10.0.0.1", "Ready", "os", "root")],
        deployments=[("r", "failed", "test", 1, "unknown", None, None)],
        storage_volumes=[("v", "local", 5, "", None, None)],
    )
    assert collect_tuples(node_workload_clusters(spark, inventory)) == [
        ("n", 0, 0, 0, 0, 0)
    ]
    assert collect_tuples(predict_deployment_failure(spark, inventory)) == [
        ("r", "test", "failed", 0.5)
    ]
    assert collect_tuples(estimate_volume_size(spark, inventory)) == [
        ("local", "v", 5, 2.0**20)
    ]


def test_only_anomalous_mounts_get_positive_scores(spark):
    normal = [(f"c{n}", "web", "global", "assets", "/assets", "r--") for n in range(40)]
    normal += [(f"c{n}", "db", "local", f"disk{n}", "/data", "rw-") for n in range(40)]
    normal += [
        (f"c{n}", "billing", "global", "invoices", "/invoices", "rw-")
        for n in range(40)
    ]
    anomalous = [
        ("writer", "web", "global", "assets", "/assets", "rwx"),
        ("mover", "web", "global", "assets", "/etc", "r--"),
        ("stray", "web", "global", "other", "/assets", "r--"),
        ("snoop", "games", "global", "invoices", "/invoices", "r--"),
    ]
    services = [
        ("web", "i", 1, "ann"),
        ("billing", "i", 1, "bo"),
        ("games", "i", 1, "cy"),
    ]
    scores = collect_records(
        unusual_mount_scores(
            spark,
            make_inventory(spark, volume_mounts=normal + anomalous, services=services),
        )
    )
    assert len(scores) == len(normal + anomalous)
    flagged = {
        row["container_name"]: row["reason"] for row in scores if row["score"] > 0
    }
    assert flagged == {
        "writer": "permissions",
        "mover": "path",
        "stray": "volume",
        "snoop": "owner",
    }
    assert max(scores, key=lambda row: row["score"])["container_name"] == "writer"


def test_every_mount_gets_a_finite_score_on_messy_data(spark, messy):
    scores = unusual_mount_scores(spark, messy)
    mounts = open_inventory(spark, messy)["volume_mounts"]
    assert to_multiset(
        scores.filter("score BETWEEN 0 AND 100").select(mounts.columns)
    ) == to_multiset(mounts)
