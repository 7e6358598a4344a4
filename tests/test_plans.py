"""Tests for physical plan properties that determine whether the jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, spark_partition_id

from fleetledger import Inventory, open_inventory
from fleetledger.catalog import read_reference_sql, jobs
from fleetledger.operators.joins import lookup_join
from fleetledger.plans.reporting import reports
from tests.support.session import configured
from tests.support.tables import assert_matches_sql, make_inventory, collect_tuples

# Thresholds are scaled down so that Spark treats a few megabytes as it would terabytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def largest_task_share(joined_df):
    partition_sizes = [
        size
        for _, size in collect_tuples(
            joined_df.groupBy(spark_partition_id()).agg(F.count("total"))
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_join_splits_skewed_key_unlike_plain_join(spark):
    df = spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS note"
    )
    lookup_df = df.groupBy("key").agg(F.max("note").alias("most"))
    total_col = concat("note", "most")
    with configured(spark, LARGE_DATA_SETTINGS):
        assert (
            largest_task_share(df.join(lookup_df, "key").withColumn("total", total_col))
            > 0.5
        )
        assert (
            largest_task_share(
                lookup_join(df, lookup_df, "key").withColumn("total", total_col)
            )
            < 0.1
        )


def test_lookup_join_distributes_null_keys_across_partitions(spark):
    df = spark.range(8000).selectExpr("if(id = 0, 0, NULL) AS key", "id AS total")
    lookup_df = spark.range(5).selectExpr("int(id) AS key")
    with configured(
        spark,
        {
            **LARGE_DATA_SETTINGS,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
        },
    ):
        assert (
            largest_task_share(
                lookup_join(df, lookup_df, "key", "left", spread_nulls_by="total")
            )
            < 0.2
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deployment_history_distributes_long_chain_across_partitions(
    spark, broadcast_limit
):
    chain = [
        (f"v{n}", "success", "test", 1, "ann", f"v{n - 1}", "test") for n in range(4000)
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        history_df = jobs()["deployment_history"](
            spark, make_inventory(spark, deployments=chain)
        )
        partition_sizes = [
            size
            for _, size in collect_tuples(
                history_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert (
        sum(partition_sizes) == 4000 * 3999 // 2
        and max(partition_sizes) <= sum(partition_sizes) / 4
    )


def test_scored_mounts_are_shuffled_at_most_twice(spark, tiny):
    def count_shuffles_per_mount_scan(node):
        children = [node.children().apply(n) for n in range(node.children().size())]
        if not children:
            return [0] if "volume_mounts" in node.toString() else []
        return [
            count + (node.nodeName() == "Exchange")
            for child in children
            for count in count_shuffles_per_mount_scan(child)
        ]

    with configured(spark, LARGE_DATA_SETTINGS):
        plan = (
            jobs()["unusual_mount_scores"](spark, tiny)
            ._jdf.queryExecution()
            .executedPlan()
            .initialPlan()
        )
    assert count_shuffles_per_mount_scan(plan) == [2]


def test_ranking_is_global_across_partitions(spark, typical):
    job = jobs()["node_storage_usage"]
    with configured(spark, LARGE_DATA_SETTINGS):
        assert_matches_sql(job(spark, typical), read_reference_sql(job), typical)


def test_report_filters_are_pushed_down_to_scans(spark, tiny, plan_of):
    inventory = open_inventory(spark, tiny)
    assert "GreaterThanOrEqual(num_replicas,3)" in plan_of(
        reports.find_multi_environment_owners(inventory, 3, 2)
    )
    plan = plan_of(reports.summarize_outcomes(inventory, "lead", "failed", 2))
    assert "EqualTo(outcome,failed)" in plan and "EqualTo(seniority,lead)" in plan
    assert "password_hash" not in plan


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("mount_counts", "mount_path"),
        ("check_foreign_keys", "physical_path"),
        ("check_ranges", "container_name"),
        ("delete_restrict", "image"),
        ("storage_chargeback", "container_name"),
    ],
)
def test_scans_prune_unused_columns(spark, tiny, plan_of, name, unread):
    schemas = re.findall(r"ReadSchema: .*", plan_of(jobs()[name](spark, tiny)))
    assert schemas and not any(unread in schema for schema in schemas)


def test_domain_checks_do_not_shuffle(spark, tiny, plan_of):
    assert "Exchange" not in plan_of(jobs()["domain_violations"](spark, tiny))


@pytest.mark.parametrize(
    "name",
    [
        "approx_hot_volumes",
        "bad_write_spread",
        "critical_nodes",
        "deployment_outcome_cube",
        "estimate_volume_size",
        "generate_local_mounts",
        "node_storage_usage",
        "node_sync_groups",
        "node_workload_clusters",
        "predict_deployment_failure",
        "rollback_targets",
    ],
)
def test_empty_inventory_returns_empty_result(spark, name):
    assert collect_tuples(jobs()[name](spark, Inventory(spark))) == []
