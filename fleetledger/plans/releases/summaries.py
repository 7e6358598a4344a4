"""Release metrics aggregated by developer, environment and image."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, grouping_id

from fleetledger.functions.text import parse_image_reference
from fleetledger.operators.joins import lookup_join, with_totals
from fleetledger.schema import DEPLOYMENT_KEY
from fleetledger.sources.inventory import Source, open_inventory


def developer_portfolio(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each developer's services and deployments, including services they deploy that others own."""
    inventory = open_inventory(spark, source)
    services = inventory["services"]
    deployments = inventory["deployments"]
    ownership_counts = (
        with_totals(
            services,
            "service_name",
            inventory["containers"].groupBy("service_name").count(),
        )
        .groupBy("developer")
        .agg(count("*").alias("num_services"), F.sum("count").alias("num_containers"))
    )
    deployment_counts = deployments.groupBy("developer").agg(
        count("*").alias("num_deployments"),
        expr("count_if(outcome = 'failed') AS num_failed"),
    )
    deployed_services = lookup_join(
        inventory["deployed_services"], deployments, DEPLOYMENT_KEY
    ).select("developer", "service_name")
    foreign_service_counts = (
        lookup_join(
            deployed_services.distinct(),
            services.selectExpr("service_name", "developer AS owner"),
            "service_name",
        )
        .filter("owner != developer")
        .groupBy("developer")
        .agg(count("*").alias("num_foreign_services"))
    )
    developers = inventory["developers"].selectExpr(
        "username AS developer", "seniority"
    )
    return with_totals(
        developers,
        "developer",
        ownership_counts,
        deployment_counts,
        foreign_service_counts,
    )


def deployment_outcome_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Compute deployment failure rates by environment and developer seniority, with all subtotals.

    The rate counts only deployments that failed or succeeded, and is null if there are none.
    """
    inventory = open_inventory(spark, source)
    measures = {
        "num_deployments": count("*"),
        "num_failed": expr("count_if(outcome = 'failed')"),
        "num_succeeded": expr("count_if(outcome = 'success')"),
        "total_services": F.sum("num_services"),
    }
    developer_stats = (
        inventory["deployments"]
        .groupBy("developer", "environment")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    seniorities = inventory["developers"].selectExpr(
        "username AS developer", "seniority"
    )
    return (
        lookup_join(developer_stats, seniorities, "developer")
        .cube("environment", "seniority")
        .agg(
            grouping_id().cast("int").alias("level"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .selectExpr(
            "array('both', 'environment', 'seniority', 'total')[level] AS grouped_by",
            "environment",
            "seniority",
            "num_deployments",
            "num_failed",
            "num_succeeded",
            "try_divide(num_failed, num_failed + num_succeeded) AS failure_rate",
            "total_services / num_deployments AS avg_services",
        )
    )


def image_version_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Count the services, containers and nodes using each tag of each image repository."""
    inventory = open_inventory(spark, source)
    image_key = ["repository", "tag"]
    services = (
        inventory["services"]
        .select("service_name", *parse_image_reference("image"))
        .toDF("service_name", *image_key)
    )
    versions = services.groupBy(*image_key).agg(count("*").alias("num_services"))
    placements = inventory["containers"].groupBy("service_name", "hostname").count()
    image_usage = (
        lookup_join(placements, services, "service_name")
        .groupBy(*image_key)
        .agg(
            F.sum("count").alias("num_containers"),
            count_distinct("hostname").alias("num_nodes"),
        )
    )
    tag_counts = versions.groupBy("repository").agg(count("*").alias("num_tags"))
    return lookup_join(
        with_totals(versions, image_key, image_usage), tag_counts, "repository"
    )
