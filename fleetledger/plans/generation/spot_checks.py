"""Reproducible random sampling for manual and automated spot checks of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from fleetledger.operators.sampling import sample_parent, sample_within_group
from fleetledger.schema import CONTAINER_KEY
from fleetledger.sources.inventory import Source, open_inventory


def node_inspectors(spark: SparkSession, source: Source, *, seed: int = 0) -> DataFrame:
    """Assign each node an `inspector`, sampled uniformly from the stored admins."""
    inventory = open_inventory(spark, source)
    nodes = inventory["nodes"].select("hostname", "admin_username")
    admins = inventory["admins"].selectExpr("username AS inspector")
    return sample_parent(nodes, admins, xxhash64("hostname", lit(seed)))


def probe_containers(
    spark: SparkSession, source: Source, *, seed: int = 0
) -> DataFrame:
    """Uniformly sample one container to probe for each stored service that has containers."""
    inventory = open_inventory(spark, source)
    services = inventory["services"].select("service_name")
    containers = inventory["containers"].select(*CONTAINER_KEY, "hostname")
    sampling_hash = xxhash64("service_name", lit(seed))
    return sample_within_group(services, containers, ["service_name"], sampling_hash)
