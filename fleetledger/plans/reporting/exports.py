"""Run the standard reports and export them as CSV, each to `<target>/<report name>`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetledger.operators.frames import union_all
from fleetledger.parallel import run_concurrently
from fleetledger.parameters import parse_positional
from fleetledger.plans.reporting import reports
from fleetledger.schema import ALL_TABLES, CONTAINER_KEY
from fleetledger.sources.csv import export_csv, read_csv
from fleetledger.sources.dumps import scan_table
from fleetledger.sources.inventory import Inventory, Source, open_inventory
from fleetledger.sources.outputs import resolve_target
from fleetledger.sources.scratch import materialize_in_order

MAX_REPORT_COLUMNS = 4


def multi_environment_developers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    min_replicas: int = 2,
    min_environments: int = 2,
) -> DataFrame:
    """Export the developers whose replicated services are deployed in multiple environments.

    Services are attributed to their owner, regardless of who deployed them.
    """
    inventory = open_inventory(spark, source)
    report = reports.find_multi_environment_owners(
        inventory, min_replicas, min_environments
    )
    return _export_report(report, "multi_environment_developers", inventory, target)


def deployment_outcomes_by_developer(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    seniority: str = "senior",
    outcome: str = "failed",
    threshold: int = 2,
) -> DataFrame:
    """Export each developer's deployment count and mean service count, filtered by `seniority` and `outcome`.

    Includes only developers whose mean exceeds `threshold`, sorted by deployment count in descending order.
    """
    inventory = open_inventory(spark, source)
    report = reports.summarize_outcomes(inventory, seniority, outcome, threshold)
    exported = _export_report(
        report, "deployment_outcomes_by_developer", inventory, target
    )
    return exported.withColumn("avg_services", col("avg_services").cast("double"))


def container_storage_footprint(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the total and minimum mounted volume size per container, sorted by total in ascending order."""
    inventory = open_inventory(spark, source)
    # Replicas tie on both sizes. Break ties by container key so a service's replicas aren't all sorted in one task.
    report = reports.compute_storage_footprints(inventory).orderBy(
        "total_size_kb", "min_size_kb", *CONTAINER_KEY
    )
    return _export_report(report, "container_storage_footprint", inventory, target)


def read_only_containers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the containers whose volume mounts are all read-only."""
    inventory = open_inventory(spark, source)
    return _export_report(
        reports.find_read_only_containers(inventory),
        "read_only_containers",
        inventory,
        target,
    )


def critical_nodes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the node or nodes whose failure would affect the most services, with their admin."""
    inventory = open_inventory(spark, source)
    report = reports.find_most_shared_nodes(inventory).orderBy("hostname")
    return _export_report(report, "critical_nodes", inventory, target)


REPORTS = {
    report.__name__: report
    for report in (
        multi_environment_developers,
        deployment_outcomes_by_developer,
        container_storage_footprint,
        read_only_containers,
        critical_nodes,
    )
}
STANDARD_REQUESTS = {
    "multi_environment_developers": ("2", "2"),
    "deployment_outcomes_by_developer": ("senior", "failed", "2"),
    "container_storage_footprint": (),
    "read_only_containers": (),
    "critical_nodes": (),
}


def run_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    requests: Mapping[str, Sequence[str]] = STANDARD_REQUESTS,
) -> dict[str, DataFrame]:
    """Run and export reports by name, with each report's parameters given as strings in signature order.

    All names and parameters are validated before anything is written.
    """
    if unknown := requests.keys() - REPORTS.keys():
        raise ValueError(
            f"Unknown report {', '.join(sorted(unknown))}; choose from {', '.join(REPORTS)}"
        )
    inventory = open_inventory(spark, source)
    jobs = [
        partial(
            REPORTS[name],
            spark,
            inventory,
            target,
            **parse_positional(REPORTS[name], raw_args),
        )
        for name, raw_args in requests.items()
    ]
    return dict(zip(requests, run_concurrently(spark, jobs), strict=True))


def run_report(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    name: str = "multi_environment_developers",
    parameters: Sequence[str] = (),
) -> DataFrame:
    """Run and export one report by name. Parameters are positional strings; omitted ones use their defaults."""
    return run_reports(spark, source, target, {name: parameters})[name]


def export_table(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table: str = "containers",
) -> DataFrame:
    """Export a full table to `<target>/<table>` and return the export, read back with the table's schema."""
    if table not in ALL_TABLES:
        raise ValueError(f"Unknown table {table}; choose from {', '.join(ALL_TABLES)}")
    inventory = open_inventory(spark, source)
    output_dir = export_csv(
        inventory[table],
        f"{resolve_target(spark, target, inventory.locations)}/{table}",
    )
    return scan_table(spark, table, output_dir, "csv").drop("bad_number")


def export_reports_csv(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    requests: Mapping[str, Sequence[str]] = STANDARD_REQUESTS,
) -> DataFrame:
    """Export the requested reports (all five by default) and return the union of the records read back from CSV."""
    inventory = open_inventory(spark, source)
    target = resolve_target(spark, target, inventory.locations)
    report_dfs = []
    for name, report in run_reports(spark, inventory, target, requests).items():
        padded_cols = zip_longest(
            range(1, MAX_REPORT_COLUMNS + 1), report.columns, fillvalue="string(NULL)"
        )
        exported = read_csv(spark, f"{target}/{name}", report.columns)
        report_dfs.append(
            exported.selectExpr(
                f"'{name}' AS report", *(f"{c} AS field_{n}" for n, c in padded_cols)
            )
        )
    return union_all(report_dfs)


def _export_report(
    report: DataFrame, name: str, inventory: Inventory, target: str | None
) -> DataFrame:
    """Export the report as CSV and return it, materialized so that it is computed only once."""
    target = resolve_target(inventory.spark, target, inventory.locations)
    result = materialize_in_order(report)
    export_csv(result, f"{target}/{name}")
    return result
