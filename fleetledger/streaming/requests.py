"""Streaming validation of write requests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from fleetledger.functions.rules import (
    first_failed_rule_sql,
    build_table_checks,
    safe_cast_sql,
)
from fleetledger.operators.joins import with_match_flag, lookup_join
from fleetledger.parallel import run_concurrently
from fleetledger.plans.reporting.views import get_volume_locations
from fleetledger.schema import (
    CONTAINER_KEY,
    DEPLOYMENT_KEY,
    MOUNT_KEY,
    TABLES,
    VOLUME_KEY,
)
from fleetledger.sources.feeds import filter_requests
from fleetledger.sources.inventory import Source
from fleetledger.sources.scratch import materialize
from fleetledger.streaming.runner import FILES_PER_BATCH, StreamJob
from fleetledger.streaming.tables import UpsertTable

_LOCATION_KEY = (*VOLUME_KEY, "hostname")


def stream_checked_mounts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Validate mount requests against the schema and the placement rule, and return each request's `verdict`.

    `accepted_mounts` has one row per key, and all other requests go to `quarantine`. Parent rows must have existed
    when the job first started. The valid request with the lowest ID is accepted for each key; if it arrives late,
    it replaces the previously accepted one.
    """
    schema = TABLES["volume_mounts"]
    with StreamJob(spark, source, target, files_per_batch, poll_seconds) as job:
        accepted = job.table(
            "accepted_mounts",
            f"request_id bigint, {schema.ddl}",
            MOUNT_KEY,
            bucket_by=MOUNT_KEY,
        )
        quarantine = job.table(
            "quarantine",
            f"request_id bigint, {schema.ddl}, verdict string",
            ["request_id"],
        )
        parent_indexes = _index_parents(job)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            verdicts = materialize(
                _validate_mounts(batch_df.distinct(), parent_indexes)
            )
            valid = verdicts.filter("verdict IS NULL").drop("verdict")
            candidates = valid.unionByName(
                accepted.read(batch_id, matching=valid.select(*MOUNT_KEY))
            ).distinct()
            min_request_ids = candidates.groupBy(*MOUNT_KEY).agg(
                F.min("request_id").alias("winner")
            )
            with_min_id = materialize(
                lookup_join(candidates, min_request_ids, MOUNT_KEY)
            )
            accepted.commit(batch_id, with_min_id.filter("request_id = winner"))
            duplicates = (
                with_min_id.filter("request_id != winner")
                .drop("winner")
                .withColumn("verdict", lit("duplicate"))
            )
            quarantine.commit(
                batch_id, verdicts.filter("verdict IS NOT NULL").unionByName(duplicates)
            )

        requests = filter_requests(
            "insert", job.feed("write_requests"), "volume_mounts"
        )
        job.for_each_batch(
            "checked_mounts",
            requests.select("request_id", *schema.columns),
            process_batch,
        )
    accepted_verdicts = accepted.read().selectExpr(
        "request_id", "'accepted' AS verdict"
    )
    return accepted_verdicts.unionByName(
        quarantine.read().select("request_id", "verdict")
    )


def stream_release_checks(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Maintain `release_checks` by reconciling each submitted deployment with the services in its request batch.

    The status is 'empty' if there are no services, 'ok' if they match the declared count, and 'miscounted'
    otherwise. Services may arrive before or after the deployment; the check is updated as they arrive.
    """
    release_key = ["batch_id", *DEPLOYMENT_KEY]
    release_ddl = "batch_id bigint, deployment_name string, environment string"
    with StreamJob(spark, source, target, files_per_batch, poll_seconds) as job:
        link_counts = job.table(
            "link_counts",
            f"{release_ddl}, num_linked bigint",
            release_key,
            rising="batch_id",
        )
        ddl = f"request_id bigint, {release_ddl}, declared smallint, num_linked bigint, status string"
        checks = job.table("release_checks", ddl, ["request_id"], rising="batch_id")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_links = batch_df.filter("request_id IS NULL").select(*release_key)
            counts = link_counts.read(batch_id, matching=new_links).union(
                new_links.selectExpr("*", "1L")
            )
            link_counts.commit(
                batch_id,
                counts.groupBy(*release_key).agg(
                    F.sum("num_linked").alias("num_linked")
                ),
            )

            submission_columns = ["request_id", *release_key, "declared"]
            stale_checks = checks.read(batch_id, matching=new_links).select(
                *submission_columns
            )
            pending = (
                batch_df.filter("request_id IS NOT NULL")
                .select(*submission_columns)
                .union(stale_checks)
            )
            joined = lookup_join(
                pending,
                link_counts.read(batch_id + 1, matching=batch_df.select(*release_key)),
                release_key,
                "left",
            )
            status = "CASE WHEN num_linked = 0 THEN 'empty' WHEN num_linked = declared THEN 'ok' ELSE 'miscounted' END"
            checks.commit(
                batch_id,
                joined.fillna({"num_linked": 0}).withColumn("status", expr(status)),
            )

        # Deployments are deduplicated by request and links by service, so null out the other identifier.
        is_link = "table_name = 'deployed_services'"
        requests = (
            filter_requests(
                "insert", job.feed("write_requests"), "deployments", "deployed_services"
            )
            .filter(
                f"NOT {is_link} OR concat(service_name, deployment_name, environment) IS NOT NULL"
            )
            .selectExpr(
                *release_key,
                f"if({is_link}, NULL, request_id) AS request_id",
                f"if({is_link}, service_name, NULL) AS service_name",
                f"{safe_cast_sql('num_services')} AS declared",
            )
            .dropDuplicates([*release_key, "request_id", "service_name"])
        )
        job.for_each_batch("release_checks", requests, process_batch)
    return checks.read().drop("batch_id")


def _index_parents(job: StreamJob) -> list[UpsertTable]:
    """Build lookup indexes for the inventory's containers, volumes, volume locations and mounts."""
    inventory = job.inventory
    index_specs = (
        (
            "containers",
            inventory["containers"].select(*CONTAINER_KEY, "hostname"),
            CONTAINER_KEY,
        ),
        ("volumes", inventory["storage_volumes"].select(*VOLUME_KEY), VOLUME_KEY),
        (
            "locations",
            get_volume_locations(inventory).select(*_LOCATION_KEY),
            _LOCATION_KEY,
        ),
        ("mounts", inventory["volume_mounts"].select(*MOUNT_KEY), MOUNT_KEY),
    )
    return run_concurrently(
        inventory.spark, [partial(job.index, *spec) for spec in index_specs]
    )


def _validate_mounts(
    requests: DataFrame, parent_indexes: Sequence[UpsertTable]
) -> DataFrame:
    """Add a `verdict` column, checking requests against the inventory but not each other. Null means valid."""
    containers, volumes, locations, mounts = parent_indexes
    hosts = containers.read(matching=requests.select(*CONTAINER_KEY))
    df = with_hosts = materialize(lookup_join(requests, hosts, CONTAINER_KEY, "left"))
    lookups = (
        (volumes, VOLUME_KEY, "known_volume"),
        (locations, _LOCATION_KEY, "on_node"),
        (mounts, MOUNT_KEY, "is_stored"),
    )
    for index, join_key, flag_column in lookups:
        df = with_match_flag(
            df,
            index.read(matching=with_hosts.select(*join_key)),
            join_key,
            flag_column,
            unique=True,
        )
    return df.selectExpr(
        *requests.columns,
        f"""CASE WHEN {first_failed_rule_sql(build_table_checks("volume_mounts"))} IS NOT NULL THEN 'invalid'
                 WHEN hostname IS NULL THEN 'unknown_container'
                 WHEN NOT known_volume THEN 'unknown_volume'
                 WHEN kind != 'global' AND NOT on_node THEN 'misplaced'
                 WHEN is_stored THEN 'duplicate' END AS verdict""",
    )
