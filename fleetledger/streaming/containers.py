"""Incrementally update the containers table and replica counters from the change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from fleetledger.operators.joins import with_match_flag, with_totals
from fleetledger.schema import CONTAINER_KEY
from fleetledger.sources.feeds import compute_net_changes, filter_invalid_changes
from fleetledger.sources.inventory import Source
from fleetledger.sources.scratch import materialize
from fleetledger.streaming.runner import FILES_PER_BATCH, StreamJob

CONTAINER_DDL = "container_name string, service_name string"


def stream_container_state(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Maintain the `containers` table, initialized from the inventory. Invalid changes go to `quarantine`.

    Changes are applied in event order, so a late-arriving change never restores a deleted container.
    """
    with StreamJob(spark, source, target, files_per_batch, poll_seconds) as job:
        ddl = f"{CONTAINER_DDL}, state string, hostname string, last_change_id bigint"
        containers = job.table(
            "containers", ddl, CONTAINER_KEY, bucket_by=CONTAINER_KEY
        )
        containers.initialize(
            job.inventory["containers"].selectExpr(
                "*", "bigint(NULL) AS last_change_id"
            )
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            initial = containers.read(
                before_batch=0, matching=batch_df.select(*CONTAINER_KEY)
            ).drop("last_change_id")
            upserts = batch_df.filter("present").join(
                initial, list(CONTAINER_KEY), "left"
            )
            upserts = upserts.withColumns(
                {c: coalesce(f"new_{c}", c) for c in ("state", "hostname")}
            )
            containers.commit(batch_id, upserts, deletes=batch_df.filter("NOT present"))

        changes = job.feed("container_changes")
        job.for_each_batch("containers", compute_net_changes(changes), process_batch)
        job.append("quarantine", filter_invalid_changes(changes))
    return containers.read()


def stream_replica_counts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Maintain the `replica_counts` table for every inventory service as containers are created and deleted.

    A counter is updated only when a container's existence changes, so creating an existing container or deleting
    a missing one is a no-op, and no service is ever recounted.
    """
    with StreamJob(spark, source, target, files_per_batch, poll_seconds) as job:
        initial_containers = job.inventory["containers"]
        services = job.inventory["services"]
        existing = job.table(
            "existing_containers", CONTAINER_DDL, CONTAINER_KEY, bucket_by=CONTAINER_KEY
        )
        existing.initialize(initial_containers)
        ddl = "service_name string, num_before bigint, num_after bigint, replica_counter bigint"
        counters = job.table(
            "replica_counts", ddl, ["service_name"], bucket_by=["service_name"]
        )
        counters.initialize(
            with_totals(
                services,
                "service_name",
                initial_containers.groupBy("service_name").count(),
            ).selectExpr(
                "service_name",
                "count AS num_before",
                "count AS num_after",
                "bigint(num_replicas) AS replica_counter",
            )
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            previous = existing.read(batch_id, matching=batch_df.select(*CONTAINER_KEY))
            changes = materialize(
                with_match_flag(
                    batch_df, previous, CONTAINER_KEY, "was", unique=True
                ).filter("present != was")
            )
            existing.commit(
                batch_id,
                changes.filter("present"),
                deletes=changes.filter("NOT present"),
            )
            deltas = changes.groupBy("service_name").agg(
                expr("sum(if(present, 1, -1)) AS move")
            )
            to_update = counters.read(
                batch_id, matching=changes.select("service_name")
            ).join(deltas, "service_name")
            updates = {
                column: col(column) + col("move")
                for column in ("num_after", "replica_counter")
            }
            counters.commit(batch_id, to_update.withColumns(updates))

        presence = compute_net_changes(job.feed("container_changes")).select(
            *CONTAINER_KEY, "present"
        )
        job.for_each_batch("replica_counts", presence, process_batch)
    return counters.read()
