"""Monitor the change stream for invalid placements, churn, crash loops and slow starts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lit,
    sequence,
    unix_micros,
    when,
    window,
)

from fleetledger.functions.times import time_bucket
from fleetledger.operators.joins import lookup_join
from fleetledger.schema import CONTAINER_KEY
from fleetledger.sources.feeds import filter_valid_changes
from fleetledger.sources.inventory import Source
from fleetledger.sources.scratch import materialize
from fleetledger.streaming.containers import CONTAINER_DDL
from fleetledger.streaming.runner import FILES_PER_BATCH, StreamJob

LATE_AFTER_SECONDS = 600
BURST_GAP_SECONDS = 600
MIN_BURST_DEATHS = 3
START_DEADLINE_SECONDS = 300


def stream_placement_alerts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Append to `alerts` whenever a container is created or runs on a node that is unknown or not ready."""
    with StreamJob(spark, source, target, files_per_batch, poll_seconds) as job:
        ddl = (
            f"change_id bigint, changed_at timestamp, {CONTAINER_DDL}, hostname string, "
            "reason string, node_state string, admin_username string"
        )
        alerts = job.table("alerts", ddl, ["change_id"], rising="change_id")
        nodes = job.inventory["nodes"].selectExpr(
            "hostname", "state AS node_state", "admin_username"
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_alerts = (
                lookup_join(batch_df, nodes, "hostname", "left")
                .filter("node_state IS DISTINCT FROM 'Ready'")
                .selectExpr(
                    "*", "if(node_state IS NULL, 'unknown_node', 'not_ready') AS reason"
                )
                .distinct()
            )
            existing_alerts = alerts.read(
                batch_id, matching=batch_df.select("change_id")
            )
            alerts.commit(
                batch_id, batch_alerts.join(existing_alerts, "change_id", "anti")
            )

        placements = job.feed("container_changes").filter(
            "op IN ('create', 'update') AND state IN ('created', 'running') AND hostname IS NOT NULL"
        )
        job.for_each_batch(
            "alerts",
            placements.select("change_id", "changed_at", *CONTAINER_KEY, "hostname"),
            process_batch,
        )
    return alerts.read()


def stream_hourly_churn(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Maintain `hourly_churn`: counts of creations, deletions, deaths and late changes per service and UTC hour."""
    metrics = {
        "num_changes": "true",
        "num_created": "op = 'create'",
        "num_deleted": "op = 'delete'",
        "num_died": "op = 'update' AND state = 'dead'",
        "num_late": f"logged_at > changed_at + INTERVAL {LATE_AFTER_SECONDS} SECONDS",
    }
    with StreamJob(spark, source, target, files_per_batch, poll_seconds) as job:
        ddl = f"service_name string, hour_start timestamp, {', '.join(f'{name} bigint' for name in metrics)}"
        churn = job.table("hourly_churn", ddl, ["service_name", "hour_start"])
        counts = (
            filter_valid_changes(job.feed("container_changes"))
            .dropDuplicates(["change_id"])
            .groupBy("service_name", window("changed_at", "1 hour"))
            .agg(
                *(
                    count_if(expr(condition)).alias(name)
                    for name, condition in metrics.items()
                )
            )
            .selectExpr("service_name", "window.start AS hour_start", *metrics)
        )
        job.for_each_batch(
            "hourly_churn",
            counts,
            lambda batch_df, batch_id: churn.commit(batch_id, batch_df),
        )
    return churn.read()


def stream_crash_loops(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Maintain `bursts`: sessions of three or more deaths of one container, with gaps of at most ten minutes.

    Deaths are pre-aggregated into ten-minute slots, within which no gap can exceed the limit. The slots are
    then sessionized, so the work per container is bounded by the time range rather than the event count. A late
    event can extend a burst or merge two, in which case the stale rows are replaced.
    """
    summary_ddl = "first_death_at timestamp, last_death_at timestamp, num_deaths bigint"
    burst_key = [*CONTAINER_KEY, "first_death_at"]
    with StreamJob(spark, source, target, files_per_batch, poll_seconds) as job:
        ddl = f"{CONTAINER_DDL}, slot bigint, {summary_ddl}"
        slots = job.table(
            "death_slots", ddl, [*CONTAINER_KEY, "slot"], bucket_by=CONTAINER_KEY
        )
        bursts = job.table(
            "bursts",
            f"{CONTAINER_DDL}, {summary_ddl}",
            burst_key,
            bucket_by=CONTAINER_KEY,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            slots.commit(batch_id, batch_df)
            affected_keys = batch_df.select(*CONTAINER_KEY)
            current_bursts = materialize(
                _sessionize_bursts(slots.read(batch_id + 1, matching=affected_keys))
            )
            previous_bursts = bursts.read(batch_id, matching=affected_keys)
            upserts = current_bursts.join(
                previous_bursts, current_bursts.columns, "anti"
            )
            bursts.commit(
                batch_id,
                upserts,
                deletes=previous_bursts.join(current_bursts, burst_key, "anti"),
            )

        deaths_per_slot = (
            filter_valid_changes(job.feed("container_changes"))
            .filter("op = 'update' AND state = 'dead'")
            .dropDuplicates(["change_id"])
            .groupBy(
                *CONTAINER_KEY,
                time_bucket("changed_at", BURST_GAP_SECONDS).alias("slot"),
            )
            .agg(*_burst_aggregates(col("changed_at"), col("changed_at"), lit(1)))
        )
        job.for_each_batch("bursts", deaths_per_slot, process_batch)
    return bursts.read()


def stream_start_delays(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Maintain `start_delays`: each create event matched to the container's first start in the next five minutes.

    A create event is emitted immediately, even without a start, and updated when its first start or an earlier
    one arrives. A micro-batch recomputes only the five-minute slots of each container that it can affect.
    """
    slot_key = [*CONTAINER_KEY, "slot"]
    with StreamJob(spark, source, target, files_per_batch, poll_seconds) as job:
        ddl = f"change_id bigint, {CONTAINER_DDL}, slot bigint, changed_at timestamp, is_start boolean"
        events = job.table(
            "lifecycle_events", ddl, ["change_id", "slot"], rising="slot"
        )
        ddl = f"change_id bigint, {CONTAINER_DDL}, created_at timestamp, started_at timestamp, delay_micros bigint"
        delays = job.table("start_delays", ddl, ["change_id"])

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            events.commit(batch_id, batch_df.distinct())
            delays.commit(
                batch_id,
                _match_first_starts(
                    events.read(batch_id + 1, matching=batch_df.select(*slot_key))
                ),
            )

        # A start can match create events in its own slot or the previous one, so replicate it to both.
        slot = time_bucket("changed_at", START_DEADLINE_SECONDS)
        lifecycle_events = (
            filter_valid_changes(job.feed("container_changes"))
            .filter("op = 'create' OR (op = 'update' AND state = 'running')")
            .selectExpr(
                "change_id", *CONTAINER_KEY, "changed_at", "op = 'update' AS is_start"
            )
            .withColumn(
                "slot", explode(sequence(slot - col("is_start").cast("int"), slot))
            )
        )
        job.for_each_batch("start_delays", lifecycle_events, process_batch)
    return delays.read()


def _burst_aggregates(start: Column, end: Column, deaths: Column) -> list[Column]:
    return [
        F.min(start).alias("first_death_at"),
        F.max(end).alias("last_death_at"),
        F.sum(deaths).alias("num_deaths"),
    ]


def _sessionize_bursts(slots: DataFrame) -> DataFrame:
    container_window = Window.partitionBy(*CONTAINER_KEY).orderBy("slot")
    gap_micros = unix_micros("first_death_at") - unix_micros(
        lag("last_death_at").over(container_window)
    )
    return (
        slots.withColumn("after_pause", gap_micros > BURST_GAP_SECONDS * 1_000_000)
        .withColumn("burst", count_if("after_pause").over(container_window))
        .groupBy(*CONTAINER_KEY, "burst")
        .agg(
            *_burst_aggregates(
                col("first_death_at"), col("last_death_at"), col("num_deaths")
            )
        )
        .filter(col("num_deaths") >= MIN_BURST_DEATHS)
        .drop("burst")
    )


def _match_first_starts(events: DataFrame) -> DataFrame:
    """Match each create event to the next start using a descending window over each slot, avoiding a self-join."""
    desc_window = Window.partitionBy(*CONTAINER_KEY, "slot").orderBy(desc("changed_at"))
    within_deadline = f"delay <= {START_DEADLINE_SECONDS * 1_000_000}"
    return (
        events.withColumn(
            "next_start",
            F.min(when(col("is_start"), col("changed_at"))).over(desc_window),
        )
        .filter("NOT is_start")
        .withColumn("delay", unix_micros("next_start") - unix_micros("changed_at"))
        .selectExpr(
            "change_id",
            *CONTAINER_KEY,
            "changed_at AS created_at",
            f"if({within_deadline}, next_start, NULL) AS started_at",
            f"if({within_deadline}, delay, NULL) AS delay_micros",
        )
    )
