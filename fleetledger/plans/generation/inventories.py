"""Build test inventories by adding synthetic rows to an existing inventory or by sampling it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, shiftrightunsigned, xxhash64

from fleetledger.functions.text import row_key
from fleetledger.operators.frames import (
    union_table_names,
    count_rows_by_table,
    union_all,
)
from fleetledger.operators.joins import filter_matched
from fleetledger.operators.keys import to_row_keys
from fleetledger.parallel import run_concurrently
from fleetledger.plans.generation import rows
from fleetledger.schema import CONTAINER_KEY, SPLIT_TABLES, VOLUME_KEY
from fleetledger.sources.inventory import Inventory, Source, open_inventory
from fleetledger.sources.outputs import Output
from fleetledger.sources.scratch import materialize, released_on_exit, sparing_disk

# Parent tables are generated before child tables. Tables within a stage are independent.
_STAGES = (
    {
        "nodes": rows.generate_nodes,
        "global_volumes": partial(rows.volumes_without_node, "global"),
        "distributed_volumes": partial(rows.volumes_without_node, "distributed"),
    },
    {
        "containers": rows.generate_containers,
        "local_volumes": rows.generate_local_volumes,
        "distributed_allocations": rows.generate_allocations,
    },
    {
        "global_mounts": rows.generate_global_mounts,
        "local_mounts": rows.generate_local_mounts,
        "distributed_mounts": rows.generate_distributed_mounts,
    },
)
_GENERATORS = {
    table: generate for stage in _STAGES for table, generate in stage.items()
}


def seed_inventory(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    seed: int = 0,
    nodes: int | None = None,
    attempts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add random, valid nodes, containers, volumes, allocations and mounts to an inventory.

    Attempt counts are multiples of `nodes`, which defaults to the stored node count; `attempts` overrides them per
    table. New rows can be parents of later ones. Publishes the nine extended tables and `rejected_attempts`,
    and returns the attempt outcomes per table, counted from the written tables.
    """
    stored = open_inventory(spark, source)
    if unknown_tables := (attempts or {}).keys() - _GENERATORS.keys():
        raise ValueError(
            f"No rows are generated for {', '.join(sorted(unknown_tables))}"
        )
    nodes = stored["nodes"].count() if nodes is None else nodes
    attempts = {
        **{table: factor * nodes for table, factor in rows.ATTEMPTS_PER_NODE.items()},
        **(attempts or {}),
    }

    seeded, rejections = stored, []
    with stored.publish(target) as output, sparing_disk(spark), released_on_exit():
        for stage in _STAGES:
            steps = [
                partial(
                    _append_generated_rows, seeded, table, seed, attempts[table], output
                )
                for table in stage
            ]
            for table, (written, rejected) in zip(
                stage, run_concurrently(spark, steps), strict=True
            ):
                seeded = seeded.replace(**{table: written})
                rejections.append(rejected)
        rejected = output.write("rejected_attempts", union_all(rejections))

    counts = count_rows_by_table(
        attempts,
        num_before=union_table_names({table: stored[table] for table in attempts}),
        num_after=union_table_names({table: seeded[table] for table in attempts}),
        num_rejected=rejected,
    )
    when_clauses = " ".join(
        f"WHEN '{table}' THEN {num_attempts:d}L"
        for table, num_attempts in attempts.items()
    )
    return counts.selectExpr(
        "table_name",
        f"CASE table_name {when_clauses} END AS num_attempts",
        "num_after - num_before AS num_inserted",
        "num_attempts - num_inserted - num_rejected AS num_skipped",
        "num_rejected",
    )


def _append_generated_rows(
    inventory: Inventory, table: str, seed: int, attempts: int, output: Output
) -> tuple[DataFrame, DataFrame]:
    """Write `table` with generated rows appended, and return the written table and the rejected attempts."""
    seed = rows.derive_seed(seed, inventory, table)
    with released_on_exit() as retain:
        generated = _GENERATORS[table](
            inventory.spark, inventory, seed=seed, attempts=attempts
        )
        if "status" in generated.columns:
            generated = retain(materialize(generated.filter("status != 'skipped'")))
        else:
            generated = generated.withColumn("status", lit("inserted"))
        inserted = generated.filter("status = 'inserted'").drop("attempt", "status")
        rejected = generated.filter("status = 'rejected'").select(
            lit(table).alias("table_name"),
            "attempt",
            row_key(array(*SPLIT_TABLES[table].key)).alias("row_key"),
            lit("duplicate_key").alias("reason"),
        )
        return output.write(table, inventory[table].unionByName(inserted)), rejected


def sample_inventory(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    seed: int = 0,
    fraction: float = 0.1,
) -> DataFrame:
    """Sample a self-contained inventory: a random fraction of the services and all their dependencies.

    Publishes the sampled rows of the eight tables outside the release history, and returns their keys.
    Sampling introduces no new dangling foreign keys.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be between 0 and 1")
    inventory = open_inventory(spark, source)
    # The predicate reads only the service name, so it can also prefilter containers and mounts before the joins.
    is_sampled = (
        shiftrightunsigned(xxhash64("service_name", lit(f"{seed}/sample")), 11)
        < fraction * 2**53
    )
    sample: dict[str, DataFrame] = {}

    with inventory.publish(target) as output:

        def write_matching_rows(table: str, required_keys: DataFrame) -> None:
            stored = inventory[table]
            candidates = (
                stored.filter(is_sampled)
                if "service_name" in stored.columns
                else stored
            )
            sample[table] = output.write(
                table,
                filter_matched(candidates, required_keys, required_keys.columns).select(
                    stored.columns
                ),
            )

        sample["services"] = output.write(
            "services", inventory["services"].filter(is_sampled)
        )
        write_matching_rows(
            "developers", sample["services"].selectExpr("developer AS username")
        )
        write_matching_rows("containers", sample["services"].select("service_name"))
        write_matching_rows(
            "volume_mounts", sample["containers"].select(*CONTAINER_KEY)
        )
        write_matching_rows(
            "storage_volumes", sample["volume_mounts"].select(*VOLUME_KEY)
        )
        volumes = sample["storage_volumes"]
        write_matching_rows(
            "distributed_allocations",
            volumes.filter("kind = 'distributed'").select("volume_name"),
        )
        hosted_resources = (
            sample["containers"],
            volumes.filter("kind = 'local'"),
            sample["distributed_allocations"],
        )
        write_matching_rows(
            "nodes", union_all(df.select("hostname") for df in hosted_resources)
        )
        write_matching_rows(
            "admins", sample["nodes"].selectExpr("admin_username AS username")
        )

    keys = union_all(to_row_keys(df, table) for table, df in sample.items()).distinct()
    return keys.select("table_name", row_key("key").alias("row_key"))
