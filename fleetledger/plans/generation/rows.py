"""Generate random, valid rows for the infrastructure tables.

Every job returns one row per attempt. Parents are sampled uniformly, with replacement, from the stored rows.
`attempts` defaults to a multiple of the stored node count (`ATTEMPTS_PER_NODE`).

Attempts that can fail have a `status`: 'skipped' if there was no candidate to sample, 'rejected' if the key
duplicates a stored row or an earlier attempt, and otherwise 'inserted'. Failed attempts are not retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when, xxhash64

from fleetledger.functions.draws import RandomDraws
from fleetledger.functions.text import set_fingerprint
from fleetledger.operators.frames import union_all
from fleetledger.operators.joins import among, prefilter_by_keys, sparse_lookup
from fleetledger.operators.sampling import sample_parent, sample_within_group
from fleetledger.schema import ALLOCATION_KEY, CONTAINER_KEY, VOLUME_KINDS, SPLIT_TABLES
from fleetledger.sources.inventory import Inventory, Source, open_inventory
from fleetledger.sources.scratch import materialize

ATTEMPTS_PER_NODE = {
    "nodes": 1,
    "containers": 10,
    "local_volumes": 10,
    "global_volumes": 10,
    "distributed_volumes": 100,
    "distributed_allocations": 10,
    "global_mounts": 10,
    "local_mounts": 10,
    "distributed_mounts": 100,
}
ATTEMPTS_PER_TASK = 2_000_000

# Candidate values for generated columns.
NODE_STATES = ("Ready", "Down", "Drain")
CONTAINER_STATES = ("running", "created", "paused", "dead")
PERMISSIONS = ("r--", "rwx", "-w-", "--x", "rw-", "-wx")
SIZE_RANGE_KB = (1_000, 10_000_000)
PLATFORMS = ("Linux x86_64", "Linux aarch64", "Linux i686", "Linux riscv64")
HOST_ROLES = ("app", "calc", "edge", "store")


def generate_nodes(
    spark: SparkSession, source: Source, *, seed: int = 0, attempts: int | None = None
) -> DataFrame:
    """Generate random nodes with unused hostnames and existing admins. Returns no rows if there are no admins."""
    inventory = open_inventory(spark, source)
    draws = RandomDraws(derive_seed(seed, inventory, "nodes"), "nodes")
    df = _generate_attempts(inventory, "nodes", attempts).select(
        "attempt",
        concat(
            draws.choice("role", HOST_ROLES),
            lit("-"),
            draws.token("name"),
            lit(".example"),
        ).alias("hostname"),
        draws.ipv4("address").alias("ip_address"),
        draws.choice("state", NODE_STATES).alias("state"),
        draws.choice("os", PLATFORMS).alias("os"),
    )
    admins = inventory["admins"].selectExpr("username AS admin_username")
    return sample_parent(df, admins, draws.bits("admin")).dropna(
        subset="admin_username"
    )


def generate_containers(
    spark: SparkSession, source: Source, *, seed: int = 0, attempts: int | None = None
) -> DataFrame:
    """Generate random containers for existing services and nodes. Returns no rows if either table is empty."""
    inventory = open_inventory(spark, source)
    draws = RandomDraws(seed, "containers")
    df = _generate_attempts(inventory, "containers", attempts)
    df = _with_sampled_parent(
        _with_sampled_parent(df, inventory, "nodes", draws),
        inventory,
        "services",
        draws,
    )
    return df.dropna().select(
        "attempt",
        draws.uuid("name").alias("container_name"),
        draws.choice("state", CONTAINER_STATES).alias("state"),
        "hostname",
        "service_name",
    )


def generate_local_volumes(
    spark: SparkSession, source: Source, *, seed: int = 0, attempts: int | None = None
) -> DataFrame:
    """Generate random local volumes, each on an existing node."""
    inventory = open_inventory(spark, source)
    draws = RandomDraws(seed, "local_volumes")
    df = _with_sampled_parent(
        _generate_attempts(inventory, "local_volumes", attempts),
        inventory,
        "nodes",
        draws,
    )
    return _build_volume_rows(df.dropna(), draws)


def volumes_without_node(
    kind: str,
    spark: SparkSession,
    source: Source,
    *,
    seed: int = 0,
    attempts: int | None = None,
) -> DataFrame:
    """Generate global volumes with random server addresses, or distributed volumes with no allocations yet."""
    draws = RandomDraws(seed, f"{kind}_volumes")
    df = _generate_attempts(open_inventory(spark, source), f"{kind}_volumes", attempts)
    return _build_volume_rows(
        df.withColumn("server_ip", draws.ipv4("server")) if kind == "global" else df,
        draws,
    )


def generate_volumes(
    spark: SparkSession,
    source: Source,
    *,
    seed: int = 0,
    local_attempts: int | None = None,
    global_attempts: int | None = None,
    distributed_attempts: int | None = None,
) -> DataFrame:
    """Generate random volumes of all three kinds. Attempts are numbered within each kind."""
    inventory = open_inventory(spark, source)
    volume_dfs = (
        generate_local_volumes(spark, inventory, seed=seed, attempts=local_attempts),
        volumes_without_node(
            "global", spark, inventory, seed=seed, attempts=global_attempts
        ),
        volumes_without_node(
            "distributed", spark, inventory, seed=seed, attempts=distributed_attempts
        ),
    )
    return union_all(
        df.selectExpr(f"'{kind}' AS kind", "*")
        for kind, df in zip(VOLUME_KINDS, volume_dfs, strict=True)
    )


def generate_allocations(
    spark: SparkSession, source: Source, *, seed: int = 0, attempts: int | None = None
) -> DataFrame:
    """Generate random allocations of existing distributed volumes to existing nodes."""
    inventory = open_inventory(spark, source)
    draws = RandomDraws(seed, "distributed_allocations")
    attempt_ids = _generate_attempts(inventory, "distributed_allocations", attempts)
    candidates = _with_sampled_parent(
        _with_sampled_parent(attempt_ids, inventory, "nodes", draws),
        inventory,
        "distributed_volumes",
        draws,
    )
    return _with_status(
        attempt_ids, candidates, inventory["distributed_allocations"], ALLOCATION_KEY
    )


def generate_global_mounts(
    spark: SparkSession, source: Source, *, seed: int = 0, attempts: int | None = None
) -> DataFrame:
    """Generate random mounts of global volumes on any container."""
    inventory = open_inventory(spark, source)
    draws = RandomDraws(seed, "global_mounts")
    attempt_ids = _generate_attempts(inventory, "global_mounts", attempts)
    candidates = _with_sampled_parent(
        _with_sampled_parent(attempt_ids, inventory, "global_volumes", draws),
        inventory,
        "containers",
        draws,
    )
    return _build_mount_rows(attempt_ids, candidates, inventory["global_mounts"], draws)


def generate_local_mounts(
    spark: SparkSession, source: Source, *, seed: int = 0, attempts: int | None = None
) -> DataFrame:
    """Generate random mounts of local volumes, each on a container co-located with the volume."""
    inventory = open_inventory(spark, source)
    draws = RandomDraws(seed, "local_mounts")
    attempt_ids = _generate_attempts(inventory, "local_mounts", attempts)
    volumes = sample_parent(
        attempt_ids,
        inventory["local_volumes"].select("volume_name", "hostname"),
        draws.bits("volume"),
    )
    return _build_mount_rows(
        attempt_ids,
        _with_container_on_host(volumes, inventory, draws),
        inventory["local_mounts"],
        draws,
    )


def generate_distributed_mounts(
    spark: SparkSession, source: Source, *, seed: int = 0, attempts: int | None = None
) -> DataFrame:
    """Generate random mounts of distributed volumes, each on a container whose node has the volume allocated."""
    inventory = open_inventory(spark, source)
    draws = RandomDraws(seed, "distributed_mounts")
    attempt_ids = _generate_attempts(inventory, "distributed_mounts", attempts)
    allocations = inventory["distributed_allocations"]
    volumes = prefilter_by_keys(
        _with_sampled_parent(attempt_ids, inventory, "distributed_volumes", draws),
        allocations,
        "volume_name",
    )
    sampled_allocations = sample_within_group(
        volumes, allocations, ["volume_name"], draws.bits("copy")
    )
    return _build_mount_rows(
        attempt_ids,
        _with_container_on_host(sampled_allocations, inventory, draws),
        inventory["distributed_mounts"],
        draws,
    )


def derive_seed(seed: int, inventory: Inventory, table: str) -> int:
    """Mix a fingerprint of the keys in `table` into `seed`, so that rerunning on the output generates new names."""
    fingerprint = (
        inventory[table].agg(set_fingerprint(*SPLIT_TABLES[table].key)).first()[0]
    )
    return seed + (fingerprint.low or 0)


def _generate_attempts(
    inventory: Inventory, table: str, attempts: int | None
) -> DataFrame:
    if attempts is None:
        attempts = ATTEMPTS_PER_NODE[table] * inventory["nodes"].count()
    if attempts < 0:
        raise ValueError(f"The number of attempts for {table} can't be negative")
    spark = inventory.spark
    num_partitions = max(
        spark.sparkContext.defaultParallelism, attempts // ATTEMPTS_PER_TASK
    )
    return spark.range(attempts, numPartitions=num_partitions).toDF("attempt")


def _with_sampled_parent(
    df: DataFrame, inventory: Inventory, table: str, draws: RandomDraws
) -> DataFrame:
    return sample_parent(
        df, inventory[table].select(*SPLIT_TABLES[table].key), draws.bits(table)
    )


def _with_container_on_host(
    df: DataFrame, inventory: Inventory, draws: RandomDraws
) -> DataFrame:
    containers = inventory["containers"].select("hostname", *CONTAINER_KEY)
    return sample_within_group(df, containers, ["hostname"], draws.bits("containers"))


def _build_volume_rows(df: DataFrame, draws: RandomDraws) -> DataFrame:
    return df.select(
        "attempt",
        draws.uuid("name").alias("volume_name"),
        draws.integer("size", *SIZE_RANGE_KB).alias("size_kb"),
        draws.file_path("path").alias("physical_path"),
        *df.drop("attempt").columns,
    )


def _build_mount_rows(
    attempt_ids: DataFrame, candidates: DataFrame, stored: DataFrame, draws: RandomDraws
) -> DataFrame:
    key_columns = (*CONTAINER_KEY, "volume_name")
    has_complete_key = col("status") != "skipped"
    return _with_status(attempt_ids, candidates, stored, key_columns).select(
        "attempt",
        *key_columns,
        when(has_complete_key, draws.file_path("path")).alias("mount_path"),
        when(has_complete_key, draws.choice("permissions", PERMISSIONS)).alias(
            "permissions"
        ),
        "status",
    )


def _with_status(
    attempt_ids: DataFrame,
    candidates: DataFrame,
    stored: DataFrame,
    key_columns: Sequence[str],
) -> DataFrame:
    """Return every attempt with its `status`. Attempts without a complete key in `candidates` are 'skipped'."""
    candidates = materialize(candidates.select("attempt", *key_columns).dropna())
    # Stored rows get attempt -1 so that they take precedence. Only keys with a duplicate hash are compared in full.
    hashed_keys = candidates.union(stored.selectExpr("-1L", *key_columns)).withColumn(
        "code", xxhash64(*key_columns)
    )
    duplicate_hashes = materialize(
        hashed_keys.groupBy("code").count().filter("count > 1").select("code")
    )
    duplicate_keys = materialize(
        among(hashed_keys, duplicate_hashes, "code", unique=True)
        .groupBy(*key_columns)
        .agg(F.min("attempt").alias("first"), F.max("attempt").alias("last"))
        .filter("first < last")
    )
    classified = sparse_lookup(candidates, duplicate_keys, key_columns).selectExpr(
        "attempt", *key_columns, "if(attempt > first, 'rejected', 'inserted') AS status"
    )
    return union_all(
        [
            classified,
            attempt_ids.join(candidates, "attempt", "anti").selectExpr(
                "attempt", "'skipped' AS status"
            ),
        ]
    )
