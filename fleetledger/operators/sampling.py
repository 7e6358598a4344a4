"""Uniform sampling with replacement from tables too large to collect.

Candidates are given contiguous indices or collected into sorted arrays, which turns sampling into an equi-join. Their
order depends only on their values, so the same `sample_index` selects the same row regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from fleetledger.operators.joins import filter_matched, filter_unmatched, lookup_join
from fleetledger.operators.running import (
    hash_bucket_and_order,
    exclusive_prefix_sum,
    running_sum,
)
from fleetledger.sources.scratch import materialize

# With at least this many parents, rows are joined to chunks of about `ROWS_PER_CHUNK` parents, shuffled only once.
MANY_PARENTS = 100_000
ROWS_PER_CHUNK = 1000
# Maximum number of candidates per group to collect into a single array.
MAX_PACKED_GROUP = 10_000


def sample_parent(df: DataFrame, parents: DataFrame, sample_index: Column) -> DataFrame:
    """Add the columns of the parent selected by `sample_index`, or nulls if `parents` is empty.

    Consecutive indices cycle through all parents before repeating one.
    """
    if (size := parents.count()) >= MANY_PARENTS:
        return _sample_from_chunks(df, parents, size, sample_index)
    indexed, size = exclusive_prefix_sum(
        parents, *hash_bucket_and_order(parents, *parents.columns), lit(1), "_number"
    )
    probes = df.withColumn(
        "_number", pmod(sample_index, lit(max(size, 1))).cast("bigint")
    )
    return lookup_join(probes, indexed, "_number", "left").drop("_number")


def consecutive_sample_indices(name: str, seed: int) -> Column:
    """Build `sample_parent` indices, offset by the `number` column, so rows sharing a `name` get different parents."""
    return shiftrightunsigned(xxhash64(name, lit(seed)), 2) + col("number")


def sample_within_group(
    df: DataFrame, candidates: DataFrame, keys: Sequence[str], sample_index: Column
) -> DataFrame:
    """Add the columns of one sampled candidate matching the row's `keys`. Rows with no candidate are dropped.

    Rows are never joined to every candidate in their group, and large groups are indexed in parallel.
    """
    columns = [column for column in candidates.columns if column not in keys]
    df = df.filter(sample_index.isNotNull())
    group_sizes = candidates.groupBy(*keys).agg(count("*").alias("_size"))
    large_groups = materialize(group_sizes.filter(col("_size") > MAX_PACKED_GROUP))

    def sample_from_arrays(groups: DataFrame) -> DataFrame:
        return _extract_chunk_element(
            lookup_join(df, _collect_chunks(groups, keys, columns), keys),
            pmod(sample_index, F.size("_pack")),
        )

    if large_groups.isEmpty():
        return sample_from_arrays(candidates)
    large_group_df = filter_matched(candidates, large_groups, keys, unique=True)
    indexed = running_sum(
        large_group_df,
        keys,
        *hash_bucket_and_order(large_group_df, *columns),
        lit(1),
        "_number",
    )
    probes = lookup_join(df, large_groups, keys).withColumn(
        "_number", pmod(sample_index, col("_size")) + 1
    )
    sampled = lookup_join(probes, indexed, [*keys, "_number"]).drop("_size", "_number")
    return sampled.unionByName(
        sample_from_arrays(
            filter_unmatched(candidates, large_groups, keys, unique=True)
        )
    )


def _sample_from_chunks(
    df: DataFrame, parents: DataFrame, size: int, sample_index: Column
) -> DataFrame:
    """Sample from chunked parents, using a broadcast lookup table to map each index to its chunk.

    The lookup table stays small: it has a few rows per bucket, and the number of buckets is bounded.
    """
    bucket, _ = hash_bucket_and_order(
        parents, *parents.columns, min_buckets=size // ROWS_PER_CHUNK
    )
    bucketed = parents.withColumn("_range", bucket)
    bucket_sizes = materialize(
        bucketed.groupBy("_range").agg(count("*").alias("_size"))
    )
    offsets, _ = exclusive_prefix_sum(
        bucket_sizes, shiftright("_range", 8), ["_range"], col("_size"), "_first"
    )
    pages_expr = f"explode(sequence(_first DIV {ROWS_PER_CHUNK}, (_first + _size - 1) DIV {ROWS_PER_CHUNK})) AS _page"
    parent_index = pmod(sample_index, lit(size)).cast("bigint")
    index_in_chunk = parent_index - col("_first")
    probes = (
        df.withColumn("_page", floor(parent_index / ROWS_PER_CHUNK))
        .join(broadcast(offsets.selectExpr("*", pages_expr)), "_page")
        .filter((index_in_chunk >= 0) & (index_in_chunk < col("_size")))
        .select(*df.columns, "_range", index_in_chunk.alias("_place"))
        .unionByName(df.filter(sample_index.isNull()), allowMissingColumns=True)
    )
    joined = probes.join(
        _collect_chunks(bucketed, ["_range"], parents.columns), "_range", "left"
    )
    return _extract_chunk_element(joined, col("_place")).drop("_range", "_place")


def _collect_chunks(
    candidates: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collect the candidates' `columns` into one `_pack` array per key, sorted as in `hash_bucket_and_order`."""
    fields = ", ".join(columns)
    chunk_expr = f"sort_array(collect_list(struct(xxhash64({fields}), struct({fields}) AS value))).value AS _pack"
    return candidates.repartition(*keys).groupBy(*keys).agg(expr(chunk_expr))


def _extract_chunk_element(df: DataFrame, place: Column) -> DataFrame:
    return (
        df.withColumn("_pack", get("_pack", place.cast("int")))
        .select("*", "_pack.*")
        .drop("_pack")
    )
