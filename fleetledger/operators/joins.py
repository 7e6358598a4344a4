"""Skew-tolerant joins that stay parallel when one key accounts for a large share of the rows.

None of them adds a broadcast hint to its inputs. Spark broadcasts a side only if its size is under the session's
threshold, and shuffles otherwise. Only the bounded-size Bloom filter (see `prefilter_by_keys`) is always broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fleetledger.operators.frames import shuffle_partitions
from fleetledger.sources import folders
from fleetledger.sources.scratch import materialize

Keys = str | Sequence[str]

# Rows per side in each `tiled_join` tile, which limits a tile's output to about a million rows.
TILE_ROWS = 1000
# Hashes don't compress, so `lookup_join` shuffles only these low bits with each row.
ROUTE_MASK = 2**16 - 1
# Maximum Bloom filter size: block count and 64-bit words per block (16 MB in total). Empty blocks aren't stored.
FILTER_BLOCKS, BLOCK_WORDS = 2**18, 8


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Keys,
    how: str = "inner",
    *,
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` with one row per key, allowing hot keys to be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle
    and the next operator doesn't rely on the join's partitioning. A plain join doesn't qualify when it is
    adjacent to an aggregation or another join on the same key. Adding the key's hash to the join key gives the
    join its own partitioning, so skew handling always applies. It also lets the sort compare integers first.

    Rows with a null in the join key never match, so they can go to any partition. If a left join has many of
    them, set `spread_nulls_by` to a column to salt them with, which prevents that skew up front.
    """
    keys = _as_list(keys)
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"Join keys must have one type on both sides: {', '.join(mismatched)}"
        )
    route_hash = key_hash = f"xxhash64({', '.join(keys)})"
    if spread_nulls_by:
        has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
        route_hash = f"if({has_null_key}, xxhash64({spread_nulls_by}), {key_hash})"
    rows = rows.selectExpr("*", f"{route_hash} & {ROUTE_MASK} AS _route")
    table = table.selectExpr("*", f"{key_hash} & {ROUTE_MASK} AS _route")
    return rows.join(table, ["_route", *keys], how).drop("_route")


def with_match_flag(
    rows: DataFrame,
    other: DataFrame,
    keys: Keys,
    name: str,
    *,
    unique: bool = False,
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Add a boolean column `name` indicating whether the row's key exists in `other`.

    Set `unique` to skip deduplication when `other` already has one row per key.
    """
    flagged_keys = _select_distinct_keys(other, keys, unique).selectExpr(
        "*", f"true AS {name}"
    )
    joined = lookup_join(
        rows, flagged_keys, keys, "left", spread_nulls_by=spread_nulls_by
    )
    return joined.withColumn(name, expr(f"{name} IS NOT NULL"))


def filter_matched(
    rows: DataFrame, other: DataFrame, keys: Keys, *, unique: bool = False
) -> DataFrame:
    """Return the rows whose key exists in `other`. Unlike in a semi join, either side can be broadcast."""
    return lookup_join(rows, _select_distinct_keys(other, keys, unique), keys)


def filter_unmatched(
    rows: DataFrame, other: DataFrame, keys: Keys, *, unique: bool = False
) -> DataFrame:
    """Return the rows whose key is not in `other`. Unlike an anti join, this isn't repeated for each union input."""
    return (
        with_match_flag(rows, other, keys, "_present", unique=unique)
        .filter("NOT _present")
        .drop("_present")
    )


def prefilter_by_keys(rows: DataFrame, few: DataFrame, keys: Keys) -> DataFrame:
    """Prefilter `rows` with a Bloom filter on the keys of `few`, so that a later exact join shuffles less.

    All matching rows are kept, along with false positives that increase with the number of keys in `few`. Nothing
    is filtered if `few` is small enough to broadcast. Building the filter reads `few` again, so it should be
    materialized. The exact join must not be a semi or anti join, which the optimizer would push below the filter.
    """
    return (
        _split_by_bloom_filter(rows, few, keys)[0]
        if _too_large_to_broadcast(few)
        else rows
    )


def among(
    rows: DataFrame, few: DataFrame, keys: Keys, *, unique: bool = False
) -> DataFrame:
    """Semi join `rows` to the materialized keys in `few`, shuffling only the rows that are likely to match."""
    if not _too_large_to_broadcast(few):
        return rows.join(few, _as_list(keys), "semi")
    return filter_matched(
        _split_by_bloom_filter(rows, few, keys)[0], few, keys, unique=unique
    )


def without(rows: DataFrame, few: DataFrame, keys: Keys) -> DataFrame:
    """Anti join `rows` to `few`, with the same prefiltering as `among`. Both sides are read twice."""
    if not _too_large_to_broadcast(few):
        return rows.join(few, _as_list(keys), "anti")
    candidates, unmatched = _split_by_bloom_filter(rows, few, keys)
    # No need to deduplicate `few`: duplicate keys only multiply rows that are filtered out.
    return filter_unmatched(candidates, few, keys, unique=True).unionByName(unmatched)


def find_missing_keys(rows: DataFrame, other: DataFrame, keys: Keys) -> DataFrame:
    """Return the non-null keys in `rows` that are missing from `other`. Each task shuffles a key only once."""
    keys = _as_list(keys)
    tagged = (
        rows.selectExpr(*keys, "false AS _present")
        .dropna()
        .union(other.selectExpr(*keys, "true"))
    )
    return (
        tagged.groupBy(*keys)
        .agg(expr("bool_or(_present) AS _present"))
        .filter("NOT _present")
        .drop("_present")
    )


def sparse_lookup(rows: DataFrame, few: DataFrame, keys: Keys) -> DataFrame:
    """Run a left `lookup_join` in which most rows have no match and skip the shuffle. Both sides are read twice."""
    if not _too_large_to_broadcast(few):
        return lookup_join(rows, few, keys, "left")
    candidates, unmatched = _split_by_bloom_filter(rows, few, keys)
    return lookup_join(candidates, few, keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def with_totals(rows: DataFrame, keys: Keys, *totals: DataFrame) -> DataFrame:
    """Left join per-key totals to `rows`, filling missing totals with 0. All inputs must have one row per key."""
    keys = _as_list(keys)
    for table in totals:
        rows = rows.join(table, keys, "left")
    return rows.fillna(
        0,
        [column for table in totals for column in table.columns if column not in keys],
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Keys, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, splitting hot keys across tasks.

    Such a join can produce a huge output from small inputs, which AQE cannot detect. Rows are therefore
    counted per key first, and each hot key's matches are split into a grid of tiles handled by
    different tasks. Each input is evaluated twice; materialize it if that is expensive.
    """
    keys = _as_list(keys)
    tagged_keys = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    grid_sizes = materialize(
        tagged_keys.groupBy(*keys)
        .agg(
            expr(f"greatest(1, ceil(count_if(_is_left) / {tile_rows})) AS _rows"),
            expr(
                f"greatest(1, ceil(count_if(NOT _is_left) / {tile_rows})) AS _columns"
            ),
        )
        .filter("_rows > 1 OR _columns > 1")
    )
    if not grid_sizes.isEmpty():
        left = _replicate_to_tiles(left, grid_sizes, keys, own="_row", other="_column")
        right = _replicate_to_tiles(
            right, grid_sizes, keys, own="_column", other="_row"
        )
        keys = [*keys, "_row", "_column"]
    # An explicit partition count stops AQE from coalescing tiles based on their small input size.
    num_partitions = shuffle_partitions(left)
    left = left.repartition(num_partitions, *keys)
    right = right.repartition(num_partitions, *keys)
    return left.join(right, keys).drop("_row", "_column")


def _replicate_to_tiles(
    rows: DataFrame, grid_sizes: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Salt each row on the `own` axis of its key's grid and replicate it along the `other` axis."""
    return lookup_join(rows, grid_sizes, keys, "left").selectExpr(
        *rows.columns,
        f"pmod(xxhash64({', '.join(rows.columns)}), coalesce({own}s, 1)) AS {own}",
        f"explode(sequence(0L, coalesce({other}s, 1) - 1)) AS {other}",
    )


def _split_by_bloom_filter(
    rows: DataFrame, few: DataFrame, keys: Keys
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches using a Bloom filter on `few` (two bits per key)."""
    key_hash = f"xxhash64({', '.join(_as_list(keys))})"
    block = f"pmod({key_hash} >> 32, {FILTER_BLOCKS}) AS _block"
    word = f"int(pmod({key_hash} >> 12, {BLOCK_WORDS}))"
    bitmask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(({key_hash} >> 6) & 63)))"
    word_aggs = ", ".join(
        f"bit_or(if(word = {index}, bits, 0L))" for index in range(BLOCK_WORDS)
    )
    key_bits = few.selectExpr(block, f"{word} AS word", f"{bitmask} AS bits")
    bloom_filter = key_bits.groupBy("_block").agg(expr(f"array({word_aggs}) AS _words"))
    probed = rows.selectExpr("*", block).join(broadcast(bloom_filter), "_block", "left")
    might_match = expr(f"(~coalesce(_words[{word}], 0L) & {bitmask}) = 0")
    return probed.filter(might_match).drop("_block", "_words"), probed.filter(
        ~might_match
    ).drop("_block", "_words")


def _too_large_to_broadcast(rows: DataFrame) -> bool:
    """Check the input file size against the broadcast threshold, doubling it as Spark's estimate can be that high."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", threshold.strip().lower()).groups()
    threshold_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    file_sizes = (folders.size(rows.sparkSession, file) for file in rows.inputFiles())
    return any(2 * total > threshold_bytes for total in accumulate(file_sizes))


def _select_distinct_keys(rows: DataFrame, keys: Keys, unique: bool) -> DataFrame:
    keys_df = rows.selectExpr(*_as_list(keys))
    return keys_df if unique else keys_df.distinct()


def _as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
