"""Exact set overlap and similarity joins using prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

Sets are given as (`owner`, `item`) rows, which may contain duplicates, and are never collected into arrays. Items
are globally ordered by ascending frequency. Two sets with enough overlap must share an item in their prefixes, so
only prefix items generate candidate pairs. Frequent items, which would pair nearly all sets, are only looked up.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    lit,
    log2,
    row_number,
    struct,
    when,
)

from fleetledger.functions.text import set_fingerprint
from fleetledger.operators.joins import (
    with_match_flag,
    filter_matched,
    lookup_join,
    tiled_join,
)
from fleetledger.operators.running import hash_bucket_and_order, running_sum
from fleetledger.sources.scratch import materialize


def find_overlapping_pairs(df: DataFrame, min_shared: int) -> DataFrame:
    """Return the pairs `owner_a` < `owner_b` that have at least `min_shared` items in common.

    Each pair includes the intersection size `shared` and the set sizes `size_a` and `size_b`.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    df = materialize(_with_item_frequency(df.distinct()))
    entries = df.selectExpr("owner", "struct(frequency, item) AS entry")
    # Spark also applies the row_number limit before the shuffle, so even a huge set shuffles only a few rows.
    rank = row_number().over(Window.partitionBy("owner").orderBy(desc("entry")))
    set_stats = materialize(
        entries.withColumn("place", rank)
        .filter(col("place") <= min_shared)
        .groupBy("owner")
        .agg(
            F.min("entry").alias("prefix_end"),
            collect_list(when(col("place") < min_shared, col("entry.item"))).alias(
                "popular"
            ),
        )
        .join(df.groupBy("owner").agg(count("*").alias("size")), "owner")
        .filter(col("size") >= min_shared)
    )
    prefixes = (
        lookup_join(entries.filter("entry.frequency > 1"), set_stats, "owner")
        .filter("entry <= prefix_end")
        .select("entry.item", "owner")
    )
    pairs = (
        tiled_join(
            prefixes.toDF("item", "owner_a"), prefixes.toDF("item", "owner_b"), "item"
        )
        .filter("owner_a < owner_b")
        .groupBy("owner_a", "owner_b")
        .agg(count("*").alias("shared_in_prefixes"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            set_stats.toDF(*(f"{c}_{side}" for c in set_stats.columns)),
            f"owner_{side}",
        )

    # Any remaining shared item must be among the most frequent items of the set whose prefix ends first.
    pair_columns = ["owner_a", "owner_b", "size_a", "size_b", "shared_in_prefixes"]
    probes = pairs.selectExpr(
        *pair_columns,
        "if(prefix_end_a <= prefix_end_b, owner_b, owner_a) AS owner",
        "explode_outer(if(prefix_end_a <= prefix_end_b, popular_a, popular_b)) AS item",
    )
    return (
        with_match_flag(probes, df, ["owner", "item"], "found", unique=True)
        .groupBy(*pair_columns)
        .agg(expr("shared_in_prefixes + count_if(found) AS shared"))
        .filter(col("shared") >= min_shared)
        .drop("shared_in_prefixes")
    )


def find_similar_pairs(
    df: DataFrame, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs `owner_a` < `owner_b` whose Jaccard `similarity` is at least `min_similarity`.

    Identical sets are deduplicated before the search and expanded back to their owners in the result.
    """
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    if not 0 < threshold <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    df = materialize(df.distinct())
    sets = df.groupBy("owner").agg(set_fingerprint("item").alias("fingerprint"))
    sets = sets.filter(col("fingerprint.size") >= min_size)
    canonical = sets.groupBy("fingerprint").agg(F.min("owner").alias("original"))
    owner_map = materialize(
        lookup_join(sets, canonical, "fingerprint").select(
            "owner", "original", "fingerprint.size"
        )
    )

    distinct_sets = owner_map.filter("owner = original").select("owner", "size")
    similar = _find_similar_set_pairs(
        materialize(lookup_join(df, distinct_sets, "owner")), threshold
    )
    identical = owner_map.filter("owner != original").selectExpr(
        "original AS a", "original AS b", "1D AS similarity"
    )
    pairs = similar.unionByName(identical.distinct())
    for side in "ab":
        members = owner_map.selectExpr(f"original AS {side}", f"owner AS copy_{side}")
        pairs = tiled_join(materialize(pairs), members, side)
    return pairs.filter("a != b OR copy_a < copy_b").selectExpr(
        "least(copy_a, copy_b) AS owner_a",
        "greatest(copy_a, copy_b) AS owner_b",
        "similarity",
    )


def _find_similar_set_pairs(df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each similar owner pair (`a`, `b`) once, with its `similarity`. `df` must include each set's `size`."""
    hash_bucket, order = hash_bucket_and_order(df, "item")
    bucket = struct(floor(log2("frequency")).alias("rarity"), hash_bucket.alias("lot"))
    ranked = running_sum(
        _with_item_frequency(df), ["owner"], bucket, order, lit(1), "place"
    )
    prefixes = materialize(
        ranked.filter(f"frequency > 1 AND {_prefix_filter_sql(threshold)}")
    )

    # The smaller set in a pair must share a larger fraction of its items, which allows a shorter prefix.
    short_prefixes = prefixes.filter(
        _prefix_filter_sql(2 * threshold / (1 + threshold))
    )
    candidates = materialize(
        tiled_join(
            short_prefixes.selectExpr("item", "owner AS a", "size AS size_a"),
            prefixes.selectExpr("item", "owner AS b", "size AS size_b"),
            "item",
        )
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(_ratio_at_least_sql("size_a", "size_b", threshold))
        .drop("item")
        .distinct()
    )
    items_of_a = tiled_join(candidates, df.selectExpr("owner AS a", "item"), "a")
    return (
        filter_matched(
            items_of_a, df.selectExpr("owner AS b", "item"), ["b", "item"], unique=True
        )
        .groupBy("a", "b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .filter(_ratio_at_least_sql("shared", "size_a + size_b - shared", threshold))
        .selectExpr("a", "b", "shared / (size_a + size_b - shared) AS similarity")
    )


def _with_item_frequency(df: DataFrame) -> DataFrame:
    return lookup_join(
        df, df.groupBy("item").agg(count("*").alias("frequency")), "item"
    )


def _prefix_filter_sql(min_ratio: Fraction) -> str:
    """Build a SQL predicate checking that this item and those after it make up at least `min_ratio` of the set."""
    return _ratio_at_least_sql("size - place + 1", "size", min_ratio)


def _ratio_at_least_sql(numerator: str, denominator: str, min_ratio: Fraction) -> str:
    """Build `numerator / denominator >= min_ratio` in integer arithmetic, to keep pairs exactly at the threshold."""
    return f"({numerator}) * {min_ratio.denominator} >= ({denominator}) * {min_ratio.numerator}"
