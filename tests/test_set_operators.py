import random
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from fleetledger.operators.joins import lookup_join, tiled_join
from fleetledger.operators.overlaps import find_overlapping_pairs, find_similar_pairs
from fleetledger.operators.running import exclusive_prefix_sum, running_min, running_sum
from tests.support.tables import to_multiset, make_df, collect_tuples


def make_overlapping_sets() -> dict[int, set[int]]:
    """Generate runs of slightly different sets, so many pairs fall near any similarity threshold."""
    rng, items, sets = random.Random(2), set(), {}
    for owner in range(200):
        items = (
            set(rng.sample(range(40), rng.randint(1, 20))) if owner % 10 == 0 else items
        )
        items = items ^ set(rng.sample(range(40), rng.choice((0, 0, 1, 1, 2)))) or {0}
        sets[owner] = items
    return sets


def sets_to_df(spark, sets):
    return make_df(
        spark,
        "owner int, item int",
        ((owner, item) for owner in sets for item in sets[owner]),
    )


@pytest.mark.parametrize("min_shared", [1, 6])
def test_finds_all_pairs_meeting_minimum_overlap(spark, min_shared):
    sets = make_overlapping_sets()
    pairs = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2)]
    result_df = find_overlapping_pairs(sets_to_df(spark, sets), min_shared).select(
        "owner_a", "owner_b", "shared"
    )
    assert to_multiset(result_df) == to_multiset(
        pair for pair in pairs if pair[2] >= min_shared
    )


@pytest.mark.parametrize("threshold", ["0.5", "0.8"])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    sets = make_overlapping_sets()
    pairs = [
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in combinations(sets, 2)
    ]
    expected = [
        (a, b, float(similarity))
        for a, b, similarity in pairs
        if similarity >= Fraction(threshold)
    ]
    assert to_multiset(
        find_similar_pairs(sets_to_df(spark, sets), float(threshold))
    ) == to_multiset(expected)


def test_items_shared_by_all_owners_do_not_generate_candidate_pairs(spark):
    """Self-joining 100,000 owners on either common item would produce five billion pairs."""
    df = spark.range(100_000).selectExpr(
        "id AS owner", "explode(array(-1, -2, greatest(id, 1))) AS item"
    )
    assert collect_tuples(
        find_overlapping_pairs(df, 3).select("owner_a", "owner_b", "shared")
    ) == [(0, 1, 3)]


def test_tiled_join_emits_each_match_once_and_distributes_skewed_key(spark):
    left = (
        [("hot", n) for n in range(60)]
        + [("wide", n) for n in range(30)]
        + [("cold", 1), (None, 1)]
    )
    right = [("hot", n) for n in range(50)] + [
        ("wide", 1),
        ("cold", 2),
        ("cold", 2),
        ("other", 3),
        (None, 1),
    ]
    joined_df = tiled_join(
        make_df(spark, "key string, a int", left),
        make_df(spark, "key string, b int", right),
        "key",
        7,
    )
    assert to_multiset(joined_df) == to_multiset(
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key and key == right_key
    )
    partition_counts = collect_tuples(
        joined_df.filter("key = 'hot'").groupBy(spark_partition_id()).count()
    )
    assert max(count for _, count in partition_counts) < 60 * 50 / 3


def test_lookup_join_raises_on_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        lookup_join(
            make_df(spark, "key int", [(1,)]),
            make_df(spark, "key bigint", [(1,)]),
            "key",
        )


def test_running_aggregates_accumulate_across_buckets(spark):
    rng = random.Random(4)
    values = {
        group: [rng.randrange(-50, 100) for _ in range(size)]
        for group, size in (("big", 200), ("one", 1))
    }
    df = make_df(
        spark,
        "g string, n int, v int",
        ((g, n, v) for g in values for n, v in enumerate(values[g])),
    )
    bucket = expr("n DIV 7")
    running_sum_df = running_sum(df, ["g"], bucket, ["n"], col("v"), "total")
    result_df = running_min(running_sum_df, ["g"], bucket, ["n"], col("v"), "low")
    expected = [
        (g, n, sum(values[g][: n + 1]), min(values[g][: n + 1]))
        for g in values
        for n in range(len(values[g]))
    ]
    assert to_multiset(result_df.select("g", "n", "total", "low")) == to_multiset(
        expected
    )

    prefix_sum_df, total = exclusive_prefix_sum(
        df.filter("g = 'big'"), bucket, ["n"], col("v"), "before"
    )
    *expected_sums, expected_total = accumulate(values["big"], initial=0)
    assert (to_multiset(prefix_sum_df.select("n", "before")), total) == (
        to_multiset(enumerate(expected_sums)),
        expected_total,
    )
