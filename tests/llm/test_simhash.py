import random
from itertools import combinations

import numpy as np
import pytest

from fleetledger.llm.components import LINKS_SCHEMA, find_component_roots
from fleetledger.llm.simhash import (
    find_near_duplicate_links,
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    keeps_extra_columns,
    make_edge_case_docs,
    prose,
    words,
)
from tests.llm.plain import reference_simhash_groups, reference_simhash
from tests.support.session import configured
from tests.support.tables import to_multiset, make_df, collect_tuples


def make_near_duplicate_chains():
    """Generate chains of near-duplicate texts, each differing from its predecessor by a few words."""
    rng, rows = random.Random(3), []
    for chain_id in range(6):
        tokens = words(chain_id, 400)
        for step in range(12):
            tokens[rng.randrange(400)] = f"edit{step}"
            rows.append(
                " ".join(tokens).upper() if step % 4 == 0 else "\t ".join(tokens)
            )
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_every_bit_difference_at_radius_is_disjoint_from_some_mask(radius):
    differences = np.array(
        [sum(bits) for bits in combinations([1 << n for n in range(64)], radius)],
        np.uint64,
    )
    masks = np.array(covering_masks(radius)).view(np.uint64)
    assert (differences[:, None] & masks == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= 32


def test_groups_match_all_pairs_reference(spark):
    rows = make_near_duplicate_chains() + make_edge_case_docs()
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = reference_simhash_groups(value for _, value in fingerprints)
    assert max(map(len, groups.values())) > 4
    expected = [
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in fingerprints
                    if other in groups[value] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]
    result = near_duplicate_groups(documents(spark, rows)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert to_multiset(
        (doc_id, value % 2**64, component_id)
        for doc_id, value, component_id in collect_tuples(result)
    ) == to_multiset(expected)


def test_splitting_skewed_buckets_into_blocks_preserves_components(spark):
    rng = random.Random(4)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(40), rng.randint(3, 7))) - 2**62
        for _ in range(400)
    }
    links = find_near_duplicate_links(
        make_df(spark, "fingerprint bigint", [(value,) for value in fingerprints]),
        4,
        block_size=8,
    )
    expected = {
        value: min(group)
        for value, group in reference_simhash_groups(fingerprints).items()
        if value != min(group)
    }
    assert 50 < len(expected) < 350
    assert dict(collect_tuples(find_component_roots(links))) == expected


def test_long_path_across_partitions_converges_in_few_iterations(spark, scratch_writes):
    vertices = random.Random(5).sample(range(2000), 2000)
    links = make_df(
        spark,
        LINKS_SCHEMA,
        [(max(pair), min(pair)) for pair in zip(vertices, vertices[1:])],
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert dict(collect_tuples(find_component_roots(links))) == dict.fromkeys(
            range(1, 2000), 0
        )
    assert len(scratch_writes) <= 2 * 14


def test_deduplication_keeps_one_row_per_group(spark):
    text, other = prose(1, 300), prose(2, 300)
    rows = [
        (None, text),
        (7, text.upper()),
        (5, text),
        (5, text),
        (None, other),
        (None, other),
        (3, ""),
        (2, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(5, text), (None, other), (2, None)]
    )
    assert keeps_extra_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
