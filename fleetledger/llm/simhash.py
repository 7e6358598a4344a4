"""Near-duplicate detection using SimHash and covering locality-sensitive hashing.

The masks follow R. Pagh, "Locality-sensitive Hashing without False Negatives" (SODA 2016): two fingerprints within
the Hamming radius agree on all bits of at least one mask, so comparing within buckets has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fleetledger.llm.components import LINKS_SCHEMA, UnionFind, find_component_roots
from fleetledger.llm.tasks import (
    map_batches,
    store,
    unique_column_name,
    to_utf8_bytes,
    with_row_results,
)
from fleetledger.operators.frames import shuffle_partitions
from fleetledger.operators.joins import lookup_join
from fleetledger.sources.scratch import release

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Buckets with more distinct fingerprints than this are split into blocks of about this size and compared pairwise.
BLOCK_SIZE = 512


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's `doc_id`, `text_hash`, 64-bit `fingerprint`, `group` and `component_id`.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is a group.
    `group` is the component's smallest fingerprint, and `component_id` is its smallest `doc_id`.

    Null and empty texts have fingerprint zero and are linked like any other. Texts are not truncated. Rows with
    null or duplicate ids are grouped by their texts, with one output row per input row. A group with only null
    ids has a null `component_id`. Other columns are ignored.
    """
    hashed_docs = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    fingerprints = store(
        with_row_results(
            hashed_docs,
            "fingerprint bigint",
            lambda text: (simhash(text, shingle_words),),
            to_utf8_bytes(),
        ).drop("text")
    )
    nodes = store(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_component_roots(
        find_near_duplicate_links(nodes.select("fingerprint"), max_distance)
    ).toDF("fingerprint", "root")
    grouped = store(
        nodes.join(roots, "fingerprint", "left").selectExpr(
            "fingerprint", "first_id", "coalesce(root, fingerprint) AS group"
        )
    )
    release(nodes)
    component_ids = grouped.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = lookup_join(
        fingerprints, lookup_join(grouped, component_ids, "group"), "fingerprint"
    )
    return labelled.select(
        "doc_id", "text_hash", "fingerprint", "group", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group from `near_duplicate_groups`, with all its columns.

    Null ids sort last, and ties are broken by text hash. If rows match on both, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "_key")
    representatives = store(
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("group", struct("doc_id", "text_hash").alias(key_col))
        .count()
        .groupBy("group")
        .agg(expr(f"min(struct({key_col}.doc_id IS NULL, {key_col}, count)) AS first"))
        .select(f"first.{key_col}", "first.count")
    )
    keyed_docs = docs.withColumn(
        key_col, struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    # Only the few rows with the same id and text need dropDuplicates, which aggregates over their texts.
    duplicate_keys = store(representatives.filter("count > 1").select(key_col))
    unique_docs = keyed_docs.join(
        representatives.filter("count = 1").select(key_col), key_col
    )
    return unique_docs.union(
        keyed_docs.join(duplicate_keys, key_col).dropDuplicates([key_col])
    ).drop(key_col)


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash fingerprint: the bits set in over half of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words is
    treated as a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def covering_masks(radius: int) -> list[int]:
    """Return 2^(radius+1) - 1 signed masks such that, for any `radius` bit positions, some mask excludes them all.

    Each position is assigned a non-zero vector of radius + 1 bits. The mask for a vector v contains the positions
    whose vector has an odd dot product with v. For any `radius` vectors, some non-zero v is orthogonal to them all.
    """
    vectors = range(1, 2 ** (radius + 1))
    basis_first = sorted(
        vectors,
        key=lambda vector: (
            vector.bit_count() > 1,
            xxh64_intdigest(str(vector).encode()),
        ),
    )
    position_vectors = [
        basis_first[position % len(vectors)] for position in range(FINGERPRINT_BITS)
    ]
    masks = [
        sum(
            (vector & v).bit_count() % 2 << position
            for position, vector in enumerate(position_vectors)
        )
        for v in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return links (`node`, `parent`) with the same connected components as all pairs within `max_distance`.

    The input holds distinct `fingerprint` values. Bucket sizes are computed first to drop the many singleton
    buckets and split oversized ones into blocks, so no task collects more than two blocks of a bucket. Tasks emit
    a spanning forest of the pairs they find instead of every pair.
    """
    masks = array(*(lit(mask).cast("bigint") for mask in covering_masks(max_distance)))
    bucket_entries = fingerprints.select(
        "fingerprint", explode(masks).alias("mask")
    ).selectExpr("xxhash64(mask, fingerprint & mask) AS bucket", "fingerprint")
    bucket_sizes = bucket_entries.groupBy("bucket").count()
    candidate_buckets = store(
        bucket_sizes.filter("count > 1").selectExpr(
            "bucket", f"ceil(count / {block_size}) AS blocks"
        )
    )
    tiles = (
        bucket_entries.join(candidate_buckets, "bucket")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), blocks) AS own",
            "explode(sequence(0L, blocks - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "fingerprint",
        )
        .repartition(shuffle_partitions(fingerprints), "tile")
        .groupBy("tile")
        .agg(collect_list("fingerprint").alias("members"))
    )
    return map_batches(
        tiles.select("members"),
        LINKS_SCHEMA,
        partial(_link_tiles, max_distance=max_distance),
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link near-duplicates within each tile by comparing members at offsets 1, 2, ..., vectorized across a batch."""
    for batch in batches:
        tile_sizes = batch["members"].value_lengths().to_numpy()
        fingerprints = batch["members"].flatten().to_numpy()
        union_find = UnionFind(fingerprints)
        bits = fingerprints.view(np.uint64)
        tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
        left, offset = np.arange(len(fingerprints)), 1
        while len(left := left[left + offset < tile_ends[left]]):
            matched_indices = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            union_find.unite(
                union_find.members[matched_indices],
                union_find.members[matched_indices + offset],
            )
            offset += 1
        yield union_find.links()
