"""Interpolated modified Kneser-Ney models of UTF-8 bytes (Chen and Goodman, 1998), counted and smoothed in Spark.

Each n-gram is stored with a single weight: its contribution to the log probability of its last byte, plus its log
backoff weight as a context (Heafield, Koehn and Lavie, 2012). A text's log probability is then a sum over its
n-grams, so a model of any size can be split into shards that are applied sequentially.

Byte-level n-grams work for every script and limit each context to 256 successors, so no context is a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from fleetledger.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_binary_column,
    mix64,
    run_start_mask,
    runs,
)
from fleetledger.llm.tasks import map_batches, prepare_executors, store, to_utf8_bytes
from fleetledger.operators.frames import union_all
from fleetledger.sources.scratch import release, replace_materialized

ALPHABET = 256
# Start- and end-of-text markers. Neither byte occurs in valid UTF-8.
START, END = b"\xfe", b"\xff"
# An n-gram and its size must fit in 64 bits together.
MAX_ORDER = 6
TEXT_INDEX_BITS = 16
CHUNK_BYTES = 2**21
SLOT_BITS = 17
# Maximum entries per broadcast shard, at 16 bytes each.
SHARD_ENTRIES = 4_000_000

# Sorted n-gram hashes and their weights.
Shard = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramModels:
    """A set of n-gram models. `weights` has `model`, `size`, `gram` (bytes packed into an integer) and `weight`."""

    weights: DataFrame
    order: int


def fit_ngram_models(docs: DataFrame, model_id: Column, order: int) -> NgramModels:
    """Fit one model per value of `model_id`, a non-null integer column, using all n-grams in `text`."""
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 2 to {MAX_ORDER}")
    texts = docs.select(
        model_id.cast("bigint").alias("model"), to_utf8_bytes().alias("text")
    )
    highest_order_counts = store(
        map_batches(
            texts,
            "model bigint, gram bigint, count bigint",
            partial(_count_ngrams, order=order),
        )
        .groupBy("model", "gram")
        .agg(F.sum("count").alias("count"))
    )
    # Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
    continuation_counts = (
        highest_order_counts.selectExpr(
            "model", "gram", f"explode(sequence(2, {order})) AS size"
        )
        .select("model", "size", _ngram_suffix("size").alias("gram"))
        .distinct()
        .groupBy(
            "model",
            (col("size") - 1).alias("size"),
            _ngram_suffix("size - 1").alias("gram"),
        )
        .count()
    )
    counts = store(
        continuation_counts.unionByName(
            highest_order_counts.withColumn("size", lit(order))
        )
    )
    discounted = store(_apply_discounts(counts))
    weights = store(_interpolate(discounted, order))
    release(highest_order_counts, counts, discounted)
    return NgramModels(weights, order)


def with_surprisal(
    docs: DataFrame,
    models: NgramModels,
    model_id: Column,
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Add `surprisal`, the negative log probability of each `text` and its end marker under model `model_id`.

    A model with no training data gives a uniform distribution over bytes. The result is independent of `shard_entries`.
    """
    prepare_executors(docs)
    scored = materialized = docs.withColumn(
        "surprisal", (length(to_utf8_bytes()) + 1) * math.log(ALPHABET)
    )
    for shard_index, shard in enumerate(
        _collect_sorted_shards(models.weights, shard_entries)
    ):
        if shard_index:
            scored = materialized = replace_materialized(materialized, scored)
        weight_sum = _sum_text_weights(
            docs.sparkSession.sparkContext.broadcast(shard), models.order, model_id
        )
        scored = scored.withColumn("surprisal", col("surprisal") - weight_sum)
    return scored


def compute_counts_of_counts(counts: DataFrame) -> DataFrame:
    """Return `n1` to `n4`, the number of n-grams with a `count` of 1 to 4, per `model` and `size`."""
    return counts.groupBy("model", "size").agg(
        *(F.expr(f"count_if(count = {k}) AS n{k}") for k in (1, 2, 3, 4))
    )


def discounts(counts_of_counts: DataFrame) -> DataFrame:
    """Estimate discounts `d1` to `d3` from the counts of counts, falling back to half the count for sparse data."""
    estimates = {
        k: f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        for k in (1, 2, 3)
    }
    discount_exprs = (
        f"if({expr} > 0 AND {expr} < {k}, {expr}, {k} / 2) AS d{k}"
        for k, expr in estimates.items()
    )
    return counts_of_counts.selectExpr("model", "size", *discount_exprs)


def with_discount(counts: DataFrame) -> DataFrame:
    """Add the `discount` for each `count`, estimated per `model` and n-gram `size`."""
    return (
        counts.join(
            store(discounts(compute_counts_of_counts(counts))), ["model", "size"]
        )
        .withColumn(
            "discount", F.expr("CASE count WHEN 1 THEN d1 WHEN 2 THEN d2 ELSE d3 END")
        )
        .drop("d1", "d2", "d3")
    )


def _ngram_suffix(size_expr: str) -> Column:
    return F.expr(f"gram & (shiftleft(1L, 8 * ({size_expr})) - 1)")


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`own`) and the `backoff` weight of its context."""
    context_window = Window.partitionBy("model", "size", shiftright("gram", 8))
    return with_discount(counts).select(
        "model",
        "size",
        "gram",
        ((col("count") - col("discount")) / F.sum("count").over(context_window)).alias(
            "own"
        ),
        (
            F.sum("discount").over(context_window) / F.sum("count").over(context_window)
        ).alias("backoff"),
    )


def _interpolate(discounted: DataFrame, order: int) -> DataFrame:
    """Interpolate each order with the next lower one, then combine probability and backoff into a single weight."""
    levels = [discounted.filter("size = 1").withColumn("shorter", lit(1 / ALPHABET))]
    for size in range(2, order + 1):
        lower_order = levels[-1].selectExpr(
            "model", "gram AS ending", "own + backoff * shorter AS shorter"
        )
        level = discounted.filter(col("size") == size).withColumn(
            "ending", _ngram_suffix("size - 1")
        )
        levels.append(level.join(lower_order, ["model", "ending"]).drop("ending"))
    ngram_struct = (
        "struct(size, gram, ln(1 + own / (backoff * shorter)) AS gain, 0D AS cost)"
    )
    context_struct = "struct(size - 1 AS size, shiftright(gram, 8) AS gram, 0D AS gain, ln(backoff) AS cost)"
    return (
        union_all(levels)
        .selectExpr("model", f"inline(array({ngram_struct}, {context_struct}))")
        .groupBy("model", "size", "gram")
        .agg((F.max("gain") + F.min("cost")).alias("weight"))
    )


def _iter_model_chunks(
    model_ids: pa.Array, texts: pa.Array
) -> Iterator[tuple[int, np.ndarray]]:
    """Group rows by model and yield (model id, row indices) in chunks of about `CHUNK_BYTES` of text."""
    ids = model_ids.to_numpy()
    byte_lengths = np.diff(flatten_binary_column(texts)[1])
    for model_id in np.unique(ids):
        rows = np.flatnonzero(ids == model_id)
        chunk_ids = (
            np.cumsum(
                np.maximum(byte_lengths[rows], CHUNK_BYTES >> TEXT_INDEX_BITS - 1)
            )
            // CHUNK_BYTES
        )
        yield from (
            (model_id, chunk)
            for chunk in np.split(rows, np.flatnonzero(run_start_mask(chunk_ids))[1:])
        )


def _extract_ngrams(texts: list[bytes], order: int) -> np.ndarray:
    """Return the n-gram ending at each byte of each text, including the end marker."""
    padded = b"".join(
        part for text in texts for part in (START * (order - 1), text, END)
    )
    width = 4 if order <= 4 else 8
    ngrams = np.ndarray(
        len(padded), f">u{width}", padded + bytes(width), strides=(1,)
    ) >> 8 * (width - order)
    valid_mask = np.ones(len(padded), bool)
    valid_mask[
        np.cumsum([len(text) + order for text in texts])[:, None] - np.arange(1, order)
    ] = False
    return ngrams[valid_mask]


def _assign_ngram_slots(
    ngrams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate n-grams by assigning each distinct value its own hash table slot.

    Returns the slot of each input n-gram, the occupied slots in ascending order, and the n-grams in those slots.
    """

    def hash_to_slot(values: np.ndarray) -> np.ndarray:
        bits = 8 * values.itemsize
        return ((values * (GOLDEN_RATIO_64 >> 64 - bits)) >> bits - SLOT_BITS).astype(
            np.intp
        )

    slots = hash_to_slot(ngrams)
    table = np.zeros(2**SLOT_BITS, ngrams.dtype)
    # Empty slots hold a sentinel that hashes to a different slot.
    table[0] = 1
    table[slots] = ngrams
    collisions = np.flatnonzero(table.take(slots) != ngrams)
    overflow, overflow_indices = np.unique(ngrams.take(collisions), return_inverse=True)
    slots[collisions] = len(table) + overflow_indices
    occupied = np.append(
        np.flatnonzero(hash_to_slot(table) == np.arange(len(table))),
        len(table) + np.arange(len(overflow)),
    )
    return slots, occupied, np.append(table, overflow).take(occupied)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for model_id, rows in _iter_model_chunks(*batch.columns):
            ngrams = np.sort(
                _extract_ngrams(batch["text"].take(rows).to_pylist(), order)
            )
            starts, counts = runs(run_start_mask(ngrams))
            distinct_ngrams = ngrams[starts].astype(np.int64)
            yield pa.record_batch(
                {
                    "model": np.full(len(starts), model_id),
                    "gram": distinct_ngrams,
                    "count": counts,
                }
            )


def _hash_ngrams(
    model_ids: np.ndarray, size: np.ndarray | int, ngrams: np.ndarray
) -> np.ndarray:
    return mix64(
        mix64(model_ids)
        ^ (np.asarray(size, np.uint64) << np.uint64(56) | ngrams.astype(np.uint64))
    )


def _collect_sorted_shards(
    weights: DataFrame, max_entries: int, depth: int = 0
) -> Iterator[Shard]:
    """Yield all weights in shards of at most `max_entries`, checking each shard's size before collecting it."""
    if (num_entries := weights.count()) > max_entries:
        num_shards = math.ceil(1.1 * num_entries / max_entries)
        shard_key = pmod(xxhash64(lit(depth), "model", "size", "gram"), lit(num_shards))
        for shard_index in range(num_shards):
            yield from _collect_sorted_shards(
                weights.filter(shard_key == shard_index), max_entries, depth + 1
            )
        return
    table = weights.toArrow()
    hashes = _hash_ngrams(
        *(table[name].to_numpy() for name in ("model", "size", "gram"))
    )
    sort_indices = np.argsort(hashes)
    yield hashes[sort_indices], table["weight"].to_numpy()[sort_indices]


def _sum_suffix_weights(
    shard: Shard, model_id: int, ngrams: np.ndarray, sizes: range
) -> np.ndarray:
    hashes, weights = shard
    sums = np.zeros(len(ngrams))
    for size in sizes if len(hashes) else ():
        lookup_keys = _hash_ngrams(
            np.array([model_id]), size, ngrams & np.uint64(ALPHABET**size - 1)
        )
        lookup_keys, inverse_indices = np.unique(lookup_keys, return_inverse=True)
        positions = np.searchsorted(hashes, lookup_keys) % len(hashes)
        sums += np.where(hashes[positions] == lookup_keys, weights[positions], 0.0)[
            inverse_indices
        ]
    return sums


def _sum_text_weights(shard: Broadcast, order: int, model_id: Column) -> Column:
    """Sum a shard's weights over each text, looking up each distinct n-gram once per chunk."""
    start_ngram = np.array([int.from_bytes(START * order)], np.uint64)

    def sum_weights(model_ids: pa.Array, text_array: pa.Array) -> pa.Array:
        sums = np.zeros(len(text_array))
        for chunk_model_id, rows in _iter_model_chunks(model_ids, text_array):
            texts = text_array.take(rows).to_pylist()
            slots, occupied, ngrams = _assign_ngram_slots(_extract_ngrams(texts, order))
            weights = np.empty(occupied[-1] + 1)
            weights[occupied] = _sum_suffix_weights(
                shard.value, chunk_model_id, ngrams, range(order + 1)
            )
            sums[rows] = np.add.reduceat(
                weights.take(slots),
                np.cumsum([0, *(len(text) + 1 for text in texts[:-1])]),
            )
            sums[rows] += _sum_suffix_weights(
                shard.value, chunk_model_id, start_ngram, range(1, order)
            )
        return pa.array(sums)

    return arrow_udf(sum_weights, "double")(model_id.cast("bigint"), to_utf8_bytes())
