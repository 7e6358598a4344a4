"""Interpolated modified Kneser-Ney models over hashed words. They capture word order, while byte models capture spelling.

The n-gram counts are several times the size of the corpus, so they are never persisted. An n-gram, its suffixes of
two or more words and their contexts are all partitioned into the same bucket, which is counted twice:

1. The first phase computes the global statistics: the discounts, the unigram counts, and the totals of contexts
   that are split across buckets. Partial counts are sharded, aggregated per shard and sent back to the buckets.
2. In the second phase, each bucket also scores its n-grams and emits a partial sum for each of their texts.

Like the n-grams, partial counts and sums are shuffled in packed binary form, because with many buckets there is
nearly one of each per word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fleetledger.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    mix64,
    run_start_mask,
    runs,
)
from fleetledger.llm.kneser_ney import discounts, compute_counts_of_counts
from fleetledger.llm.tasks import (
    ddl_to_arrow_schema,
    build_record_batch,
    map_batches,
    batches_to_rows,
    store,
)
from fleetledger.llm.word_grams import (
    OWNER,
    WORD,
    BucketPartitioner,
    hash_contexts,
    hash_ngrams,
    store_chunks,
)
from fleetledger.operators.frames import union_all
from fleetledger.sources.scratch import release, released_on_exit

# Maximum number of frequent words to broadcast. The rest are sent only to the buckets that contain them.
FREQUENT_WORDS = 1_500_000
# A task holds a bucket's distinct n-grams in memory, plus about this many n-gram occurrences.
NGRAMS_PER_BATCH = 2**19
BUCKETS_PER_SHARD = 4

# A size-1 entry holds a word's hash, continuation count and frequency (`times`). Other entries hold a context's hash,
# its total count and the number of its n-grams with counts 1, 2 and 3+. A partial-counts row without entries holds
# the counts of counts (1 to 4) over all n-grams.
_COUNT_CLASSES = ("n1", "n2", "n3", "n4")
_COUNT_CLASSES_SCHEMA = ", ".join(f"{name} bigint" for name in _COUNT_CLASSES)
_PARTIAL_COUNTS_SCHEMA = f"bucket int, model bigint, scored array<bigint>, size int, shard int, entries binary, {_COUNT_CLASSES_SCHEMA}"
# Rows with a null bucket hold the totals over all `words` of a model in one shard, plus the frequent words' entries.
_TOTALS_SCHEMA = f"bucket int, model bigint, size int, entries binary, words bigint, count bigint, times bigint, {_COUNT_CLASSES_SCHEMA}"
_PACKED_SUMS_SCHEMA = "chunk bigint, owners binary, sums binary"
_SUMS_SCHEMA = "chunk bigint, owner int, surprisal double, gain double"
# Sort order within a bucket: packs to count, entries from other buckets (role = n-gram size), then packs to score.
_TO_COUNT, _TO_SCORE = 0, 2**31 - 1


class _NgramPack(NamedTuple):
    bucket: int
    model: int
    grams: bytes
    role: int = _TO_COUNT
    chunk: int | None = None
    owners: bytes | None = None
    entries: bytes | None = None


class _PartialCounts(NamedTuple):
    shard: int
    size: int
    model: int
    role: int
    bucket: int
    entries: bytes


class _NgramLevel(NamedTuple):
    """The distinct n-grams of one size. Lower orders use continuation counts (distinct preceding words)."""

    grams: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    times: np.ndarray


class _ModelSummary(NamedTuple):
    """Model statistics that are broadcast to all buckets.

    `discounts` is indexed by n-gram size and count. `totals` holds the sums of the unigram counts and frequencies.
    """

    discounts: np.ndarray
    totals: np.ndarray
    spare_per_word: float
    frequent: pd.Index
    frequent_counts: np.ndarray


def word_surprisals(
    docs: DataFrame,
    key: Column,
    training_model: Column,
    scoring_model: Column,
    order: int,
) -> DataFrame:
    """Compute `word_surprisal` per `key`: the mean negative log probability of its words and end-of-text tokens.

    `gain` is the reduction in surprisal relative to a unigram model. Randomly ordered words yield no gain.

    Every n-gram of every `text` is counted towards `training_model` and scored by `scoring_model`. Keys and model
    IDs are integers, and model IDs must not be null. Texts are tokenized on ASCII whitespace. All out-of-vocabulary
    words are treated as a single extra word in a model's vocabulary.
    """
    if order < 2:
        raise ValueError("The order must be at least 2")
    with released_on_exit() as keep:
        chunks = store_chunks(docs, key, training_model, scoring_model, order)
        buckets = BucketPartitioner.balanced(chunks, order)
        summaries, entries = _fit_models(chunks, buckets)
        score_sums = union_all(
            store(
                _compute_score_sums(
                    buckets.packs(chunks, bucket_range),
                    entries,
                    bucket_range,
                    summaries,
                    order,
                )
            )
            for bucket_range in buckets.passes()
        )
        summaries.unpersist()
        text_scores = score_sums.groupBy("chunk", "owner").agg(
            *_sum_columns("surprisal", "gain")
        )
        texts = chunks.selectExpr(
            "chunk", "posexplode(arrays_zip(keys, lengths)) AS (owner, text)"
        )
        num_tokens = F.sum(col("text.lengths") - order + 1)
        means = (F.sum("surprisal") / num_tokens).alias("word_surprisal"), (
            F.sum("gain") / num_tokens
        ).alias("gain")
        return keep(
            store(
                texts.join(text_scores, ["chunk", "owner"])
                .groupBy(expr("text.keys AS key"))
                .agg(*means)
            )
        )


def _fit_models(
    chunks: DataFrame, buckets: BucketPartitioner
) -> tuple[Broadcast, DataFrame]:
    """Return the broadcast summaries, keyed by model, and the additional `entries` that each bucket needs."""
    shards = math.ceil(buckets.count / BUCKETS_PER_SHARD)

    def compute_partial_counts(bucket_range: range) -> DataFrame:
        packs = buckets.packs(chunks, bucket_range).select(
            "bucket", "counted", "grams", "scored"
        )
        sorted_df = packs.repartition("bucket", "counted").sortWithinPartitions(
            "bucket", "counted"
        )
        count_func = partial(
            _count_bucket_ngrams,
            order=buckets.order,
            first_split=buckets.first_split,
            shards=shards,
        )
        return store(
            _map_partitions_columnar(sorted_df, _PARTIAL_COUNTS_SCHEMA, count_func)
        )

    pass_counts = [
        compute_partial_counts(bucket_range) for bucket_range in buckets.passes()
    ]
    partial_counts = union_all(pass_counts)
    # The partial counts need more shuffle space than a single pass, so they are also aggregated in batches.
    num_batches = math.ceil(len(pass_counts) / 3)
    least_frequent = math.ceil(buckets.n_grams / FREQUENT_WORDS)
    totals = union_all(
        store(
            _aggregate_partial_counts(
                partial_counts.where(f"shard % {num_batches} = {batch_id}"),
                least_frequent,
            )
        )
        for batch_id in range(num_batches)
    )
    unigram_totals = totals.where("bucket IS NULL")
    counts_of_counts = (
        union_all([unigram_totals, partial_counts.where("shard IS NULL")])
        .groupBy("model", "size")
        .agg(*_sum_columns(*_COUNT_CLASSES))
    )
    summaries = chunks.sparkSession.sparkContext.broadcast(
        _build_model_summaries(
            unigram_totals, discounts(counts_of_counts), buckets.order
        )
    )
    release(*pass_counts)
    return summaries, totals.where("bucket IS NOT NULL").selectExpr(
        "bucket", "model", "size AS role", "entries"
    )


def _aggregate_partial_counts(
    partial_counts: DataFrame, least_frequent: int
) -> DataFrame:
    """Sum the partial counts per model, and look up each row's words or contexts in the models that score its texts."""
    lookups_sql = (
        f"transform(scored, other -> struct(other AS model, {_TO_SCORE} AS role))"
    )
    sorted_df = (
        partial_counts.repartition("shard", "size")
        .selectExpr(
            "* EXCEPT (model)",
            f"inline(concat(array(struct(model, {_TO_COUNT} AS role)), {lookups_sql}))",
        )
        .select(*_PartialCounts._fields)
        .sortWithinPartitions("shard", "size", "model", "role")
    )
    return _map_partitions_columnar(
        sorted_df,
        _TOTALS_SCHEMA,
        partial(_aggregate_shards, least_frequent=least_frequent),
    )


def _compute_score_sums(
    packs: DataFrame,
    entries: DataFrame,
    bucket_range: range,
    summaries: Broadcast,
    order: int,
) -> DataFrame:
    """Compute each text's partial score sums for `bucket_range`. Each pack is shuffled once and read twice."""
    roles_sql = f"struct(counted AS model, {_TO_COUNT} AS role), struct(scored AS model, {_TO_SCORE} AS role)"
    sorted_df = (
        union_all(
            [
                packs,
                entries.where(col("bucket").between(bucket_range[0], bucket_range[-1])),
            ]
        )
        .repartition("bucket")
        .selectExpr(
            "* EXCEPT (model, role)",
            f"inline(if(role IS NULL, array({roles_sql}), array(struct(model, role))))",
        )
        .select(*_NgramPack._fields)
        .sortWithinPartitions("bucket", "model", "role")
    )
    packed_sums = _map_partitions_columnar(
        sorted_df,
        _PACKED_SUMS_SCHEMA,
        partial(_score_buckets, summaries=summaries, order=order),
    )
    return _map_partitions_columnar(
        packed_sums.repartition("chunk").sortWithinPartitions("chunk"),
        _SUMS_SCHEMA,
        _sum_chunks,
    )


def _map_partitions_columnar(
    rows: DataFrame, ddl: str, func: Callable[[Iterator[tuple]], Iterator[dict]]
) -> DataFrame:
    """Like `map_partitions`, but `func` yields batches as dicts of columns. The first column must be an array."""
    arrow_schema = ddl_to_arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches_to_rows(batches)):
            yield build_record_batch(
                arrow_schema, len(next(iter(columns.values()))), **columns
            )

    return map_batches(rows, ddl, process_batches)


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _build_model_summaries(
    unigram_totals: DataFrame, discounts_df: DataFrame, order: int
) -> dict[int, _ModelSummary]:
    discount_tables: dict[int, np.ndarray] = {}
    for model, size, *discount_values in discounts_df.collect():
        discount_tables.setdefault(model, np.zeros((order + 1, 4)))[
            size, 1:
        ] = discount_values
    frequent_words = (
        unigram_totals.where("length(entries) > 0").select("model", "entries").toArrow()
    )
    model_totals = unigram_totals.groupBy("model").agg(
        *_sum_columns("count", "times", "n1", "n2"), expr("sum(words - n1 - n2)")
    )
    summaries = {}
    for model, count, frequency, *counts_of_counts in model_totals.collect():
        entries, _ = flatten_binary_column(
            frequent_words.filter(pc.field("model") == model)[
                "entries"
            ].combine_chunks()
        )
        hashes, *count_columns = entries.view(np.int64).reshape(-1, 3).T.copy()
        backoff_mass = (
            discount_tables[model][1, 1:]
            @ counts_of_counts
            / (sum(counts_of_counts) + 1)
        )
        totals = np.array([count, frequency])
        summaries[model] = _ModelSummary(
            discount_tables[model],
            totals,
            backoff_mass,
            pd.Index(hashes),
            _append_default(np.stack(count_columns, 1), 0),
        )
    return summaries


def _parts(
    packs: Iterable[tuple], field: str, dtype: np.dtype, width: int
) -> Iterator[tuple[list, np.ndarray]]:
    """Yield batches of packs, each with its binary `field` decoded into one array of `width` columns."""
    packs = iter(packs)
    get_payload = attrgetter(field)
    while True:
        batch = []
        remaining_bytes = NGRAMS_PER_BATCH * width * dtype.itemsize
        while remaining_bytes > 0 and (pack := next(packs, None)):
            batch.append(pack)
            remaining_bytes -= len(get_payload(pack))
        if not batch:
            return
        yield batch, np.frombuffer(b"".join(map(get_payload, batch)), dtype).reshape(
            -1, width
        )


def _empty_entries(size: int) -> np.ndarray:
    return np.empty((0, 3 if size == 1 else 5), np.int64)


def _entry_parts(
    packs: Iterable[_PartialCounts | _NgramPack], size: int
) -> Iterator[tuple[list, np.ndarray]]:
    template = _empty_entries(size)
    return _parts(packs, "entries", template.dtype, template.shape[1])


def _deduplicate_ngrams(
    ngrams: np.ndarray, frequencies: np.ndarray, size: int
) -> _NgramLevel:
    group_ids, hashes = pd.factorize(hash_ngrams(ngrams, size))
    unique_indices = np.empty(len(hashes), np.intp)
    unique_indices[group_ids] = np.arange(len(ngrams))
    frequencies = np.bincount(group_ids, frequencies).astype(np.int64)
    return _NgramLevel(
        ngrams.take(unique_indices, axis=0), hashes, np.bincount(group_ids), frequencies
    )


def _count_ngrams(packs: Iterable[_NgramPack], order: int) -> dict[int, _NgramLevel]:
    level = _deduplicate_ngrams(np.empty((0, order), WORD), np.empty(0), order)
    for _, ngrams in _parts(packs, "grams", WORD, order):
        level = _deduplicate_ngrams(
            np.concatenate([level.grams, ngrams]),
            np.append(level.times, np.ones(len(ngrams))),
            order,
        )
    levels = {order: level._replace(counts=level.times)}
    for size in range(order - 1, 0, -1):
        level = levels[size] = _deduplicate_ngrams(level.grams, level.times, size)
    return levels


def _compute_context_stats(level: _NgramLevel, size: int) -> tuple[np.ndarray, ...]:
    """Return each context's hash, its total count, and the number of its n-grams with counts 1, 2 and 3+."""
    group_ids, hashes = pd.factorize(hash_contexts(level.grams, size))
    counts_of_counts = np.bincount(
        3 * group_ids + np.minimum(level.counts, 3) - 1, minlength=3 * len(hashes)
    )
    return (
        hashes,
        np.bincount(group_ids, level.counts).astype(np.int64),
        *counts_of_counts.reshape(-1, 3).T,
    )


def _count_bucket_ngrams(
    rows: Iterator[tuple], order: int, first_split: int, shards: int
) -> Iterator[dict]:
    def iter_packs(
        group: Iterator[tuple], scoring_models: set[int]
    ) -> Iterator[_NgramPack]:
        for *pack, scoring_model in group:
            scoring_models.add(scoring_model)
            yield _NgramPack(*pack)

    def partition_by_shard(hashes: np.ndarray, *count_columns: np.ndarray) -> dict:
        shard_ids = (mix64(hashes) % shards).astype(np.min_scalar_type(shards))
        entries = np.stack([hashes, *count_columns], 1).take(
            np.argsort(shard_ids, kind="stable"), 0
        )
        sizes = np.bincount(shard_ids)
        return {
            "shard": np.flatnonzero(sizes),
            "entries": to_binary_column(entries, sizes[sizes > 0] * entries.shape[1]),
        }

    for (bucket, model), group in groupby(rows, itemgetter(0, 1)):
        scoring_models: set[int] = set()
        for size, level in _count_ngrams(
            iter_packs(group, scoring_models), order
        ).items():
            metadata = {
                "bucket": bucket,
                "model": model,
                "scored": sorted(scoring_models),
                "size": size,
            }
            if size == 1:
                yield partition_by_shard(
                    level.codes, level.counts, level.times
                ) | metadata
                continue
            yield {
                name: (level.counts == k).sum(keepdims=True)
                for k, name in enumerate(_COUNT_CLASSES, 1)
            } | metadata
            if bucket >= first_split:
                yield partition_by_shard(
                    *_compute_context_stats(level, size)
                ) | metadata


def _merge_partial_counts(
    partial_counts: Iterable[_PartialCounts], size: int
) -> np.ndarray:
    """Group the entries by hash and sum their count columns."""
    totals = _empty_entries(size)
    for _, entries in _entry_parts(partial_counts, size):
        hashes, *count_columns = np.concatenate([totals, entries]).T
        group_ids, hashes = pd.factorize(hashes)
        totals = np.stack(
            [
                hashes,
                *(
                    np.bincount(group_ids, column).astype(np.int64)
                    for column in count_columns
                ),
            ],
            1,
        )
    return totals


def _aggregate_shards(rows: Iterator[tuple], least_frequent: int) -> Iterator[dict]:
    for (_, size, model), group in groupby(
        map(_PartialCounts._make, rows), attrgetter("shard", "size", "model")
    ):
        totals, metadata = _empty_entries(size), {"model": model, "size": size}
        for role, partial_counts in groupby(group, attrgetter("role")):
            if role == _TO_SCORE:
                yield from (
                    result | metadata
                    for result in _lookup_bucket_entries(partial_counts, totals, size)
                )
                continue
            totals = _merge_partial_counts(partial_counts, size)
            if size == 1:
                _, counts, frequencies = totals.T
                frequent_words, totals = (
                    totals[frequencies >= least_frequent],
                    totals[frequencies < least_frequent],
                )
                stats = {
                    "words": len(counts),
                    "count": counts.sum(),
                    "times": frequencies.sum(),
                }
                stats |= {
                    name: (counts == k).sum()
                    for k, name in enumerate(_COUNT_CLASSES, 1)
                }
                yield {
                    "entries": pa.array([frequent_words.tobytes()])
                } | stats | metadata


def _lookup_bucket_entries(
    partial_counts: Iterable[_PartialCounts], totals: np.ndarray, size: int
) -> Iterator[dict]:
    """Look up the entries in `totals` for the words or contexts of the n-grams that each bucket has to score."""
    index = pd.Index(totals[:, 0].copy())
    for batch, requested in _entry_parts(partial_counts, size):
        indices = index.get_indexer(requested[:, 0])
        buckets = np.repeat(
            [row.bucket for row in batch],
            [len(row.entries) // requested[0].nbytes for row in batch],
        )
        buckets = buckets[indices >= 0]
        matched = totals.take(indices[indices >= 0], axis=0)
        if len(matched):
            starts, sizes = runs(run_start_mask(buckets))
            yield {
                "bucket": buckets[starts],
                "entries": to_binary_column(matched, sizes * matched.shape[1]),
            }


def _score_buckets(
    rows: Iterator[tuple], summaries: Broadcast, order: int
) -> Iterator[dict]:
    for (_, model), group in groupby(
        map(_NgramPack._make, rows), attrgetter("bucket", "model")
    ):
        levels, entries = _count_ngrams([], order), {}
        for role, packs in groupby(group, attrgetter("role")):
            if role == _TO_COUNT:
                levels = _count_ngrams(packs, order)
            elif role != _TO_SCORE:
                # Deduplicate, since texts with different training models may have requested the same entry.
                received = np.concatenate(
                    [batch for _, batch in _entry_parts(packs, role)]
                )
                entries[role] = received[~pd.Index(received[:, 0]).duplicated()]
            else:
                scorer = (
                    _BucketScorer(summaries.value[model], levels, entries)
                    if model in summaries.value
                    else None
                )
                for batch, ngrams in _parts(packs, "grams", WORD, order):
                    yield _sum_scores_by_text(
                        batch,
                        *(
                            scorer.probabilities(ngrams)
                            if scorer
                            else np.ones((2, len(ngrams)))
                        ),
                    )


def _sum_scores_by_text(
    packs: list[_NgramPack], probs: np.ndarray, unigram_probs: np.ndarray
) -> dict:
    owners = np.frombuffer(b"".join(pack.owners for pack in packs), OWNER)
    pack_offsets = np.cumsum(
        [0, *(len(pack.owners) // OWNER.itemsize for pack in packs)]
    )
    is_run_start = run_start_mask(owners)
    is_run_start[pack_offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    sums = np.stack(
        [
            np.add.reduceat(scores, starts)
            for scores in (-np.log(probs), np.log(probs / unigram_probs))
        ],
        1,
    )
    texts_per_pack = np.diff(np.searchsorted(starts, pack_offsets))
    return {
        "chunk": np.array([pack.chunk for pack in packs]),
        "owners": to_binary_column(owners.take(starts), texts_per_pack),
        "sums": to_binary_column(sums, 2 * texts_per_pack),
    }


def _sum_chunks(rows: Iterator[tuple]) -> Iterator[dict]:
    """Aggregate the partial sums into one row per text. A chunk receives at most one pair of sums per n-gram."""
    for chunk, group in groupby(rows, itemgetter(0)):
        _, owners, sums = zip(*group)
        owners, sums = np.frombuffer(b"".join(owners), OWNER), np.frombuffer(
            b"".join(sums)
        ).reshape(-1, 2)
        distinct_owners = np.flatnonzero(np.bincount(owners))
        surprisal, gain = (
            np.bincount(owners, column).take(distinct_owners) for column in sums.T
        )
        yield {
            "owner": distinct_owners,
            "chunk": chunk,
            "surprisal": surprisal,
            "gain": gain,
        }


def _append_default(values: np.ndarray, default: int) -> np.ndarray:
    """Append `default` to `values`, so that the -1 that `get_indexer` returns for a missing hash selects it."""
    return np.concatenate([values, np.full((1, *values.shape[1:]), default)])


class _BucketScorer:
    """Scores one bucket's n-grams, holding only the part of the model that they need."""

    def __init__(
        self,
        summary: _ModelSummary,
        levels: dict[int, _NgramLevel],
        entries: dict[int, np.ndarray],
    ):
        rare_words = entries.get(1, _empty_entries(1))
        self._summary = summary
        self._rare = pd.Index(rare_words[:, 0])
        self._rare_counts = _append_default(rare_words[:, 1:], 0)
        self._sizes = {}
        for size in range(2, len(levels) + 1):
            level, level_discounts = levels[size], summary.discounts[size]
            context_hashes, totals, *counts_of_counts = (
                entries[size].T
                if size in entries
                else _compute_context_stats(level, size)
            )
            discounted_counts = _append_default(
                level.counts - level_discounts.take(level.counts, mode="clip"), 0
            )
            backoff_mass = _append_default(
                sum(
                    discount * count
                    for discount, count in zip(level_discounts[1:], counts_of_counts)
                ),
                1,
            )
            self._sizes[size] = (
                pd.Index(level.codes),
                discounted_counts,
                pd.Index(context_hashes),
                backoff_mass,
                _append_default(totals, 1),
            )

    def probabilities(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability of each n-gram's last word given its context, and its unigram probability."""
        summary = self._summary
        word_hashes = hash_ngrams(ngrams, 1)
        indices = summary.frequent.get_indexer(word_hashes)
        counts = summary.frequent_counts.take(indices, axis=0)
        rare_indices = np.flatnonzero(indices < 0)
        counts[rare_indices] = self._rare_counts.take(
            self._rare.get_indexer(word_hashes[rare_indices]), axis=0
        )
        adjustment = summary.spare_per_word - summary.discounts[1].take(
            counts[:, 0], mode="clip"
        )
        probs, unigram_probs = (
            (count + adjustment) / total
            for count, total in zip(counts.T, summary.totals)
        )
        for size, (
            ngram_lookup,
            discounted_counts,
            context_lookup,
            backoff_mass,
            totals,
        ) in self._sizes.items():
            context_hashes = hash_contexts(ngrams, size)
            context_indices = context_lookup.get_indexer(context_hashes)
            ngram_indices = ngram_lookup.get_indexer(context_hashes + word_hashes)
            probs = (
                discounted_counts.take(ngram_indices)
                + backoff_mass.take(context_indices) * probs
            ) / totals.take(context_indices)
        return probs, unigram_probs
