"""Extract word n-grams from a corpus, bucket them by their second-to-last word and pack them for the shuffle.

Texts are materialized once, as dictionary-encoded chunks of about two bytes per word. Their n-grams are several
times larger, so they are regenerated for one range of buckets at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from fleetledger.llm.arrays import (
    GOLDEN_RATIO_64,
    dictionary_encode_words,
    run_start_mask,
    runs,
)
from fleetledger.llm.tasks import (
    ddl_to_arrow_schema,
    build_record_batch,
    flat_map,
    map_batches,
    batches_to_rows,
    store,
    to_utf8_bytes,
)

WORD, OWNER = np.dtype("<u4"), np.dtype("<u2")
CHUNK_TEXTS = 2**16
# Words map to buckets through a hash slot (the low bits of the hash), so the lookup table has a fixed size.
NUM_SLOTS = 2**16
# Target n-gram count for a multi-slot bucket, and the threshold above which a skewed slot is split across buckets.
BUCKET_GRAMS, SPLIT_GRAMS = 2**20, 2**21
# Number of sequential shuffle passes, each covering one range of buckets.
PASSES = 8
# A pass uses only some of each chunk's n-grams, so a task reads enough chunks to produce about this many.
NGRAMS_PER_TASK = 2**22

CHUNK_WORD_COLUMNS = ("lengths", "vocabulary", "ranks")
_CHUNKS_SCHEMA = "counted bigint, scored bigint, keys array<bigint>, lengths array<int>, vocabulary array<binary>, ranks binary"
_PACKS_SCHEMA = "bucket int, chunk bigint, counted bigint, scored bigint, grams binary, owners binary"


def store_chunks(
    docs: DataFrame,
    key: Column,
    training_model: Column,
    scoring_model: Column,
    order: int,
) -> DataFrame:
    """Materialize texts as numbered chunks, grouped by training and scoring model. Empty words mark text boundaries."""
    texts_df = docs.select(
        *(column.cast("bigint") for column in (training_model, scoring_model, key)),
        to_utf8_bytes(),
    )
    schema = ddl_to_arrow_schema(_CHUNKS_SCHEMA)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                build_record_batch(schema, 1, **chunk)
                for chunk in _encode_chunks(batch, order)
            )

    chunks_df = map_batches(
        texts_df.toDF("counted", "scored", "key", "text"),
        _CHUNKS_SCHEMA,
        encode_batches,
    )
    # Hash only the distinct words in each chunk, storing each hash as four big-endian bytes.
    hashes = expr(
        "unhex(concat_ws('', transform(vocabulary, word -> lpad(hex(hash(word) & 4294967295), 8, '0'))))"
    )
    return store(
        chunks_df.withColumns(
            {"vocabulary": hashes, "chunk": monotonically_increasing_id()}
        )
    )


def hash_contexts(ngrams: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size` - 1 words before the last. Column n of `ngrams` holds the word n positions before the last."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for position in range(1, size):
        hashes += ngrams[:, position]
        hashes *= np.uint64(GOLDEN_RATIO_64)
    return hashes.view(np.int64)


def hash_ngrams(ngrams: np.ndarray, size: int) -> np.ndarray:
    """Hash the last `size` words of each n-gram. For unigrams, this is the word hash itself."""
    return hash_contexts(ngrams, size) + ngrams[:, 0]


@dataclass(frozen=True)
class BucketPartitioner:
    """Maps each hash slot to `spread` buckets starting at `first`. An n-gram's last word selects among them."""

    order: int
    first: np.ndarray
    spread: np.ndarray
    n_grams: int

    @classmethod
    def balanced(cls, chunks_df: DataFrame, order: int) -> BucketPartitioner:
        partial_counts_df = map_batches(
            chunks_df.select(*CHUNK_WORD_COLUMNS),
            "slot bigint, count bigint",
            _count_slots,
        )
        slot_counts = store(
            partial_counts_df.groupBy("slot").agg(F.sum("count").alias("count"))
        ).toArrow()
        slot_sizes = np.zeros(NUM_SLOTS, np.int64)
        slot_sizes[slot_counts["slot"].to_numpy()] = slot_counts["count"].to_numpy()
        buckets_per_slot = np.maximum(-(-slot_sizes // SPLIT_GRAMS), 1)
        is_skewed = buckets_per_slot > 1
        first_bucket = np.cumsum(slot_sizes * ~is_skewed) // BUCKET_GRAMS
        first_bucket[is_skewed] = (
            first_bucket[-1]
            + 1
            + np.cumsum(buckets_per_slot[is_skewed])
            - buckets_per_slot[is_skewed]
        )
        return cls(
            order,
            first_bucket.astype(np.uint32),
            buckets_per_slot.astype(np.uint32),
            int(slot_sizes.sum()),
        )

    @property
    def count(self) -> int:
        return int((self.first + self.spread).max())

    @property
    def first_split(self) -> int:
        """The first bucket of the split slots. From here on, a bucket holds only some of a context's next words."""
        return int(self.first[self.spread > 1].min(initial=self.count))

    def passes(self) -> list[range]:
        step = math.ceil(self.count / PASSES)
        return [range(start, start + step) for start in range(0, self.count, step)]

    def grams(
        self, bucket_range: range, lengths: np.ndarray, vocabulary: bytes, ranks: bytes
    ) -> tuple[np.ndarray, ...]:
        """Return a chunk's n-grams in `bucket_range`, sorted by bucket, with their bucket ids and text indices."""
        word_hashes, ranks = _decode_chunk(lengths, vocabulary, ranks)
        slot_mask = (self.first < bucket_range.stop) & (
            self.first + self.spread > bucket_range.start
        )
        context_mask = slot_mask.take(word_hashes % NUM_SLOTS).take(ranks)
        starts = np.cumsum(lengths) - lengths
        # Exclude n-grams that would end in a start marker.
        context_mask[starts[:, None] + np.arange(-1, self.order - 2)] = False
        ends = np.flatnonzero(context_mask) + 1
        ngrams = np.stack(
            [word_hashes.take(ranks.take(ends - n)) for n in range(self.order)], axis=1
        )
        slots = (ngrams[:, 1] % NUM_SLOTS).astype(np.intp)
        bucket_ids = self.first.take(slots) + ngrams[:, 0] % self.spread.take(slots)
        selected = np.flatnonzero(
            (bucket_ids >= bucket_range.start) & (bucket_ids < bucket_range.stop)
        )
        bucket_offsets = (bucket_ids.take(selected) - bucket_range.start).astype(
            np.min_scalar_type(len(bucket_range))
        )
        selected = selected.take(np.argsort(bucket_offsets, kind="stable"))
        text_indices = np.repeat(np.arange(len(lengths), dtype=OWNER), lengths)
        return (
            ngrams.take(selected, axis=0),
            bucket_ids.take(selected),
            text_indices.take(ends.take(selected)),
        )

    def packs(self, chunks_df: DataFrame, bucket_range: range) -> DataFrame:
        """Return one row per chunk and bucket in `bucket_range`, with `grams` in text order and text indices in `owners`."""

        def pack_chunk(
            chunk_id: int,
            training_model: int,
            scoring_model: int,
            *word_columns: np.ndarray | bytes,
        ) -> Iterator[tuple]:
            ngrams, bucket_ids, text_indices = self.grams(bucket_range, *word_columns)
            for start, size in zip(*runs(run_start_mask(bucket_ids))):
                run = slice(start, start + size)
                yield int(
                    bucket_ids[start]
                ), chunk_id, training_model, scoring_model, ngrams[
                    run
                ].tobytes(), text_indices[
                    run
                ].tobytes()

        parallelism = chunks_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism,
            self.n_grams * len(bucket_range) // (self.count * NGRAMS_PER_TASK),
        )
        return flat_map(
            chunks_df.select(
                "chunk", "counted", "scored", *CHUNK_WORD_COLUMNS
            ).coalesce(num_partitions),
            _PACKS_SCHEMA,
            pack_chunk,
        )


def _encode_chunks(batch: pa.RecordBatch, order: int) -> Iterator[dict[str, object]]:
    """Encode words as frequency ranks, stored in byte planes (least significant first) for better compression."""
    models = batch.select(["counted", "scored"]).to_pandas()
    for (training_model, scoring_model), row_indices in models.groupby(
        ["counted", "scored"]
    ).indices.items():
        for start in range(0, len(row_indices), CHUNK_TEXTS):
            texts = batch.take(row_indices[start : start + CHUNK_TEXTS])
            word_ids, lengths, words = dictionary_encode_words(texts["text"])
            ends = np.cumsum(lengths)
            word_ids = np.insert(
                word_ids,
                np.append(np.repeat(ends - lengths, order - 1), ends),
                len(words),
            )
            frequencies = np.bincount(word_ids)
            by_frequency = np.argsort(-frequencies)
            words = pa.concat_arrays([words, pa.array([b""])]).take(
                by_frequency[: np.count_nonzero(frequencies)]
            )
            ranks = np.argsort(by_frequency).astype(WORD).take(word_ids)
            byte_planes = (
                ranks.view(np.uint8)
                .reshape(-1, WORD.itemsize)
                .T[: math.ceil(len(words).bit_length() / 8)]
            )
            yield {
                "counted": training_model,
                "scored": scoring_model,
                "keys": texts["key"].to_pylist(),
                "lengths": (lengths + order).tolist(),
                "vocabulary": pa.ListArray.from_arrays([0, len(words)], words),
                "ranks": byte_planes.copy().tobytes(),
            }


def _decode_chunk(
    lengths: np.ndarray, vocabulary: bytes, byte_planes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    *lower_planes, highest_plane = np.frombuffer(byte_planes, np.uint8).reshape(
        -1, lengths.sum()
    )
    ranks = highest_plane.astype(np.uint32)
    for plane in reversed(lower_planes):
        ranks <<= 8
        ranks |= plane
    return np.frombuffer(vocabulary, ">u4").astype(WORD), ranks


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slot_sizes = np.zeros(NUM_SLOTS, np.int64)
    for chunk in batches_to_rows(batches):
        word_hashes, ranks = _decode_chunk(*chunk)
        np.add.at(slot_sizes, word_hashes % NUM_SLOTS, np.bincount(ranks))
    yield pa.record_batch(
        {"slot": np.flatnonzero(slot_sizes), "count": slot_sizes[slot_sizes > 0]}
    )
