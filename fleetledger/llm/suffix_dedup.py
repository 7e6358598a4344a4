"""Exact substring deduplication using a suffix array built block by block with prefix-free parsing.

A window is a substring of the minimum length that counts as a duplicate. Its anchor is its rolling-hash minimizer.
Identical windows have the same anchor, so partitioning the suffix array by anchor keeps them together. Consecutive
windows with the same anchor form a segment.

1. Deduplicate identical texts.
2. Shuffle only the anchors, and filter out segments whose anchor occurs once, since they cannot have duplicates.
3. Partition the remaining segments into blocks by anchor. Blocks are highly repetitive, which makes prefix-free
   parsing efficient. Identical windows are adjacent in suffix order, so each run gives their earliest document.
4. Merge windows that also occur in a document with a smaller id into spans, and remove those spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from fleetledger.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    mix64,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    runs,
    sliding_window_argmin,
)
from fleetledger.llm.prefix_free_parsing import argsort_suffixes
from fleetledger.llm.spans import SPANS_TYPE
from fleetledger.llm.tasks import map_batches, store, unique_column_name, to_utf8_bytes
from fleetledger.sources.scratch import release, replace_materialized

MAX_DOC_ID = 2**63 - 1
# Bytes of text per slice (hashed at once, sized to fit the CPU cache), per chunk (packed together for the shuffle)
# and per bucket (anchors compared in one task).
SLICE_BYTES = 2**15
CHUNK_BYTES = 2**23
BUCKET_BYTES = 2**23
# Average number of distinct segments per block. Anchors with more than this are treated as skewed and split.
BLOCK_SEGMENTS = 2048

# Segments are packed for the shuffle, one binary column per field: the anchor's upper 32 bits, the text key, the
# offset of the first window and the window count.
_FIELD_DTYPES = {
    "tag": np.uint32,
    "key": np.int64,
    "start": np.int32,
    "windows": np.int16,
}
_PACKED_SCHEMA = f"route bigint, bucket bigint, {', '.join(f'{name} binary' for name in _FIELD_DTYPES)}"


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 50, block_segments: int = BLOCK_SEGMENTS
) -> DataFrame:
    """Deduplicate substrings across documents, adding `removed_spans` and the remaining UTF-8 as `kept_bytes`.

    A byte is removed if it is in a substring of `min_bytes` that also occurs in an input document with a smaller id.
    The spans are the maximal removed ranges. They may split a multi-byte character, so `kept_bytes` is binary.

    Null text is treated as empty, and texts are never truncated. Null ids sort last, and rows with the same id are
    not deduplicated against each other. All rows and columns are preserved, except that existing columns with the
    output names are overwritten. `block_segments` does not affect the result.
    """
    if not 2 <= min_bytes <= SLICE_BYTES:
        raise ValueError(f"min_bytes must be from 2 to {SLICE_BYTES}")
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))
    digest = unhex(sha2(to_utf8_bytes(), 256))
    texts_df = store(
        docs.groupBy(digest.alias("digest"))
        .agg(F.min(doc_id).alias("first_id"), any_value(to_utf8_bytes()).alias("text"))
        .withColumns({"key": monotonically_increasing_id(), "size": length("text")})
    )
    segments_df = _segments_with_shared_anchors(texts_df, min_bytes)
    metadata_df = replace_materialized(texts_df, texts_df.drop("text"))
    balanced_df = _split_skewed_anchors(segments_df, min_bytes, block_segments)
    first_occurrences_df = _find_first_occurrences(
        balanced_df, min_bytes, block_segments
    )
    duplicates_df = balanced_df.join(
        first_occurrences_df, ["anchor", "variant"]
    ).filter("owner < first_id")
    join_key = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_found")
    results_df = store(
        metadata_df.join(
            _merge_repeat_spans(duplicates_df, min_bytes), "key", "left"
        ).select(
            col("digest").alias(join_key), struct("first_id", "spans").alias(result_col)
        )
    )
    release(metadata_df, segments_df, first_occurrences_df)

    size = length(to_utf8_bytes())
    is_duplicate = (doc_id > col(result_col)["first_id"]) & (size >= min_bytes)
    spans = when(is_duplicate, array(struct(lit(0), size)).cast(SPANS_TYPE)).otherwise(
        col(result_col)["spans"]
    )
    return (
        docs.withColumn(join_key, digest)
        .join(results_df, join_key)
        .withColumn("removed_spans", coalesce(spans, array().cast(SPANS_TYPE)))
        .withColumn(
            "kept_bytes", _remove_byte_spans(to_utf8_bytes(), col("removed_spans"))
        )
        .drop(join_key, result_col)
    )


def _segments_with_shared_anchors(texts_df: DataFrame, min_bytes: int) -> DataFrame:
    num_buckets = (texts_df.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES + 1
    locations_df = store(
        map_batches(
            texts_df.select("key", "text"),
            _PACKED_SCHEMA,
            partial(_pack_segments, min_bytes=min_bytes, buckets=num_buckets),
        )
        .groupBy("route")
        .applyInArrow(
            _filter_repeated_anchors,
            "anchor bigint, key bigint, start int, windows smallint",
        )
        .groupBy("key")
        .agg(collect_set(struct("anchor", "start", "windows")).alias("places"))
    )
    segments_df = store(
        texts_df.join(locations_df, "key")
        .selectExpr("key", "first_id", "text", "inline(places)")
        .withColumn(
            "segment", expr(f"substr(text, start + 1, windows + {min_bytes - 1})")
        )
        .drop("text", "windows")
    )
    release(locations_df)
    return segments_df


def _pack_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack segments by anchor bucket, sending only each chunk's first segment per anchor to avoid bucket skew.

    Anchors that repeat within a chunk need no cross-chunk comparison, so their segments get a per-chunk shuffle key.
    """
    for batch in batches:
        data, offsets = flatten_binary_column(batch["text"])
        for chunk_start in range(0, len(data), CHUNK_BYTES):
            slice_starts = range(
                chunk_start, min(chunk_start + CHUNK_BYTES, len(data)), SLICE_BYTES
            )
            segments = [
                _extract_segments(data, offsets, low, min_bytes) for low in slice_starts
            ]
            anchors, row_indices, starts, window_counts = map(
                np.concatenate, zip(*segments)
            )
            fields = (
                anchors >> np.uint64(32),
                batch["key"].to_numpy()[row_indices],
                starts,
                window_counts,
            )
            bucket_ids = (anchors.astype(np.uint32) % buckets).astype(np.int64)
            _, first_indices, inverse, counts = np.unique(
                anchors, return_index=True, return_inverse=True, return_counts=True
            )
            chunk_keys = np.full(
                len(bucket_ids), ~abs(hash((batch["key"][0].as_py(), chunk_start)))
            )
            for shuffle_keys, indices in (
                (bucket_ids, first_indices),
                (chunk_keys, np.flatnonzero(counts[inverse] > 1)),
            ):
                indices = np.sort(bucket_ids[indices] << 32 | indices) & 2**32 - 1
                run_starts, run_lengths = runs(run_start_mask(bucket_ids[indices]))
                packed = (
                    to_binary_column(f[indices].astype(dtype), run_lengths)
                    for f, dtype in zip(fields, _FIELD_DTYPES.values())
                )
                columns = [
                    shuffle_keys[indices[run_starts]],
                    bucket_ids[indices[run_starts]],
                    *packed,
                ]
                yield pa.record_batch(columns, ["route", "bucket", *_FIELD_DTYPES])


def _extract_segments(
    data: np.ndarray, offsets: np.ndarray, low: int, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, row index, start and window count of each segment starting in the slice at offset `low`."""
    hash_width = min_bytes // 2
    hashes = rolling_hashes(data[low : low + SLICE_BYTES + min_bytes - 1], hash_width)
    minimizer_indices = sliding_window_argmin(hashes, min_bytes - hash_width + 1)
    is_start = run_start_mask(minimizer_indices)
    # Also split segments at the start of each text and where windows begin to overlap the next text.
    local_offsets = (
        offsets[slice(*np.searchsorted(offsets, [low, low + SLICE_BYTES + min_bytes]))]
        - low
    )
    split_points = np.concatenate([local_offsets, local_offsets - min_bytes + 1])
    is_start[split_points[(split_points >= 0) & (split_points < len(is_start))]] = True
    starts, window_counts = runs(is_start)
    row_indices = np.searchsorted(offsets, low + starts, side="right") - 1
    in_bounds = low + starts + min_bytes <= offsets[row_indices + 1]
    return tuple(
        field[in_bounds]
        for field in (
            mix64(hashes[minimizer_indices[starts]]),
            row_indices,
            low + starts - offsets[row_indices],
            window_counts,
        )
    )


def _filter_repeated_anchors(group: pa.Table) -> pa.Table:
    tags, *location_fields = (
        flatten_binary_column(group[name].combine_chunks())[0].view(dtype)
        for name, dtype in _FIELD_DTYPES.items()
    )
    segment_counts = pc.binary_length(group["tag"]).to_numpy() // tags.itemsize
    anchors = np.repeat(group["bucket"].to_numpy(), segment_counts) << 32 | tags
    order = np.argsort(anchors)
    _, counts = runs(run_start_mask(anchors[order]))
    repeated_indices = np.sort(order[np.repeat(counts > 1, counts)])
    return pa.table(
        [field[repeated_indices] for field in (anchors, *location_fields)],
        ["anchor", "key", "start", "windows"],
    )


def _split_skewed_anchors(
    segments_df: DataFrame, min_bytes: int, max_segments: int
) -> DataFrame:
    """Split the segments of anchors with more than `max_segments` distinct segments into single windows.

    Each such window is anchored by its own hash. Also adds `variant`, a hash identifying a segment within its anchor.
    """
    cardinality_df = segments_df.groupBy("anchor").agg(
        count_distinct(xxhash64("segment")).alias("kinds")
    )
    return (
        segments_df.join(
            store(cardinality_df.filter(col("kinds") > max_segments)), "anchor", "left"
        )
        .withColumn("size", expr(f"if(kinds IS NULL, length(segment), {min_bytes})"))
        .withColumn("shift", expr("explode(sequence(0, length(segment) - size))"))
        .withColumns(
            {
                "start": expr("start + shift"),
                "segment": expr("substr(segment, shift + 1, size)"),
            }
        )
        .withColumn("anchor", expr("if(kinds IS NULL, anchor, xxhash64(segment))"))
        .select(*segments_df.columns, xxhash64("anchor", "segment").alias("variant"))
    )


def _find_first_occurrences(
    segments_df: DataFrame, min_bytes: int, block_segments: int
) -> DataFrame:
    """Return each distinct segment's window runs whose earliest document (`owner`) precedes the segment's latest."""
    doc_id_bounds = F.min("first_id").alias("low"), F.max("first_id").alias("high")
    distinct_df = store(
        segments_df.groupBy("anchor", "variant", "segment").agg(*doc_id_bounds)
    )
    block_id = pmod(xxhash64("anchor"), lit(distinct_df.count() // block_segments + 1))
    output_schema = (
        "anchor bigint, variant bigint, offset bigint, windows bigint, owner bigint"
    )
    blocks = distinct_df.withColumn("block", block_id).groupBy("block")
    first_occurrences_df = store(
        blocks.applyInArrow(
            lambda block: _find_window_owners(block, min_bytes), output_schema
        )
    )
    release(distinct_df)
    return first_occurrences_df


def _find_window_owners(block: pa.Table, min_bytes: int) -> pa.Table:
    segments = block["segment"].combine_chunks()
    text, segment_offsets = flatten_binary_column(segments)
    window_counts = np.diff(segment_offsets) - min_bytes + 1
    row_indices = np.repeat(np.arange(len(segments)), window_counts)
    positions = concat_ranges(segment_offsets[:-1], window_counts)

    order = argsort_suffixes(text, positions, min_bytes)
    sorted_windows = (
        sliding_window_view(text, min_bytes)[positions[order]]
        .view(f"S{min_bytes}")
        .ravel()
    )
    run_starts, run_lengths = runs(run_start_mask(sorted_windows))
    owner_ids = np.empty(len(positions), np.int64)
    owner_ids[order] = np.repeat(
        np.minimum.reduceat(block["low"].to_numpy()[row_indices[order]], run_starts),
        run_lengths,
    )

    run_starts, run_lengths = runs(
        run_start_mask(row_indices) | run_start_mask(owner_ids)
    )
    is_duplicate = (
        owner_ids[run_starts] < block["high"].to_numpy()[row_indices[run_starts]]
    )
    run_starts, run_lengths = run_starts[is_duplicate], run_lengths[is_duplicate]
    key_columns = {
        name: block[name].take(row_indices[run_starts])
        for name in ("anchor", "variant")
    }
    run_offsets = positions[run_starts] - segment_offsets[row_indices[run_starts]]
    return pa.table(
        {
            **key_columns,
            "offset": run_offsets,
            "windows": run_lengths,
            "owner": owner_ids[run_starts],
        }
    )


def _merge_repeat_spans(duplicates_df: DataFrame, min_bytes: int) -> DataFrame:
    """Merge overlapping or adjacent window runs into spans. Runs never nest, so comparing neighbours is enough."""
    run_expr = f"struct(start + offset AS low, start + offset + windows + {min_bytes - 1} AS high)"
    starts_expr = "filter(runs, (run, n) -> n = 0 OR run.low > runs[n - 1].high).low"
    ends_expr = "filter(runs, (run, n) -> n = size(runs) - 1 OR run.high < runs[n + 1].low).high"
    return (
        duplicates_df.groupBy("key")
        .agg(expr(f"sort_array(collect_list({run_expr})) AS runs"))
        .selectExpr(
            "key",
            f"cast(arrays_zip({starts_expr}, {ends_expr}) AS {SPANS_TYPE}) AS spans",
        )
    )


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], lit(0))
    ends = array_append(spans["start"], length(data))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substr(data, start + 1, end - start).cast("string"),
    )
    return concat_ws("", parts).cast("binary")
