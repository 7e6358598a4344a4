"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a suffix automaton and broadcast, so documents are scanned without a shuffle.
A benchmark too large for one broadcast is split into shards, and the documents are scanned once per shard.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, length, lit, octet_length

from fleetledger.llm.spans import SPANS_TYPE, merge_spans, remove_word_spans
from fleetledger.llm.suffix_automaton import WindowAutomaton
from fleetledger.llm.tasks import to_utf8_bytes, with_row_results
from fleetledger.operators.running import hash_bucket_and_order, exclusive_prefix_sum
from fleetledger.sources.scratch import materialize, release, replace_materialized

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if WORD_PATTERN.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()

_MATCHES_SCHEMA = f"n_words bigint, longest_match bigint, hit_spans {SPANS_TYPE}, item_ids array<string>, clean_text string"


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    max_hit_percent: int = 5,
    shard_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with `benchmark` (`item_id`, `text`) and its cleaned text.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Matching ignores
    ASCII case, and every document word inside a matched window counts as a hit. The added columns are:

    - `n_words`, `n_hit` and `hit_spans`: the word count, hit count and maximal ranges of hit words;
    - `longest_match`: the length in words of the longest match with a single item that ends in a hit;
    - `item_ids`: the ids of items with a matched window, as sorted strings;
    - `clean_text`: the text with the hit spans removed;
    - `contaminated`: whether hits make up at least `max_hit_percent` of the words, so the document should be dropped.

    Each automaton holds at most `shard_bytes` of items plus one extra item. Sharding does not affect the result.

    Null and empty texts have no words and are left unchanged. Items with a null id produce hits but are omitted
    from `item_ids`, and duplicate items count once. An empty benchmark produces no hits. Texts are not truncated.
    All input rows are returned regardless of id, including duplicates. Other columns are preserved unless their
    names collide with an output column.
    """
    defaults = {
        "longest_match": lit(0),
        "hit_spans": expr(f"cast(array() AS {SPANS_TYPE})"),
    }
    scanned = materialized = docs.withColumns(
        {**defaults, "item_ids": array().cast("array<string>")}
    )
    for shard_idx, items in enumerate(_iter_benchmark_shards(benchmark, shard_bytes)):
        if shard_idx:
            scanned = materialized = replace_materialized(
                materialized, scanned.drop("clean_text")
            )
        automaton = docs.sparkSession.sparkContext.broadcast(
            WindowAutomaton(items, window_words)
        )
        scanned = with_row_results(
            scanned,
            _MATCHES_SCHEMA,
            partial(_scan, automaton),
            to_utf8_bytes(),
            "longest_match",
            "hit_spans",
            "item_ids",
        )
    return scanned.withColumns(
        {
            "clean_text": coalesce("clean_text", col("text").cast("string")),
            "n_hit": expr(
                "aggregate(hit_spans, 0L, (total, span) -> total + span['end'] - span['start'])"
            ),
        }
    ).withColumn(
        "contaminated",
        (col("n_hit") > 0) & (100 * col("n_hit") >= max_hit_percent * col("n_words")),
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Yield each benchmark shard as a list of (item id, words) pairs. At least one shard is always yielded."""
    items = benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes().alias("text")
    ).distinct()
    size = length("text") + coalesce(octet_length("item_id"), lit(0)) + 1
    with_offsets, total_bytes = exclusive_prefix_sum(
        items, *hash_bucket_and_order(items, "item_id", "text"), size, "offset"
    )
    sharded = materialize(
        with_offsets.selectExpr(f"offset div {shard_bytes} AS shard", "item_id", "text")
    )
    for shard_idx in range(total_bytes // shard_bytes + 1):
        rows = sharded.filter(col("shard") == shard_idx).collect()
        if rows or not shard_idx:
            yield [(row.item_id, _words(bytes(row.text))) for row in rows]
    release(sharded)


def _scan(
    automaton: Broadcast,
    text: bytes,
    longest: int,
    earlier: list[dict],
    item_ids: list[str],
) -> tuple:
    """Merge one shard's matches with those from earlier shards. The cleaned text is None if nothing was removed."""
    words = _words(text)
    spans = [(span["start"], span["end"]) for span in earlier]
    windows = set()
    for start, end, window, match_length in automaton.value.occurrences(words):
        spans.append((start, end))
        windows.add(window)
        longest = max(longest, match_length)
    spans = merge_spans(spans)
    hit_ids = set(item_ids).union(
        *(automaton.value.items_of[window] for window in windows)
    ) - {None}
    return (
        len(words),
        longest,
        spans,
        sorted(hit_ids),
        remove_word_spans(text, WORD_PATTERN, spans) if spans else None,
    )
