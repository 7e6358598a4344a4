"""Remove exact and near-duplicate passages across documents using seed-chain-align.

1. Sketch each document with the minimizers of its word k-mers. Join each seed to the first document containing
   it, so a passage in n documents produces n matches instead of n^2.
2. A passage's seeds may first occur in different documents, none of which contains the whole passage. To handle
   this, reseed spans in which every seed is shared, using all their windows of full passage length.
3. Likewise, an edited passage may not resemble the documents where its seeds first occur. Seeds that occur more
   than twice or produce an isolated hit are therefore also matched to earlier documents with a similar context.
4. Group the matches by source document, chain them, and extract a source excerpt around each chain.
5. Align these excerpts with the later document and remove the duplicate passages from it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    lag,
    lead,
    lit,
    pmod,
    struct,
    xxhash64,
)

from fleetledger.llm.arrays import (
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    runs,
    sliding_window_argmin,
)
from fleetledger.llm.chaining import (
    Match,
    align_chain,
    find_collinear_chains,
    merge_diagonal_matches,
)
from fleetledger.llm.holders import CONTEXTS_SCHEMA, CandidateSourceSearch
from fleetledger.llm.spans import merge_spans, remove_word_spans
from fleetledger.llm.tasks import (
    flat_map,
    store,
    unique_column_name,
    to_utf8_bytes,
    with_row_results,
)
from fleetledger.sources.scratch import release

WORD_PATTERN = re.compile(rb"\S+")
WORD_ID_DTYPE = np.dtype("<u4")
# Target average number of hits per batch for a source document. The source text is indexed once per batch.
HITS_PER_REQUEST = 10_000
# Sentinel for a hit whose position in the source document has not been resolved yet.
UNKNOWN_POSITION = -1

_SKETCHES_SCHEMA = "doc_id bigint, seed array<bigint>, position array<int>"
_CHAINS_SCHEMA = "doc_id bigint, source_id bigint, excerpt_start int, excerpt binary, matches array<array<int>>"
_PASSAGES_TYPE = "array<struct<start: bigint, end: bigint, source_id: bigint, source_start: bigint, identity: double>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 5, min_identity: float = 0.8
) -> DataFrame:
    """Add `n_words`, the `passages` duplicated from documents with smaller ids, `n_removed` and `clean_text`.

    Words are split on ASCII whitespace, with A-Z lowercased. A passage is a span of at least `min_words` words
    whose `identity` with its source (1 - edits per word) is at least `min_identity`. `clean_text` is the text with
    the `n_removed` words of all passages removed. Exact duplicates are always found. Finding an edited passage
    requires an intact seed of `seed_words` consecutive words, regardless of which other documents contain it.
    The part within `min_words` words of that seed must itself qualify as a passage, unless two of the passage's
    seeds first occur in its source.

    The first document keeps its passage, and repeats within a document are preserved. Null and empty texts have no
    words and are unchanged. Texts are not truncated. Rows with a null id are neither modified nor used as sources,
    and rows with the same id are not matched against each other. All rows are returned, and other columns are
    preserved unless their names collide with an output column.
    """
    search = _PassageSearch(min_words, seed_words, min_identity)
    texts = docs.select(
        col("doc_id").cast("bigint"), to_utf8_bytes().alias("text")
    ).dropna(subset=["doc_id"])

    shared_seeds = _find_shared_seeds(
        flat_map(texts, _SKETCHES_SCHEMA, search.sketch_minimizers)
    )
    candidate_spans = store(_find_candidate_spans(shared_seeds, search))
    window_sketches = flat_map(
        texts.join(candidate_spans, "doc_id"), _SKETCHES_SCHEMA, search.sketch_windows
    )
    window_hits = _find_shared_seeds(window_sketches, repeats_only=True)

    first_source_hits = store(
        _flag_supported_hits(shared_seeds.filter("doc_id > source_id"), search.max_gap)
    )
    unresolved = store(_find_unresolved_seeds(shared_seeds, first_source_hits))
    context_hits = search.holders.hits(
        flat_map(
            texts.join(unresolved, "doc_id"), CONTEXTS_SCHEMA, search.seed_contexts
        )
    )
    release(shared_seeds, candidate_spans, unresolved)

    hits = (
        first_source_hits.filter("accompanied")
        .drop("accompanied", "number")
        .withColumn("length", lit(seed_words))
        .unionByName(window_hits.withColumn("length", lit(min_words)))
        .withColumn("source_position", lit(UNKNOWN_POSITION))
        .unionByName(context_hits.withColumn("length", lit(seed_words)))
    )
    hit_batches = store(_batch_hits_by_source(hits))
    release(window_hits, first_source_hits, context_hits)
    batches_with_text = hit_batches.join(
        texts.withColumnRenamed("doc_id", "source_id"), "source_id"
    )
    chains = flat_map(batches_with_text, _CHAINS_SCHEMA, search.chain_at_source)

    key_col = unique_column_name(docs, "_key")
    chains_col = unique_column_name(docs, "_chains")
    doc_chains = store(
        chains.groupBy("doc_id")
        .agg(collect_list(struct(*chains.columns[1:])))
        .toDF(key_col, chains_col)
    )
    release(hit_batches)
    joined = docs.join(doc_chains, col("doc_id") == col(key_col), "left")
    result_schema = f"n_words bigint, passages {_PASSAGES_TYPE}, n_removed bigint, clean_text string"
    return (
        with_row_results(
            joined, result_schema, search.align_and_cut, to_utf8_bytes(), chains_col
        )
        .withColumn("clean_text", coalesce("clean_text", col("text").cast("string")))
        .drop(key_col, chains_col)
    )


def _find_shared_seeds(sketches: DataFrame, repeats_only: bool = False) -> DataFrame:
    """Return the occurrences of seeds that appear in more than one document.

    `number` is the seed's index in its sketch, and `source_id` is the first document containing it.
    With `repeats_only`, drop `number` and exclude the occurrences in that first document.
    """
    sketches = store(sketches)
    sources = store(
        sketches.selectExpr("doc_id", "explode(seed) AS seed")
        .groupBy("seed")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
        .filter("source_id < last_id")
        .drop("last_id")
    )
    seeds = sketches.selectExpr(
        "doc_id", "posexplode(arrays_zip(seed, position)) AS (number, hit)"
    )
    hits = seeds.select("doc_id", "number", "hit.*").join(sources, "seed")
    hits = store(
        hits.filter("doc_id > source_id").drop("number") if repeats_only else hits
    )
    release(sketches, sources)
    return hits


def _find_candidate_spans(hits: DataFrame, search: _PassageSearch) -> DataFrame:
    """Return, per document, the first and last position of each run of shared seeds long enough to cover a passage."""
    return (
        hits.withColumn(
            "run",
            col("number")
            - dense_rank().over(Window.partitionBy("doc_id").orderBy("number")),
        )
        .groupBy("doc_id", "run")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
        .filter(col("last") - col("first") > search.kmers - 2 * search.window)
        .groupBy("doc_id")
        .agg(collect_list(array("first", "last")).alias("stretches"))
    )


def _flag_supported_hits(hits: DataFrame, max_gap: int) -> DataFrame:
    """Flag hits near a different seed from the same source as `accompanied`. Isolated hits may be coincidental."""
    window_spec = Window.partitionBy("doc_id", "source_id").orderBy("position", "seed")
    supported_by_prev, supported_by_next = (
        (F.abs(shift("position").over(window_spec) - col("position")) <= max_gap)
        & (shift("seed").over(window_spec) != col("seed"))
        for shift in (lag, lead)
    )
    return hits.withColumn(
        "accompanied", coalesce(supported_by_prev | supported_by_next, lit(False))
    )


def _find_unresolved_seeds(
    shared_seeds: DataFrame, first_source_hits: DataFrame
) -> DataFrame:
    """Return, per document, the seeds with an ambiguous source or an isolated hit, along with their positions."""
    ambiguous = shared_seeds.groupBy("seed").count().filter("count > 2").select("seed")
    return (
        shared_seeds.join(
            ambiguous.union(
                first_source_hits.filter("NOT accompanied").select("seed")
            ).distinct(),
            "seed",
            "semi",
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("seed", "position")).alias("seeds"))
        .select("doc_id", "seeds.seed", "seeds.position")
    )


def _batch_hits_by_source(hits: DataFrame) -> DataFrame:
    """Collect each source's hits into arrays, salting by `doc_id` to split skewed sources across several rows."""
    batch_counts = hits.groupBy("source_id").agg(
        ceil(count("*") / HITS_PER_REQUEST).alias("parts")
    )
    return (
        hits.join(store(batch_counts.filter("parts > 1")), "source_id", "left")
        .groupBy("source_id", pmod(xxhash64("doc_id"), "parts"))
        .agg(
            collect_list(
                struct("doc_id", "seed", "position", "source_position", "length")
            ).alias("hits")
        )
        .select(
            "source_id",
            "hits.doc_id",
            "hits.seed",
            "hits.position",
            "hits.source_position",
            "hits.length",
        )
    )


@dataclass(frozen=True)
class _PassageSearch:
    """Parameters and per-document steps of the duplicate passage search."""

    min_words: int
    seed_words: int
    min_identity: float

    def __post_init__(self) -> None:
        if not (1 <= self.seed_words <= self.min_words and 0 < self.min_identity <= 1):
            raise ValueError(
                "A seed must fit into a passage, and the identity must be above 0 and at most 1"
            )

    @property
    def kmers(self) -> int:
        """Number of k-mers in a minimum-length passage."""
        return self.min_words - self.seed_words + 1

    @property
    def window(self) -> int:
        """Minimizer window size in k-mers. A minimum-length passage spans about three windows."""
        return self.kmers // 3 + 1

    @property
    def max_gap(self) -> int:
        return 2 * self.min_words

    @property
    def holders(self) -> CandidateSourceSearch:
        return CandidateSourceSearch(self.min_words, self.seed_words, self.min_identity)

    def sketch_minimizers(self, doc_id: int, text: bytes) -> Iterator[tuple]:
        if len(words := _hash_words(text)) >= self.min_identity * self.min_words:
            yield self._sketch(doc_id, *self._minimizers(words))

    def sketch_windows(
        self, doc_id: int, text: bytes, candidate_spans: list[list[int]]
    ) -> Iterator[tuple]:
        """Sketch the passage-length windows whose minimizers could all fall within one of `candidate_spans`."""
        hashes = rolling_hashes(_hash_words(text), self.min_words)
        first_pos, last_pos = np.array(candidate_spans).T
        positions = np.unique(
            concat_ranges(
                first_pos - self.window + 1,
                last_pos - first_pos - self.kmers + 2 * self.window,
            )
        )
        positions = positions[(positions >= 0) & (positions < len(hashes))]
        yield self._sketch(doc_id, hashes[positions], positions)

    def seed_contexts(
        self, doc_id: int, text: bytes, seeds: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple]:
        return self.holders.contexts(doc_id, _hash_words(text), seeds, positions)

    def chain_at_source(
        self,
        source_id: int,
        doc_ids: np.ndarray,
        seeds: np.ndarray,
        starts: np.ndarray,
        source_starts: np.ndarray,
        lengths: np.ndarray,
        text: bytes,
    ) -> Iterator[tuple]:
        """Locate `seeds` in the source `text` and yield each document's chains with their source excerpts."""
        words = _hash_words(text)
        minimizers, positions = self._minimizers(words)
        window_hashes = rolling_hashes(words, self.min_words)
        source_seeds, first_indices = np.unique(
            np.concatenate([minimizers, window_hashes]), return_index=True
        )
        if not len(source_seeds):
            return
        seed_indices = np.searchsorted(source_seeds, seeds.view(np.uint64)) % len(
            source_seeds
        )
        first_starts = np.concatenate([positions, np.arange(len(window_hashes))])[
            first_indices[seed_indices]
        ]
        source_starts = np.where(
            source_starts == UNKNOWN_POSITION, first_starts, source_starts
        )
        matched_indices = np.flatnonzero(
            source_seeds[seed_indices] == seeds.view(np.uint64)
        )
        matched_indices = matched_indices[np.argsort(doc_ids[matched_indices])]
        for run_start, run_length in zip(
            *runs(run_start_mask(doc_ids[matched_indices]))
        ):
            hits = matched_indices[run_start : run_start + run_length]
            matches = merge_diagonal_matches(
                starts[hits], source_starts[hits], lengths[hits], self.window
            )
            for chain in find_collinear_chains(matches, self.max_gap):
                excerpt_start = max(chain[0].source_start - self.max_gap, 0)
                excerpt = words[excerpt_start : chain[-1].source_end + self.max_gap]
                relative_matches = [
                    [match.start, match.source_start - excerpt_start, match.length]
                    for match in chain
                ]
                yield doc_ids[
                    hits[0]
                ], source_id, excerpt_start, excerpt.tobytes(), relative_matches

    def align_and_cut(self, text: bytes, chains: list[dict] | None) -> tuple:
        """Align chains, longest first, and remove their passages. Skip passages that are already fully removed."""
        if not chains:
            return len(text.split()), [], 0, None
        words, passages = _hash_words(text), []
        removed = np.zeros(len(words), bool)
        for chain in sorted(chains, key=_chain_sort_key):
            matches = [Match(*match) for match in chain["matches"]]
            if removed[
                max(matches[0].start - self.max_gap, 0) : matches[-1].end + self.max_gap
            ].all():
                continue
            excerpt = np.frombuffer(chain["excerpt"], WORD_ID_DTYPE)
            for start, end, offset, identity in align_chain(
                words, excerpt, matches, self.min_words, self.min_identity
            ):
                if not removed[start:end].all():
                    removed[start:end] = True
                    passages.append(
                        (
                            start,
                            end,
                            chain["source_id"],
                            chain["excerpt_start"] + offset,
                            identity,
                        )
                    )
        spans = merge_spans(passage[:2] for passage in passages)
        return (
            len(words),
            sorted(passages),
            int(removed.sum()),
            remove_word_spans(text, WORD_PATTERN, spans) if spans else None,
        )

    def _sketch(self, doc_id: int, seeds: np.ndarray, positions: np.ndarray) -> tuple:
        """Build a sketch row, keeping only the first and last occurrence of each seed per passage-length block."""
        if len(set(seeds.tolist())) < len(seeds):
            dedup_keys = seeds + (positions // self.min_words).astype(np.uint64)
            first_indices, reversed_indices = (
                np.unique(keys, return_index=True)[1]
                for keys in (dedup_keys, dedup_keys[::-1])
            )
            keep_indices = np.union1d(
                first_indices, len(dedup_keys) - 1 - reversed_indices
            )
            seeds = seeds[keep_indices]
            positions = positions[keep_indices]
        return doc_id, seeds.view(np.int64), positions.astype(np.int32)

    def _minimizers(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = rolling_hashes(words, self.seed_words)
        positions = sliding_window_argmin(hashes, self.window)
        positions = positions[run_start_mask(positions)]
        return hashes[positions], positions


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, text.lower().split()), WORD_ID_DTYPE)


def _chain_sort_key(chain: dict) -> tuple:
    return (
        -sum(length for *_, length in chain["matches"]),
        chain["source_id"],
        chain["excerpt_start"],
        chain["matches"],
    )
