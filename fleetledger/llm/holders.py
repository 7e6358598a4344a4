"""Select source documents from all earlier documents that contain a seed, based on the seed's context.

The earliest document may contain only a line or a quote of the passage that later ones share. Each distinct context
of a seed is therefore compared with all earlier ones, until no remaining candidate could cover more of its words.
This is quadratic in the distinct contexts per seed, so bounds that hold for every passage prune most alignments, and
skewed seeds are split into blocks that are compared across many tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    expr,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from fleetledger.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    rolling_hashes,
    run_start_mask,
    runs,
)
from fleetledger.llm.chaining import Match, align_chain
from fleetledger.llm.tasks import map_rows, store
from fleetledger.sources.scratch import release

# Average number of contexts per block. A task keeps two blocks in memory at a time.
BLOCK_CONTEXTS = 8192
# Batch size for each side of a NumPy comparison. The first batch is smaller, as it resolves most near-duplicates.
STEP, FIRST_STEP = 128, 8
# Minimum number of context pairs in a batch for the bitmap prefilter (one bit per pair) to be worthwhile.
SCREENED_PAIRS = 1000
# Contexts store words as compact codes. Code 0 is padding beyond the ends of a text and never matches.
CODE_DTYPE = np.dtype("<u2")
NUM_CODES = 2**16
# Identity scores are rounded, so their bounds are relaxed by this many words.
ROUNDING_TOLERANCE = 0.01
_HASH_MULTIPLIER = np.uint32(GOLDEN_RATIO_64 >> 32)

CONTEXTS_SCHEMA = "seed bigint, context binary, doc_id bigint, positions array<int>"
_HITS_SCHEMA = (
    "seed bigint, doc_id bigint, position int, source_id bigint, source_position int"
)


@dataclass(frozen=True)
class CandidateSourceSearch:
    """Find source documents by comparing contexts: a seed plus the `min_words` words on either side of it."""

    min_words: int
    seed_words: int
    min_identity: float

    def contexts(
        self, doc_id: int, words: np.ndarray, seeds: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple]:
        """Return the distinct contexts of the `seeds` that occur in `words` at their given `positions`."""
        hashes = rolling_hashes(words, self.seed_words).view(np.int64)
        padding = np.zeros(self.min_words, CODE_DTYPE)
        codes = np.concatenate(
            [padding, (words % (NUM_CODES - 1) + 1).astype(CODE_DTYPE), padding]
        )
        groups = defaultdict(set)
        for seed, position in zip(seeds.tolist(), positions.tolist()):
            if position < len(hashes) and hashes[position] == seed:
                groups[
                    seed,
                    codes[
                        position : position + 2 * self.min_words + self.seed_words
                    ].tobytes(),
                ].add(position)
        return (
            (*key, doc_id, sorted(group_positions))
            for key, group_positions in groups.items()
        )

    def hits(self, contexts_df: DataFrame) -> DataFrame:
        """Match each seed occurrence to earlier documents that share a passage containing it.

        Identical contexts are deduplicated first, keeping the earliest document as the representative.
        """
        distinct_df = store(
            contexts_df.groupBy("seed", "context")
            .agg(F.min(struct("doc_id", "positions")).alias("first"))
            .select("seed", "context", "first.*")
        )
        block_counts_df = distinct_df.groupBy("seed").agg(
            ceil(F.count("*") / BLOCK_CONTEXTS).alias("blocks")
        )
        skewed_seeds_df = store(block_counts_df.filter("blocks > 1"))
        tiles_df = (
            distinct_df.join(skewed_seeds_df, "seed", "left")
            .fillna(1, "blocks")
            .withColumn("block", pmod(xxhash64("context"), "blocks"))
            .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
            .selectExpr(
                "*", "least(block, other) * blocks + greatest(block, other) AS tile"
            )
            .repartition("seed", "tile")
            .groupBy("seed", "tile")
            .agg(
                sort_array(
                    collect_list(struct("doc_id", "positions", "context", "block"))
                ).alias("holders")
            )
            .filter("holders[0].doc_id < element_at(holders, -1).doc_id")
            .select(
                "seed",
                "holders.doc_id",
                "holders.positions",
                "holders.context",
                "holders.block",
            )
        )
        hits_df = store(map_rows(tiles_df, _HITS_SCHEMA, self._compare_tiles))
        release(distinct_df, skewed_seeds_df)
        return hits_df

    def _compare_tiles(self, tiles: Iterator[tuple]) -> Iterator[tuple]:
        """Compare contexts within each tile's single block, or across its two blocks. Records are sorted by `doc_id`.

        Most tiles have only a few records, so small tiles are buffered and compared in one batch.
        """
        buffer: list[tuple] = []
        for seed, doc_ids, positions, contexts, blocks in tiles:
            records = list(zip(repeat(seed), doc_ids.tolist(), positions, contexts))
            if len(set(blocks.tolist())) > 1:
                left = np.flatnonzero(blocks == blocks[0])
                right = np.flatnonzero(blocks != blocks[0])
                yield from self._compare(
                    records, FIRST_STEP, (left, right), (right, left)
                )
            elif len(records) > FIRST_STEP:
                yield from self._compare(records, FIRST_STEP)
            elif len(buffer := buffer + records) >= STEP // 2:
                yield from self._compare(buffer, len(buffer))
                buffer = []
        if buffer:
            yield from self._compare(buffer, len(buffer))

    def _compare(
        self,
        records: list[tuple],
        first_step: int,
        *sides: tuple[np.ndarray, np.ndarray],
    ) -> Iterator[tuple]:
        """Yield hits among all `records`, or only between the (target, source) index arrays in `sides` if given."""
        seeds, doc_ids, positions, contexts = zip(*records)
        words = np.frombuffer(b"".join(contexts), CODE_DTYPE).reshape(len(contexts), -1)
        for targets, sources in sides or [(np.arange(len(records)),) * 2]:
            bounds = pairwise([0, *range(first_step, len(sources), STEP), len(sources)])
            batches = [sources[start:end] for start, end in bounds]
            for target, source in self._partners(
                np.array(seeds), np.array(doc_ids), words, targets, batches
            ):
                for position in positions[target]:
                    yield seeds[target], doc_ids[target], position, doc_ids[
                        source
                    ], positions[source][0]

    def _partners(
        self,
        seeds: np.ndarray,
        doc_ids: np.ndarray,
        words: np.ndarray,
        targets: np.ndarray,
        batches: list[np.ndarray],
    ) -> Iterator[tuple[int, int]]:
        """Yield the (target, source) index pairs needed to cover every target word that an earlier source can cover."""
        bigrams = (
            mix64(words[:, :-1].astype(np.uint64) * NUM_CODES + words[:, 1:])
            % (NUM_CODES - 1)
            + 1
        )
        bigrams = bigrams.astype(CODE_DTYPE) * (
            np.minimum(words[:, :-1], words[:, 1:]) > 0
        )
        covered = words == 0
        # An edit breaks at most two bigrams.
        min_bigrams = (
            (2 * self.min_identity - 1) * self.min_words - 1 - ROUNDING_TOLERANCE
        )
        for sources in batches:
            targets = targets[
                (doc_ids[targets] > doc_ids[sources].min())
                & ~covered[targets].all(axis=1)
            ]
            is_candidate = (doc_ids[targets, None] > doc_ids[sources]) & (
                seeds[targets, None] == seeds[sources]
            )
            if is_candidate.size >= SCREENED_PAIRS and self.min_words > 3:
                is_candidate &= self._may_add(
                    words[targets], covered[targets], words[sources]
                )
            pending = is_candidate.any(axis=1).nonzero()[0]
            if not len(pending):
                continue
            bigram_index = _SourceBitmapIndex(bigrams[sources])
            word_index = None
            for chunk in (pending[i : i + STEP] for i in range(0, len(pending), STEP)):
                chunk_targets = targets[chunk]
                passes_filter = (
                    bigram_index.counts(bigrams[chunk_targets]) >= min_bigrams
                ) & is_candidate[chunk]
                rows, cols = np.nonzero(passes_filter)
                if not len(rows):
                    continue
                target_idx = chunk_targets[rows]
                word_index = word_index or _SourceBitmapIndex(words[sources])
                reachable = self._reach(
                    word_index.flags(words[target_idx], cols),
                    bigram_index.flags(bigrams[target_idx], cols),
                )
                viable_pairs = np.flatnonzero(
                    (reachable & ~covered[target_idx]).any(axis=1)
                )
                for start, count in zip(
                    *runs(run_start_mask(target_idx[viable_pairs]))
                ):
                    candidates = viable_pairs[start : start + count]
                    target = target_idx[candidates[0]]
                    source_idx = sources[cols[candidates]]
                    for idx in self._cover(
                        words[target],
                        covered[target],
                        words[source_idx],
                        reachable[candidates],
                    ):
                        yield target, source_idx[idx]

    def _may_add(
        self, targets: np.ndarray, covered: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Return a target-by-source mask of pairs that may share a passage containing a word not yet `covered`.

        Words only match on the same side of the seed, and a passage must end in three matching words with at most one
        edit among them. This rejects almost all documents that merely share a line or a quote.
        """
        flank = self.min_words
        reach_masks = []
        adds_coverage = 0
        for direction in (slice(None, None, -1), slice(None)):
            target_side = targets[:, direction][:, -flank - 3 :]
            source_side = sources[:, direction][:, -flank - 3 :]
            has_ending = _SourceBitmapIndex(_trigram_codes(source_side)).bits(
                _trigram_codes(target_side)
            )
            has_word = _SourceBitmapIndex(source_side[:, 3:]).bits(target_side[:, 3:])
            reach_masks.append(
                _reachable_source_masks(
                    has_word, has_ending[:flank] | has_ending[flank:]
                )
            )
            is_covered = covered[:, direction][:, -flank - 1 :].copy()
            is_covered[:, 0] = covered[:, flank:-flank].all(axis=1)
            adds_coverage |= reach_masks[-1][
                is_covered.argmin(axis=1), np.arange(len(is_covered))
            ] * ~is_covered.all(axis=1, keepdims=True)
        min_extension = flank - self.seed_words
        long_enough = np.bitwise_or.reduce(
            reach_masks[0][: min_extension + 1] & reach_masks[1][min_extension::-1]
        )
        return np.unpackbits(
            adds_coverage & long_enough, axis=1, count=len(sources)
        ).view(bool)

    def _reach(self, has_word: np.ndarray, has_bigram: np.ndarray) -> np.ndarray:
        """Return a mask of the context words a passage through the seed could cover, given those present in a source.

        A passage ends in a matching bigram, and every span up to its end has more matching words than edits.
        """
        flank, lengths = self.min_words, []
        for direction in (slice(flank - 1, None, -1), slice(-flank, None)):
            scores = np.zeros((len(has_word), flank + 1), np.int32)
            np.cumsum(
                has_word[:, direction] * np.int8(2) - 1, axis=1, out=scores[:, 1:]
            )
            is_end = (
                scores[:, 1:] > np.maximum.accumulate(scores, axis=1)[:, :-1]
            ) & has_bigram[:, direction]
            lengths.append(
                (is_end * np.arange(1, flank + 1, dtype=np.int32)).max(
                    axis=1, keepdims=True
                )
            )
        offsets = np.arange(has_word.shape[1], dtype=np.int32) - flank
        reachable = (offsets >= -lengths[0]) & (offsets < self.seed_words + lengths[1])
        feasible = (lengths[0] + self.seed_words + lengths[1] >= self.min_words)[:, 0]
        prefix_sums = np.zeros((feasible.sum(), len(offsets) + 1))
        np.cumsum(
            (has_word & reachable)[feasible] - self.min_identity,
            axis=1,
            out=prefix_sums[:, 1:],
        )
        best_margin = (
            prefix_sums[:, flank:]
            - np.minimum.accumulate(prefix_sums[:, :-flank], axis=1)
        ).max(axis=1)
        feasible[np.flatnonzero(feasible)] = best_margin >= -ROUNDING_TOLERANCE
        return reachable & feasible[:, None]

    def _cover(
        self,
        target: np.ndarray,
        covered: np.ndarray,
        sources: np.ndarray,
        reachable: np.ndarray,
    ) -> Iterator[int]:
        """Greedily align `sources`, updating `covered` in place, and yield the indices of those that add coverage."""
        starts = reachable.argmax(axis=1)
        spans = list(zip(starts.tolist(), (starts + reachable.sum(axis=1)).tolist()))
        gains = (reachable > covered).sum(axis=1)
        while gains[best_idx := gains.argmax()]:
            source, (start, end), prev_coverage = (
                sources[best_idx],
                spans[best_idx],
                np.count_nonzero(covered),
            )
            if self._similar_in_place(target[start:end], source[start:end]):
                covered[start:end] = True
            else:
                seed = Match(
                    self.min_words - start,
                    int(np.count_nonzero(source[: self.min_words])),
                    self.seed_words,
                )
                passages = align_chain(
                    target[start:end],
                    source[source > 0],
                    [seed],
                    self.min_words,
                    self.min_identity,
                )
                for passage in passages:
                    covered[start + passage.start : start + passage.end] = True
            reachable[best_idx], gains[best_idx] = False, 0
            if np.count_nonzero(covered) > prev_coverage:
                yield best_idx
                gains = (reachable > covered).sum(axis=1)

    def _similar_in_place(self, target: np.ndarray, source: np.ndarray) -> bool:
        """Return whether the two spans align in full as one passage using only substitutions."""
        edits = (target != source).nonzero()[0].tolist()
        size = len(target)
        similar = size - 2 * len(edits) >= (2 * self.min_identity - 1) * size
        return similar and all(
            2 * i + 1 < position < size - 2 * (len(edits) - i)
            for i, position in enumerate(edits)
        )


def _trigram_codes(words: np.ndarray) -> np.ndarray:
    """Hash the trigram ending at each word from the fourth on, then the skip-grams that omit the third-last word."""
    words = words.astype(np.uint32)
    bigram_hashes = (words[:, 3:] * NUM_CODES + words[:, 2:-1]) * _HASH_MULTIPLIER
    trigram_hashes = (
        np.hstack([bigram_hashes + words[:, 1:-2], bigram_hashes + words[:, :-3]])
        * _HASH_MULTIPLIER
    )
    return np.maximum((trigram_hashes >> 16).astype(CODE_DTYPE), 1)


def _reachable_source_masks(has_word: np.ndarray, has_ending: np.ndarray) -> np.ndarray:
    """Return bitmasks, by distance from the seed and by target, of sources whose passage could end there or beyond.

    A passage can only end once matches offset all preceding missing words. That deficit is tracked in a bit-sliced
    counter, with one array per bit.
    """
    masks = np.full((len(has_word) + 1, *has_word.shape[1:]), 255, np.uint8)
    deficit = np.zeros_like(masks[: len(has_word).bit_length()])
    for distance, (word_mask, ending_mask) in enumerate(zip(has_word, has_ending), 1):
        bit_planes = deficit[: distance.bit_length()]
        carry = np.bitwise_or.reduce(bit_planes) | ~word_mask
        masks[distance] = ending_mask & ~carry
        for bit_plane in bit_planes:
            propagate = bit_plane ^ word_mask
            bit_plane ^= carry
            carry &= propagate
    for distance in range(len(has_word), 1, -1):
        masks[distance - 1] |= masks[distance]
    return masks


class _SourceBitmapIndex:
    """Bitmap index from each code to the sources that contain it, for a small batch of sources."""

    def __init__(self, sources: np.ndarray):
        self._rows = np.zeros(NUM_CODES, np.min_scalar_type(sources.size))
        self._rows[sources.ravel()] = np.arange(1, sources.size + 1)
        self._rows[0] = 0
        self._table = np.zeros((sources.size + 1, len(sources)), bool)
        self._table[self._rows[sources], np.arange(len(sources))[:, None]] = sources > 0

    def counts(self, targets: np.ndarray) -> np.ndarray:
        """Count how many of each target's codes occur in each source."""
        matches = self._table.take(self._rows.take(targets.T), axis=0)
        return matches.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(matches))
        )

    def bits(self, targets: np.ndarray) -> np.ndarray:
        """Return packed bitmasks of the sources that contain each code, indexed by position and target."""
        return np.packbits(self._table, axis=1).take(self._rows.take(targets.T), axis=0)

    def flags(self, targets: np.ndarray, source_idx: np.ndarray) -> np.ndarray:
        """Return a mask of each target's codes that occur in its paired source."""
        return self._table.take(
            self._rows.take(targets) * np.intp(self._table.shape[1])
            + source_idx[:, None]
        )
