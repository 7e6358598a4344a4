"""Collinear chaining and alignment of seed matches between two texts, given as arrays of word ids."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from operator import sub
from typing import NamedTuple

import numpy as np

from fleetledger.llm.arrays import run_start_mask, runs

# Gap penalty per word that a chain skips in either text. Each matched word scores 1.
GAP_COST = 0.04


class Match(NamedTuple):
    """A match of `length` words, beginning at `start` in the target text and `source_start` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    identity: float


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (score, index) entries."""

    NONE = (-np.inf, -1)

    def __init__(self, slots: int):
        self._tree = [self.NONE] * (slots + 1)

    def offer(self, slot: int, entry: tuple[float, int]) -> None:
        slot += 1
        while slot < len(self._tree):
            self._tree[slot] = max(self._tree[slot], entry)
            slot += slot & -slot

    def best(self, slots: int) -> tuple[float, int]:
        prefix_max = self.NONE
        while slots:
            prefix_max = max(prefix_max, self._tree[slots])
            slots &= slots - 1
        return prefix_max


def merge_diagonal_matches(
    starts: np.ndarray, source_starts: np.ndarray, lengths: np.ndarray, max_gap: int
) -> list[Match]:
    """Merge seed matches that share a diagonal (offset between the texts) and are at most `max_gap` words apart."""
    order = np.lexsort((starts, starts - source_starts))
    starts, ends, diagonals = (
        starts[order],
        (starts + lengths)[order],
        (starts - source_starts)[order],
    )
    is_run_start = run_start_mask(diagonals)
    group_offsets = np.cumsum(is_run_start) << 32
    max_ends = np.maximum.accumulate(group_offsets + ends) - group_offsets
    is_run_start[1:] |= starts[1:] > max_ends[:-1] + max_gap
    first_idx, sizes = runs(is_run_start)
    merged = (
        starts[first_idx],
        (starts - diagonals)[first_idx],
        max_ends[first_idx + sizes - 1] - starts[first_idx],
    )
    return list(map(Match, *(column.tolist() for column in merged)))


def find_collinear_chains(
    matches: Iterable[Match], max_gap: int
) -> Iterator[list[Match]]:
    """Group `matches` into collinear chains in O(n log n), yielding the highest-scoring chain first.

    With a linear gap penalty, candidate predecessors can be ranked independently of the current match. A candidate
    must end before the match in both texts: a sweep line enforces this for the target and a Fenwick tree for the
    source. Chains are split at gaps longer than `max_gap` words.
    """
    matches = sorted(matches)
    pending = sorted(range(len(matches)), key=lambda i: matches[i].end, reverse=True)
    source_ends = sorted({match.source_end for match in matches})
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for match in matches:
        while (candidate := matches[pending[-1]]).end <= match.start:
            index = pending.pop()
            adjusted_score = scores[index] + GAP_COST * (
                candidate.end + candidate.source_end
            )
            tree.offer(
                bisect_left(source_ends, candidate.source_end), (adjusted_score, index)
            )
        adjusted_score, index = tree.best(bisect_right(source_ends, match.source_start))
        gain = adjusted_score - GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(
            index
            if gain > 0 and _count_gap_edits(matches[index], match) <= max_gap
            else None
        )
    unassigned = set(range(len(matches)))
    for index in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    target: np.ndarray,
    source: np.ndarray,
    chain: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Align a chain and yield the passages that meet the `min_words` and `min_identity` thresholds.

    Matches are verified and extended word by word. The gaps between them, and a margin of `min_words` at each end,
    are aligned by their longest common runs.
    """
    blocks = _drop_contained_blocks(
        block
        for match in chain
        for block in _find_exact_blocks(target, source, match, min_words)
    )
    if not blocks:
        return
    start_sentinel = Match(
        max(blocks[0].start - min_words, 0),
        max(blocks[0].source_start - min_words, 0),
        0,
    )
    end_sentinel = Match(
        blocks[-1].end + min_words, blocks[-1].source_end + min_words, 0
    )
    for left, right in pairwise([start_sentinel, *blocks, end_sentinel]):
        target_gap, source_gap = (
            target[left.end : right.start],
            source[left.source_end : right.source_start],
        )
        if len(target_gap) and len(source_gap):
            start, source_start = left.end, left.source_end
            blocks += [
                Match(start + i, source_start + j, size)
                for i, j, size in find_common_runs(target_gap, source_gap)
            ]
    yield from _split_alignment(sorted(blocks), min_words, min_identity)


def find_common_runs(
    target: np.ndarray, source: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield (target start, source start, length) for the longest common run, then repeat on each side of it.

    Ties go to the earliest run. Each pair of words is compared only once.
    """
    # A padding column terminates each diagonal so that runs cannot wrap around in the flattened matrix.
    width = len(source) + 1
    match_matrix = np.zeros((len(target), width), bool)
    np.equal(target[:, None], source, out=match_matrix[:, :-1])
    lengths: dict[int, int] = {}
    for cell in match_matrix.ravel().nonzero()[0][::-1].tolist():
        lengths[cell] = lengths.pop(cell + width + 1, 0) + 1
    queue = [[(-size, *divmod(cell, width)) for cell, size in lengths.items()]]
    for candidates in filter(None, queue):
        neg_size, start, source_start = min(candidates)
        yield start, source_start, -neg_size
        end = start - neg_size
        source_end = source_start - neg_size
        left_runs, right_runs = [], []
        for neg_size, i, j in candidates:
            if i < start and j < source_start:
                left_runs.append((max(neg_size, i - start, j - source_start), i, j))
            elif i - neg_size > end and j - neg_size > source_end:
                overlap = max(end - i, source_end - j, 0)
                right_runs.append((neg_size + overlap, i + overlap, j + overlap))
        queue += left_runs, right_runs


def _count_gap_edits(left: Match, right: Match) -> int:
    """Count the word substitutions, insertions and deletions in the gap between two matches."""
    target_gap = right.start - left.end
    source_gap = right.source_start - left.source_end
    return max(target_gap, source_gap, abs(target_gap - source_gap))


def _find_exact_blocks(
    target: np.ndarray, source: np.ndarray, match: Match, margin: int
) -> Iterator[Match]:
    """Yield the runs of equal words that overlap `match` on its diagonal, extending up to `margin` words past it."""
    diagonal = match.start - match.source_start
    low = max(match.start - margin, diagonal, 0)
    high = min(match.end + margin, len(target), len(source) + diagonal)
    if low < high:
        mismatches = (
            target[low:high] != source[low - diagonal : high - diagonal]
        ).nonzero()[0]
        breaks = [low - 1, *(low + mismatches).tolist(), high]
        boundaries = breaks[
            max(bisect_right(breaks, match.start) - 1, 0) : bisect_left(
                breaks, match.end - 1
            )
            + 1
        ]
        for previous, end in pairwise(boundaries):
            if (start := previous + 1) < end:
                yield Match(start, start - diagonal, end - start)


def _drop_contained_blocks(blocks: Iterable[Match]) -> list[Match]:
    maximal_blocks: list[Match] = []
    for block in sorted(blocks, key=lambda block: (block.start, -block.length)):
        if not maximal_blocks or block.end > maximal_blocks[-1].end:
            maximal_blocks.append(block)
    return maximal_blocks


def _split_alignment(
    blocks: list[Match], min_words: int, min_identity: float
) -> Iterator[Passage]:
    """Split an alignment until each segment meets `min_identity` and each gap costs less than either side scores."""
    gap_edits = [_count_gap_edits(left, right) for left, right in pairwise(blocks)]
    lengths = [block.length for block in blocks]
    segments = [(0, len(blocks) - 1)]
    while segments:
        first, last = segments.pop()
        word_count = blocks[last].end - blocks[first].start
        if word_count < min_words:
            continue
        edits = gap_edits[first:last]
        identity = round(1 - sum(edits) / word_count, 6)
        prefix_scores = accumulate(map(sub, lengths[first:last], edits))
        suffix_scores = list(
            accumulate(map(sub, lengths[last:first:-1], reversed(edits)))
        )
        gap_scores = list(map(min, prefix_scores, reversed(suffix_scores)))
        min_score = min(gap_scores, default=1)
        if identity >= min_identity and min_score > 0:
            yield Passage(
                blocks[first].start,
                blocks[last].end,
                blocks[first].source_start,
                identity,
            )
        else:
            split_idx = first + (
                edits.index(max(edits))
                if min_score > 0
                else gap_scores.index(min_score)
            )
            segments += [(first, split_idx), (split_idx + 1, last)]
