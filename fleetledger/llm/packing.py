"""Pack tokenized documents into fixed-size training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has at most one
row per possible length regardless of corpus size. Spark then ranks the pieces within each length, and each
piece's rank determines its sequence.

Some lengths can't fill a sequence in any combination, such as those just over half the capacity. In that case the
least-filled sequences are removed, and their pieces are split to fill the gaps in the remaining sequences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetledger.llm.encoding import TOKEN_DTYPE, encoder_for
from fleetledger.llm.tasks import (
    rows_to_batches,
    map_batches,
    store,
    to_utf8_bytes,
    with_row_results,
)
from fleetledger.llm.vocabularies import read_tokenizer_file
from fleetledger.operators.running import hash_bucket_and_order, running_sum

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


class Placement(NamedTuple):
    """Maps the token range [`first_token`, `end_token`) to slots in consecutive sequences.

    Tokens are indexed across all pieces of one `length` in rank order. Each slot holds `width` tokens and starts at
    `first_offset` in its sequence, beginning with `first_sequence`. A token's index plus `shift` is its position in
    the concatenated slots.
    """

    length: int
    first_token: int
    end_token: int
    shift: int
    width: int
    first_sequence: int
    first_offset: int

    @property
    def cuts(self) -> bool:
        """Whether a slot or placement boundary may split a piece."""
        return any(
            boundary % self.length
            for boundary in (self.first_token, self.end_token, self.shift, self.width)
        )


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of `capacity` tokens plus a remainder.

    Each piece has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids` (packed as
    little-endian uint32). A null or empty text produces only `end_id`. Texts are not truncated. Rows with a null or
    duplicate `doc_id` are processed normally. Other columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(tokenizer_file)
    )
    schema = to_arrow_schema(StructType.fromDDL(_PIECES_SCHEMA))

    def split_doc(doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        ids = np.append(ids, TOKEN_DTYPE.type(end_id))
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = encoder_for(broadcast_tokenizer.value).encode(batch["text"])
            yield from rows_to_batches(
                chain.from_iterable(
                    map(split_doc, batch["doc_id"].to_pylist(), encoded)
                ),
                schema,
            )

    return map_batches(
        docs.select(col("doc_id").cast("bigint"), to_utf8_bytes().alias("text")),
        _PIECES_SCHEMA,
        tokenize,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    max_padding: float = 0.01,
    summarize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces` (`doc_id`, `start`, `length`, optionally `ids` and other columns).

    Sequences are numbered from 0, hold at most `capacity` tokens and have no gaps. Total padding stays below the
    fraction `max_padding` plus one sequence. If whole pieces can't meet that bound, some are split into multiple
    rows, each with its own `start`, `length` and `ids`. If `summarize` is given (e.g. a checksum), `ids` is replaced
    by `summarize(ids)`, and token ids are only shuffled for lengths that get split.

    Pieces of equal length are assigned in a deterministic order based on `doc_id` and `start`, regardless of
    partitioning. Duplicate pieces are each packed, and empty input gives empty output. Raises `ValueError` if a
    length is null or outside the range 1 to `capacity`.
    """
    pieces = store(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    plan = plan_placements(histogram, capacity, max_padding)
    # Safe to broadcast: the plan has at most a few patterns per possible length, regardless of the number of pieces.
    table = pa.table(
        {
            name: pa.array([getattr(placement, name) for placement in plan], pa.int64())
            for name in Placement._fields
        }
    )
    placements = broadcast(pieces.sparkSession.createDataFrame(table))

    keyed_pieces = pieces.select(
        "doc_id", "start", "length", struct("*").alias("piece")
    )
    fragment = (
        col("piece")
        .withField("start", expr("piece.start + skipped"))
        .withField("length", col("taken"))
    )
    if "ids" in pieces.columns:
        ids = expr(
            f"substring(piece.ids, {TOKEN_DTYPE.itemsize} * skipped + 1, {TOKEN_DTYPE.itemsize} * taken)"
        )
        if summarize:
            may_split = col("length").isin(
                [placement.length for placement in plan if placement.cuts]
            )
            pruned_piece = col("piece").withField(
                "ids", when(may_split, col("piece.ids"))
            )
            keyed_pieces = keyed_pieces.withColumns(
                {"piece": pruned_piece, "summary": summarize(col("piece.ids"))}
            )
            ids = when(may_split, summarize(ids)).otherwise(col("summary"))
        fragment = fragment.withField("ids", ids)
    ranked = running_sum(
        keyed_pieces,
        ["length"],
        *hash_bucket_and_order(keyed_pieces, "doc_id", "start"),
        lit(1),
        "rank",
    )
    return (
        _assign_pieces_to_slots(ranked, placements)
        .withColumn("piece", fragment)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Group packed pieces into one row per `sequence_id`, with ordered `doc_ids`, `lengths` and `input_ids`.

    `input_ids` is padded to `capacity` unless its length is a power of two.
    """

    def concat_and_pad(parts: list[bytes]) -> tuple[np.ndarray]:
        ids = np.frombuffer(b"".join(parts), TOKEN_DTYPE).astype(np.int64)
        return (
            np.pad(
                ids,
                (0, 0 if len(ids).bit_count() == 1 else capacity - len(ids)),
                constant_values=pad_id,
            ),
        )

    sequences = (
        packed.groupBy("sequence_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
            )
        )
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "pieces.ids AS input_ids",
        )
    )
    return with_row_results(
        sequences, "input_ids array<bigint>", concat_and_pad, "input_ids"
    )


def plan_placements(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> list[Placement]:
    """Plan placements for all tokens: assign whole pieces by pattern, then fill the widest gaps with the rest."""
    plan = []
    placed = Counter()
    gaps = []
    num_sequences = 0

    def add_placement(length: int, num_tokens: int, filled: int, *slots: int) -> None:
        plan.append(
            Placement(
                length,
                placed[length],
                placed[length] + num_tokens,
                filled - placed[length],
                *slots,
            )
        )
        placed[length] += num_tokens

    for pattern, repeats in _select_patterns(histogram, capacity, max_padding):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            add_placement(
                length,
                count * length * repeats,
                0,
                count * length,
                num_sequences,
                offset,
            )
            offset += count * length
        gaps.append(
            ((capacity - offset) * repeats, (capacity - offset, num_sequences, offset))
        )
        num_sequences += repeats
    gap_capacity = filled = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while remaining_tokens := length * count - placed[length]:
            if filled == gap_capacity:
                (gap_capacity, slots), filled = gaps.pop(), 0
            num_tokens = min(remaining_tokens, gap_capacity - filled)
            add_placement(length, num_tokens, filled, *slots)
            filled += num_tokens
    return plan


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns (multisets of piece lengths) and their repeat counts until all pieces are assigned.

    Each pattern starts with the longest remaining piece, which is the hardest to place, and adds the remaining
    pieces that minimise slack. It is repeated until too few pieces of one of its lengths remain.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        max_length = next(iter(remaining))
        pattern = _solve_subset_sum(
            {**remaining, max_length: remaining[max_length] - 1}, capacity - max_length
        )
        pattern[max_length] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Return the multiset of lengths from `length_counts` with the largest sum not exceeding `max_sum`.

    Bit s of the `reachable` bitset is set if sum s is reachable. Counts use binary splitting (groups of 1, 2, 4, ...).
    Long pieces are tried first and the search stops at an exact fit, leaving short pieces for later patterns.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length, available in length_counts.items():
        remaining = min(available, max_sum // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> max_sum:
            break
    selected: Counter[int] = Counter()
    target = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> target & 1:
            selected[length] += group_size
            target -= length * group_size
    return selected


def _select_patterns(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> list[tuple[Counter, int]]:
    """Return patterns by ascending slack, dropping the least-filled sequences that fit in the others' large gaps.

    No sequences are dropped if the total padding is already within `max_padding`.
    """

    def get_slack(pattern: Counter[int]) -> int:
        return capacity - sum(length * count for length, count in pattern.items())

    patterns = sorted(
        minimum_slack_patterns(histogram, capacity),
        key=lambda entry: get_slack(entry[0]),
    )
    if sum(
        get_slack(pattern) * n for pattern, n in patterns
    ) <= max_padding * capacity * sum(n for _, n in patterns):
        return patterns
    num_to_drop = (
        sum(
            get_slack(pattern) * n
            for pattern, n in patterns
            if get_slack(pattern) > max_padding * capacity
        )
        // capacity
    )
    while num_to_drop > 0:
        pattern, repeats = patterns.pop()
        if repeats > num_to_drop:
            patterns.append((pattern, repeats - num_to_drop))
        num_to_drop -= repeats
    return patterns


def _assign_pieces_to_slots(ranked: DataFrame, placements: DataFrame) -> DataFrame:
    """Return one row per piece and overlapping slot, with its `sequence_id` and `offset`.

    `skipped` is the fragment's token offset within the piece, and `taken` is its length.
    """
    return (
        ranked.withColumn("origin", expr("(rank - 1) * length"))
        .join(placements, "length")
        .where("origin < end_token AND origin + length > first_token")
        .withColumn("low", expr("greatest(origin, first_token) + shift"))
        .withColumn("high", expr("least(origin + length, end_token) + shift"))
        .withColumn(
            "slot", expr("explode(sequence(low div width, (high - 1) div width))")
        )
        .withColumn("low", expr("greatest(low, slot * width)"))
        .selectExpr(
            "*",
            "low - shift - origin AS skipped",
            "least(high, (slot + 1) * width) - low AS taken",
            "first_sequence + slot AS sequence_id",
            "first_offset + low - slot * width AS offset",
        )
    )
