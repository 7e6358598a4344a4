"""NumPy building blocks that several operators use inside their tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers of the SplitMix64 generator: its increment, and the two of its finalizer.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each value. Different values never collide."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(MIX_MULTIPLIER_1)
    values = (values ^ (values >> 27)) * np.uint64(MIX_MULTIPLIER_2)
    return values ^ (values >> 31)


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every `width` consecutive symbols. Its high bits are the well-mixed ones."""
    if len(symbols) < width:
        return np.empty(0, np.uint64)
    hashes = singles = (symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(
        MIX_MULTIPLIER_1
    )
    covered = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(GOLDEN_RATIO_64, covered, 2**64))
            + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN_RATIO_64) + singles[covered:]
            covered += 1
    return hashes


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every `width` consecutive hashes, the position of the first one whose upper half is smallest."""
    lower_half = np.uint64(2**32 - 1)
    smallest = hashes & ~lower_half | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        covered += step
    return (smallest & lower_half).view(np.int64)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first always does."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def runs(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run, given the flags of their first elements."""
    starts = np.flatnonzero(heads)
    return starts, np.concatenate([starts, [len(heads)]])[1:] - starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, end to end, and the offsets that delimit its values."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of a binary column without nulls as places in a vocabulary, their count by text, and the vocabulary.

    Words are split at ASCII white space. The vocabulary may list the empty word, which no text has.
    """
    pieces = pc.ascii_split_whitespace(
        texts.cast(pa.large_binary()).view(pa.large_string())
    )
    encoded = pieces.flatten().dictionary_encode()
    bounds = pieces.offsets.to_numpy()
    numbers = encoded.indices.to_numpy()
    empty = np.flatnonzero(numbers == encoded.dictionary.index("").as_py())
    lengths = np.diff(bounds - np.searchsorted(empty, bounds))
    return np.delete(numbers, empty), lengths, encoded.dictionary.cast(pa.binary())


def to_binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive slices of `values`, with the given numbers of elements, as a binary column."""
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64)) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
