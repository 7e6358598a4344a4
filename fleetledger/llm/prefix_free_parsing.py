"""Suffix sorting by prefix-free parsing (Boucher et al., "Prefix-free parsing for building big BWTs", 2019).

A rolling hash selects trigger strings, and the text from one trigger to the end of the next is a phrase. Repetitive
text has few distinct phrases, so two small suffix arrays replace one large one: one for the phrase dictionary and
one for the parse (the text as a sequence of phrases). Phrase suffixes longer than a trigger form a prefix-free
set, so they determine the order of the text's suffixes, with ties broken by the parse.
"""

from __future__ import annotations

import numpy as np

from fleetledger.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
)

TRIGGER_BYTES = 4
# On average, one in 2^4 positions is a trigger.
TRIGGER_BITS = 4
# Byte values are incremented to reserve 0 as the end-of-text sentinel. Seven 9-bit symbols fit in one int64 key.
SYMBOL_BITS = 9
SYMBOLS_PER_KEY = 7


def argsort_suffixes(text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices that sort the suffixes of `text` at `positions` by at least their first `depth` bytes."""
    symbols = np.concatenate(
        [text.astype(np.uint16) + 1, np.zeros(TRIGGER_BYTES, np.uint16)]
    )
    is_trigger = (
        rolling_hashes(symbols, TRIGGER_BYTES) >> np.uint64(64 - TRIGGER_BITS) == 0
    )
    is_trigger[[0, -1]] = True
    triggers = np.flatnonzero(is_trigger)

    phrase_lengths = np.diff(triggers) + TRIGGER_BYTES
    encoded = to_binary_column(
        symbols[concat_ranges(triggers[:-1], phrase_lengths)], phrase_lengths
    ).dictionary_encode()
    parse = encoded.indices.to_numpy()
    dictionary, offsets = flatten_binary_column(encoded.dictionary)
    dictionary = dictionary.view(np.uint16)
    offsets = offsets // 2

    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(dictionary)
    )
    dictionary_ranks = _rank_suffixes(
        _pack_prefix_keys(dictionary, suffix_lengths),
        SYMBOLS_PER_KEY,
        suffix_lengths,
        depth,
    )
    phrase_starts = offsets[parse]
    parse_ranks = _rank_suffixes(
        dictionary_ranks[phrase_starts], 1, np.arange(len(parse), 0, -1), depth
    )

    phrase_indices = np.cumsum(is_trigger)[positions] - 1
    phrase_suffix_ranks = dictionary_ranks[
        phrase_starts[phrase_indices] + positions - triggers[phrase_indices]
    ]
    next_parse_ranks = np.append(parse_ranks[1:], 0)[phrase_indices]
    return np.argsort(phrase_suffix_ranks << 32 | next_parse_ranks)


def _pack_prefix_keys(symbols: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Pack the leading symbols of each suffix into an integer sort key, zero-padded past the end of its phrase."""
    padded = np.append(symbols, np.zeros(SYMBOLS_PER_KEY, np.int64))
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(SYMBOLS_PER_KEY):
        keys <<= SYMBOL_BITS
        keys |= padded[offset : offset + len(symbols)]
    padding_bits = SYMBOL_BITS * np.maximum(SYMBOLS_PER_KEY - suffix_lengths, 0)
    return keys >> padding_bits << padding_bits


def _rank_suffixes(
    keys: np.ndarray, prefix_length: int, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Compute each suffix's 1-based rank by prefix doubling. Suffixes equal up to `depth` may tie.

    `keys` must order the suffixes by their first `prefix_length` symbols.
    """
    ranks = np.empty(len(keys), np.int64)
    depth = min(depth, suffix_lengths.max())
    while True:
        suffix_array = np.argsort(keys)
        ranks[suffix_array] = np.cumsum(run_start_mask(keys[suffix_array]))
        if prefix_length >= depth:
            return ranks
        keys = ranks << 32 | np.roll(ranks, -prefix_length) * (
            suffix_lengths > prefix_length
        )
        prefix_length *= 2
