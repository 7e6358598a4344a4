"""Brute-force reference implementations that follow the operators' definitions directly."""

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import xxhash


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_ngram_matches(tokens, items, ngram_size):
    """Return (start, end, item_id) for every occurrence of a benchmark item's n-gram in `tokens`."""
    ngram_index = {}
    for item_id, item in items:
        for start in range(max(len(item) - ngram_size + 1, 1) if item else 0):
            ngram_index.setdefault(tuple(item[start : start + ngram_size]), set()).add(
                item_id
            )
    spans = (
        (start, start + width)
        for width in set(map(len, ngram_index))
        for start in range(len(tokens) - width + 1)
    )
    return {
        (start, end, item_id)
        for start, end in spans
        for item_id in ngram_index.get(tuple(tokens[start:end]), ())
    }


def reference_quality_counts(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigram_starts = defaultdict(list)
    for start in range(len(tokens) - 2):
        trigram_starts[tuple(tokens[start : start + 3])].append(start)
    n_repeated = len(
        {
            start + i
            for starts in trigram_starts.values()
            if len(starts) > 1
            for start in starts
            for i in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    n_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_duplicate_lines,
        n_repeated,
        len(tokens) < 50 or 2 * n_repeated > len(tokens),
    )


def reference_simhash(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_simhash_groups(fingerprints, max_distance=4):
    """Map each fingerprint to its connected component, using all-pairs Hamming distances."""
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            groups[left] |= groups[right]
            groups.update(dict.fromkeys(groups[right], groups[left]))
    return groups


def reference_dedup(rows, window_size):
    """Yield each row's ID, removed span boundaries and remaining bytes, using an index of all byte windows."""
    docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - window_size + 1):
            min_rank_by_window.setdefault(data[start : start + window_size], rank)
    for doc_id, rank, data in docs:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if min_rank_by_window[data[start : start + window_size]] < rank:
                removed_mask[start : start + window_size] = True
        boundaries = np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
        yield doc_id, tuple(boundaries.tolist()), np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()
