"""Utilities for merging half-open word spans and removing them from text."""

from __future__ import annotations

import re
from collections.abc import Iterable

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def remove_word_spans(
    text: bytes, word_pattern: re.Pattern[bytes], spans: list[Span]
) -> str:
    """Remove each word span and its trailing separator from `text`. `spans` must already be merged."""
    word_starts = [match.start() for match in word_pattern.finditer(text)] + [len(text)]
    boundaries = [
        0,
        *(word_starts[index] for span in spans for index in span),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ).decode(errors="replace")
