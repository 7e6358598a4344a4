import random

import numpy as np
import pytest

from fleetledger.llm import suffix_dedup
from fleetledger.llm.prefix_free_parsing import argsort_suffixes
from fleetledger.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpus import documents, keeps_extra_columns, make_edge_case_docs, prose
from tests.llm.plain import reference_dedup
from tests.support.tables import to_multiset, collect_records


def outcome(result):
    for row in collect_records(result):
        yield row["doc_id"], tuple(
            offset for span in row["removed_spans"] for offset in span.values()
        ), row["kept_bytes"]


@pytest.mark.parametrize("depth", [9, 50, 10_000])
def test_prefix_free_parsing_matches_naive_suffix_sort(depth):
    rng = random.Random(depth)
    parts = [prose(n, 20).encode() for n in range(4)]
    texts = [
        b"x",
        bytes(300),
        b"ab" * 200,
        rng.randbytes(500),
        bytes(rng.choices(b"\x00\x01\xff", k=900)),
    ]
    texts += [
        b"".join(part[rng.randrange(3) :] for part in rng.choices(parts, k=30))
        for _ in range(5)
    ]
    for text in texts:
        suffix_array = argsort_suffixes(
            np.frombuffer(text, np.uint8), np.arange(len(text)), depth
        )
        assert [text[n : n + depth] for n in suffix_array] == sorted(
            text[n : n + depth] for n in range(len(text))
        )


@pytest.mark.parametrize(("size", "block_segments"), [(50, 2048), (7, 20)])
def test_removed_bytes_match_reference(spark, monkeypatch, size, block_segments):
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 100_000)
    rng = random.Random(1)
    source_text = prose(1, 400, "fr")
    repeated_line = prose(2, 12)
    starts = [[rng.randrange(len(source_text)) for _ in range(3)] for _ in range(80)]
    rows = [
        (
            n - 40,
            "|".join(source_text[s : s + rng.randint(20, 120)] for s in doc_starts),
        )
        for n, doc_starts in enumerate(starts)
    ]
    rows += [
        (100 + n, f"{prose(100 + n, 5)} {repeated_line} {prose(500 + n, 5)}")
        for n in range(150)
    ]
    rows += [
        (300, "0123456789" * 5),
        (301, "0123456789" * 5),
        (302, ("0123456789" * 5)[:49]),
        (303, "9" + "z" * 60),
    ]
    rows += [
        (304, "tiny"),
        (305, "tiny"),
        (None, source_text),
        (9999, prose(9005, 40_000)[30_000:70_000]),
    ]
    rows += make_edge_case_docs()
    rows = [row for row in rows if size == 50 or len(row[1] or "") < 5000]
    result = remove_repeated_strings(documents(spark, rows), size, block_segments)
    assert to_multiset(outcome(result)) == to_multiset(reference_dedup(rows, size))
    assert keeps_extra_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).isEmpty()
