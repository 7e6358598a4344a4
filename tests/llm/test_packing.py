import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import crc32
from tokenizers import Tokenizer

from fleetledger.llm.encoding import Encoder
from fleetledger.llm.packing import (
    assemble_sequences,
    minimum_slack_patterns,
    pack_pieces,
    plan_placements,
    tokenize_pieces,
)
from fleetledger.llm.vocabularies import read_tokenizer_file
from tests.llm.corpus import documents, keeps_extra_columns, make_edge_case_docs, prose
from tests.support.tables import to_multiset, collect_records

SEGMENTS_SCHEMA = "doc_id bigint, start bigint, length bigint"


def test_each_pattern_minimizes_slack_for_remaining_segments():
    rng = random.Random(1)
    for _ in range(100):
        remaining = Counter({rng.randint(1, 30): rng.randint(1, 4) for _ in range(4)})
        for pattern, repeats in minimum_slack_patterns(dict(remaining), 30):
            candidates = (
                dict(zip(remaining, counts))
                for counts in product(*(range(n + 1) for n in remaining.values()))
            )
            packed_lengths = [
                sum(Counter(candidate).elements())
                for candidate in candidates
                if candidate[max(remaining)]
            ]
            assert sum(pattern.elements()) == max(
                length for length in packed_lengths if length <= 30
            )
            used = Counter(
                {length: count * repeats for length, count in pattern.items()}
            )
            assert repeats > 0 and used <= remaining
            remaining -= used
        assert not remaining


def test_plan_for_trillions_of_segments_has_few_patterns_and_low_padding():
    rng = random.Random(2)
    histogram = {
        length: rng.randint(10**9, 2 * 10**9) * (3000 - length)
        for length in range(1, 2049)
    }
    patterns = list(minimum_slack_patterns(histogram, 2048))
    assert len(patterns) < 3 * 2048
    assert sum(length * n for length, n in histogram.items()) > 0.999 * 2048 * sum(
        n for _, n in patterns
    )


def test_per_word_encoding_matches_full_text_encoding_on_random_characters():
    rng = random.Random(4)
    tokenizer_json = read_tokenizer_file("word_bpe_49k.json")
    symbols = [
        *map(chr, range(0x500)),
        *map(chr, range(0x2000, 0x2030)),
        *"'s.,!" * 20,
        "<|endoftext|>",
        *" " * 300,
    ]
    texts = ["".join(rng.choices(symbols, k=30)) for _ in range(3000)]
    texts += [
        f"{symbol} a{symbol} {symbol}a Ab{symbol}. x!{symbol}" for symbol in symbols
    ] + [""]
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    encoded = encoder.encode(pa.array([text.encode() for text in texts]))
    assert [ids.tolist() for ids in encoded] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder._by_word


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_contain_every_input_token_exactly_once(spark, file):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    rows = [
        (i, prose(i, rng.randint(1, 150), rng.choice(["en", "fr"]))) for i in range(200)
    ]
    rows += [
        (300, "It's  ΟΔΟΣ é ́x <|endoftext|>!\n\n12"),
        (301, "a " * 255),
        (302, "x ^ 2 ^^ y^"),
    ]
    rows += make_edge_case_docs()
    packed_df = pack_pieces(
        tokenize_pieces(documents(spark, rows), file, end_id=1, capacity=256),
        capacity=256,
    )
    segments = collect_records(packed_df)

    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, i, len(ids), *ids[i : i + 256])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 256)
    ]
    actual = (
        (s["doc_id"], s["start"], s["doc_tokens"], *np.frombuffer(s["ids"], "<u4"))
        for s in segments
    )
    assert to_multiset(actual) == to_multiset(expected)

    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert segment["offset"] == len(
            sequences[segment["sequence_id"]]
        ) and 4 * segment["length"] == len(segment["ids"])
        sequences[segment["sequence_id"]] += np.frombuffer(
            segment["ids"], "<u4"
        ).tolist()
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 256
    )
    assert sum(map(len, sequences.values())) > 0.99 * 256 * len(sequences)

    padded = {
        seq_id: ids if len(ids).bit_count() == 1 else ids + [7] * (256 - len(ids))
        for seq_id, ids in sequences.items()
    }
    assert {
        row["sequence_id"]: row["input_ids"]
        for row in collect_records(assemble_sequences(packed_df, 7, 256))
    } == padded


@pytest.mark.parametrize(
    "lengths", [[1025], [683], [2000], [1536, 700], range(1025, 1400), range(900, 2049)]
)
def test_plan_size_and_padding_are_bounded_for_hard_to_pack_lengths(lengths):
    histogram = {length: 10**9 + length for length in lengths}
    plan = plan_placements(histogram, 2048, max_padding=0.01)
    placed_tokens = Counter()
    for placement in plan:
        assert (
            placement.first_token
            == placed_tokens[placement.length]
            < placement.end_token
        )
        placed_tokens[placement.length] = placement.end_token
    assert placed_tokens == {
        length: length * count for length, count in histogram.items()
    }
    last_sequence = max(
        p.first_sequence + (p.end_token + p.shift - 1) // p.width for p in plan
    )
    assert placed_tokens.total() > 0.99 * 2048 * last_sequence
    assert len(plan) <= 4 * len(histogram)


def test_splits_hard_to_pack_segments_without_losing_tokens(spark):
    rng = random.Random(5)
    token_ids = {
        i: list(range(1000 * i, 1000 * i + rng.choice([51, 51, 51, 60, 77, 93, 100])))
        for i in range(400)
    }
    rows = [
        (doc_id, 200, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, ids in token_ids.items()
    ]
    segments_df = documents(spark, rows, f"{SEGMENTS_SCHEMA}, ids binary")
    packed_df = pack_pieces(segments_df, capacity=100)
    records = collect_records(packed_df)

    reassembled = defaultdict(list)
    seq_lengths = Counter()
    for row in sorted(records, key=lambda row: row["start"]):
        assert row["start"] == 200 + len(reassembled[row["doc_id"]]) and 0 < 4 * row[
            "length"
        ] == len(row["ids"])
        reassembled[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    for row in sorted(records, key=lambda row: row["offset"]):
        assert row["offset"] == seq_lengths[row["sequence_id"]]
        seq_lengths[row["sequence_id"]] += row["length"]
    assert reassembled == token_ids and keeps_extra_columns(packed_df)
    assert (
        sorted(seq_lengths) == list(range(-(-seq_lengths.total() // 100)))
        and max(seq_lengths.values()) == 100
    )

    summarized_df = pack_pieces(
        segments_df.repartition(5), capacity=100, summarize=crc32
    )
    checksums = (
        (r["doc_id"], r["start"], r["sequence_id"], r["offset"], zlib.crc32(r["ids"]))
        for r in records
    )
    assert to_multiset(
        summarized_df.select("doc_id", "start", "sequence_id", "offset", "ids")
    ) == to_multiset(checksums)
    assert pack_pieces(segments_df, capacity=100, max_padding=1).count() == len(rows)


def test_placements_are_independent_of_partitioning_with_skewed_lengths(spark):
    segments_df = documents(
        spark,
        [(i, 0, 3 if i % 3 else i % 10 + 1) for i in range(3000)],
        SEGMENTS_SCHEMA,
    )
    packed_df = pack_pieces(segments_df, capacity=10)
    assert to_multiset(packed_df) == to_multiset(
        pack_pieces(segments_df.repartition(7), capacity=10)
    )
    assert keeps_extra_columns(packed_df)


@pytest.mark.parametrize("length", [0, 11, None])
def test_invalid_segment_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(documents(spark, [(1, 0, length)], SEGMENTS_SCHEMA), capacity=10)


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(
        tokenize_pieces(documents(spark, []), "word_bpe_49k.json", 1)
    ).isEmpty()
