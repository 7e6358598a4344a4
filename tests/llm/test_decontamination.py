import random

import pytest

from fleetledger.llm.decontamination import decontaminate
from fleetledger.llm.suffix_automaton import WindowAutomaton
from tests.llm.corpus import (
    documents,
    keeps_extra_columns,
    make_edge_case_docs,
    prose,
    words,
)
from tests.llm.plain import reference_ngram_matches, reference_tokenize
from tests.support.tables import to_multiset, collect_records

ITEMS_SCHEMA = "item_id bigint, text string"


def test_automaton_finds_all_ngrams_and_longest_matches_with_small_vocabulary():
    rng = random.Random(1)
    for _ in range(300):
        items = [
            (str(i), rng.choices([b"a", b"b", b"c"], k=rng.randint(0, 9)))
            for i in range(rng.randint(0, 5))
        ]
        tokens, ngram_size = rng.choices(
            [b"a", b"b", b"c", b"d"], [5, 5, 5, 1], k=40
        ), rng.randint(1, 5)
        automaton = WindowAutomaton(items, ngram_size)
        occurrences = list(automaton.occurrences(tokens))
        hits = {
            (start, end, item_id)
            for start, end, window, _ in occurrences
            for item_id in automaton.items_of[window]
        }
        assert hits == reference_ngram_matches(tokens, items, ngram_size)
        for _, end, _, longest_match in occurrences:
            matches = [
                any(b"".join(tokens[start:end]) in b"".join(item) for _, item in items)
                for start in range(end)
            ]
            assert longest_match == sum(matches)


@pytest.mark.parametrize("shard_bytes", [2**20, 400])
def test_hits_match_reference_with_single_or_multiple_shards(spark, shard_bytes):
    question = words(1, 30)
    items = [
        (2, " ".join(question)),
        (10, " ".join(question[5:25])),
        (3, "Short, élan 42?"),
        (3, "Short, élan 42?"),
    ]
    items += [
        (4, "..."),
        (5, None),
        (None, prose(6, 13)),
        *((20 + i, prose(20 + i, 40)) for i in range(3)),
    ]
    rows = [
        (1, f"{prose(7, 20)} {', '.join(question).upper()}! {prose(8, 20)}"),
        (2, " ".join(question[:12])),
        (3, f"{prose(9, 247)} {' '.join(question[:13])}"),
        (4, f"{prose(9, 248)} {' '.join(question[:13])}"),
        (5, "SHORT_élan-42 but not short Élan 42"),
        (6, f"{prose(6, 13)} {prose(22, 40)} {prose(20, 40)}"),
        *make_edge_case_docs(),
    ]
    expected = []
    for doc_id, text in rows:
        tokens = reference_tokenize(text)
        hits = reference_ngram_matches(
            tokens, [(item_id, reference_tokenize(item)) for item_id, item in items], 13
        )
        positions = {i for start, end, _ in hits for i in range(start, end)}
        item_ids = ",".join(
            sorted({str(item_id) for *_, item_id in hits if item_id is not None})
        )
        clean_text = " ".join(
            word for i, word in enumerate(tokens) if i not in positions
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                len(positions),
                bool(positions) and 20 * len(positions) >= len(tokens),
                item_ids,
                clean_text,
            )
        )
    assert [row[3] for row in expected[:6]] == [True, False, True, False, True, True]

    result_df = decontaminate(
        documents(spark, rows),
        documents(spark, items, ITEMS_SCHEMA),
        shard_bytes=shard_bytes,
    )
    records = collect_records(result_df)
    counts = [
        (row["doc_id"], row["n_words"], row["n_hit"], row["contaminated"])
        for row in records
    ]
    texts = [
        (",".join(row["item_ids"]), " ".join(reference_tokenize(row["clean_text"])))
        for row in records
    ]
    assert to_multiset(a + b for a, b in zip(counts, texts)) == to_multiset(expected)
    assert all(row["clean_text"] == row["text"] for row in records if not row["n_hit"])
    longest_matches = {
        row["doc_id"]: row["longest_match"] for row in records if row["n_hit"]
    }
    assert longest_matches == {1: 30, 3: 13, 4: 13, 5: 3, 6: 40}
    assert keeps_extra_columns(result_df)


def test_handles_empty_tables(spark):
    assert decontaminate(
        documents(spark, []), documents(spark, [(1, "x")], ITEMS_SCHEMA)
    ).isEmpty()
    result_df = decontaminate(
        documents(spark, [(1, "x y")]), documents(spark, [], ITEMS_SCHEMA)
    )
    assert to_multiset(
        result_df.select("n_words", "n_hit", "contaminated", "clean_text")
    ) == to_multiset([(2, 0, False, "x y")])
