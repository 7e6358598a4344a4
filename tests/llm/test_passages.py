import random
from difflib import SequenceMatcher

import numpy as np
import pytest

from fleetledger.llm.chaining import (
    GAP_COST,
    Match,
    align_chain,
    find_collinear_chains,
    find_common_runs,
)
from fleetledger.llm.holders import CODE_DTYPE, CandidateSourceSearch
from fleetledger.llm.passages import remove_repeated_passages
from fleetledger.llm.tasks import store
from tests.llm.corpus import (
    documents,
    keeps_extra_columns,
    make_edge_case_docs,
    prose,
    words,
)
from tests.support.tables import to_multiset, collect_records


def prefix_edit_distance(passage, source):
    row = list(range(len(source) + 1))
    for i, word in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, source_word in enumerate(source, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (word != source_word),
                )
            )
    return min(row)


def apply_word_edits(passage, interval):
    """Corrupt every `interval`-th word, cycling through substitutions, insertions and deletions."""
    result = []
    for i, word in enumerate(passage, 1):
        result += (
            [word]
            if i % interval
            else [[f"sub{i}"], [word, f"ins{i}"], []][i // interval % 3]
        )
    return result


def test_first_chain_score_matches_quadratic_search_optimum():
    def gap_cost(left, right):
        return GAP_COST * (
            right.start - left.end + right.source_start - left.source_end
        )

    rng = random.Random(1)
    for _ in range(100):
        matches = sorted(
            {
                Match(rng.randrange(300), rng.randrange(300), rng.randint(1, 12))
                for _ in range(40)
            }
        )
        best_scores = {}
        for match in matches:
            predecessors = (
                m
                for m in best_scores
                if m.end <= match.start and m.source_end <= match.source_start
            )
            best_scores[match] = match.length + max(
                [0, *(best_scores[m] - gap_cost(m, match) for m in predecessors)]
            )
        chains = list(find_collinear_chains(matches, max_gap=1000))
        score = sum(match.length for match in chains[0]) - sum(
            map(gap_cost, chains[0], chains[0][1:])
        )
        assert score == pytest.approx(max(best_scores.values()))
        assert sorted(match for chain in chains for match in chain) == matches


def test_alignment_does_not_extend_across_new_text_to_isolated_match():
    source = np.arange(400)
    target = np.concatenate([source[:300], np.arange(1000, 1040), source[340:346]])
    alignments = align_chain(
        target, source, [Match(10, 10, 280), Match(340, 340, 5)], 50, 0.8
    )
    assert list(alignments) == [(0, 300, 0, 1.0)]


@pytest.fixture(scope="module")
def searched(spark):
    shared_passage = words(1, 50)
    long_passage = words(2, 200)
    fragmented_passage = words(3, 50)
    texts = {
        1: [*words(11, 30), *shared_passage, *words(12, 30), *long_passage],
        2: [*words(13, 70), *(word.upper() for word in shared_passage), *words(14, 5)],
        3: [*words(15, 20), *shared_passage[:49], *words(16, 20)],
        4: [*words(17, 40), *apply_word_edits(long_passage, 17), *words(18, 40)],
        5: apply_word_edits(long_passage, 3),
        6: [*long_passage[100:], *words(19, 150), *long_passage[:100]],
        7: words(20, 60) * 3,
        # Every short fragment appears in an earlier document than the first complete copy of the passage.
        **{
            10
            + i: [
                *words(30 + i, 30),
                *fragmented_passage[10 * i : 10 * i + 20],
                *words(40 + i, 30),
            ]
            for i in range(4)
        },
        15: [*words(21, 10), *fragmented_passage],
        16: [*fragmented_passage, *words(22, 10)],
        17: ["la"] * 3000,
        18: ["la"] * 2000,
        **{100 + i: [*words(100 + i, i), *shared_passage] for i in range(60)},
    }
    rng, word_pool = random.Random(2), words(4, 600)
    for i in range(200, 240):
        starts = (rng.randrange(550) for _ in range(4))
        texts[i] = [
            word
            for start in starts
            for word in (*word_pool[start : start + rng.randint(20, 90)], f"own{i}")
        ]
    rows = [
        (doc_id, " ".join(tokens)) for doc_id, tokens in texts.items()
    ] + make_edge_case_docs()
    rows += [(9999, prose(9005, 40_000)), (None, " ".join(long_passage))]
    result_df = remove_repeated_passages(documents(spark, rows))
    assert keeps_extra_columns(result_df)
    records = collect_records(result_df)
    assert to_multiset((row["doc_id"], row["text"]) for row in records) == to_multiset(
        rows
    )
    return records


def test_removes_injected_duplicates_and_preserves_other_text(searched):
    rows_by_id = {row["doc_id"]: row for row in searched}
    spans = {
        doc_id: [(p["start"], p["end"], p["source_id"]) for p in row["passages"]]
        for doc_id, row in rows_by_id.items()
    }
    assert (
        spans[2] == [(70, 120, 1)]
        and rows_by_id[2]["clean_text"] == f"{prose(13, 70)} {prose(14, 5)}"
    )
    assert (
        spans[4] == [(40, 240, 1)]
        and rows_by_id[4]["clean_text"] == f"{prose(17, 40)} {prose(18, 40)}"
    )
    assert spans[6] == [(0, 100, 1), (250, 350, 1)]
    assert spans[16] == [(0, 50, 15)]
    assert all(
        spans[100 + i] and rows_by_id[100 + i]["n_removed"] in (50, 51)
        for i in range(60)
    )
    assert rows_by_id[18]["clean_text"] == rows_by_id[9999]["clean_text"] == ""
    unchanged_ids = {
        1,
        3,
        5,
        7,
        10,
        11,
        12,
        13,
        15,
        17,
        None,
        *(doc_id for doc_id, _ in make_edge_case_docs()),
    }
    assert all(
        row["clean_text"] == row["text"] and not row["n_removed"]
        for row in searched
        if row["doc_id"] in unchanged_ids
    )


def test_removes_all_exact_duplicates_without_false_positives(searched):
    rows = sorted(
        (row for row in searched if row["doc_id"] and row["doc_id"] < 9000),
        key=lambda row: row["doc_id"],
    )
    tokens_by_id = {row["doc_id"]: row["text"].lower().split() for row in rows}
    seen = set()
    for row in rows:
        tokens = tokens_by_id[row["doc_id"]]
        windows = [tuple(tokens[i : i + 50]) for i in range(len(tokens) - 49)]
        removed_positions = {
            i
            for passage in row["passages"]
            for i in range(passage["start"], passage["end"])
        }
        assert removed_positions >= {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(50)
        }
        assert row["clean_text"].lower().split() == [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
        seen.update(windows)
        for passage in row["passages"] if row["doc_id"] != 18 else ():
            target = tokens[passage["start"] : passage["end"]]
            source = tokens_by_id[passage["source_id"]][passage["source_start"] :][
                : 2 * len(target)
            ]
            assert passage["source_id"] < row["doc_id"] and len(target) >= 50
            assert prefix_edit_distance(target, source) <= 0.2 * len(target)


def replace_words(passage, *positions):
    """Corrupt a passage by replacing the words at `positions` with placeholders."""
    return [f"sub{i}" if i in positions else word for i, word in enumerate(passage)]


def find_matching_spans(spark, texts):
    rows = collect_records(
        remove_repeated_passages(
            documents(
                spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in texts.items()]
            )
        )
    )
    spans_by_id = {
        row["doc_id"]: [(p["start"], p["end"], p["source_id"]) for p in row["passages"]]
        for row in rows
    }
    return {doc_id: spans for doc_id, spans in spans_by_id.items() if spans}


def test_removes_edited_passage_when_fragments_precede_its_source(spark):
    a, b, c, d, e = (words(50 + i, 60) for i in range(5))
    texts = {1: a[:40], 2: a[20:], 3: a, 4: replace_words(a, 30)}
    # The excerpts share the edit, but the full source passage does not.
    texts |= {
        11: replace_words(b, 30)[:49],
        12: replace_words(b, 30)[11:],
        13: b,
        14: replace_words(b, 30),
    }
    texts |= {21: c[:45], 22: c[15:], 23: c, 24: apply_word_edits(c, 17)}
    # The source document contains excerpts before the full passage.
    texts |= {
        33: [*d[:40], *words(60, 150), *d[20:], *words(61, 150), *d],
        34: replace_words(d, 30),
    }
    texts |= {
        41: e[:40],
        42: e[20:],
        43: e,
        44: [*words(62, 60), *replace_words(e, 30)] * 2 + words(62, 60),
    }
    assert find_matching_spans(spark, texts) == {
        4: [(0, 60, 3)],
        14: [(0, 60, 13)],
        24: [(0, 60, 23)],
        34: [(0, 60, 33)],
        44: [(60, 120, 43), (180, 240, 43)],
    }


@pytest.mark.parametrize("block_contexts", [None, 70])
def test_finds_source_among_many_excerpts_with_single_or_multiple_blocks(
    spark, monkeypatch, block_contexts
):
    if block_contexts:
        monkeypatch.setattr("fleetledger.llm.holders.BLOCK_CONTEXTS", block_contexts)
    passage = words(70, 60)
    excerpts = passage[:40], passage[20:]
    texts = {
        i: [*words(1000 + i, 30), *excerpts[i % 2], *words(2000 + i, 30)]
        for i in range(400)
    }
    texts |= {350: passage, 390: replace_words(passage, 30)}
    assert find_matching_spans(spark, texts) == {390: [(0, 60, 350)]}


def test_stores_one_hit_per_duplicate_window(spark, monkeypatch):
    hit_counts = []

    def store_spy(df):
        stored_df = store(df)
        if {"doc_id", "source_id"} <= set(stored_df.columns):
            hit_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr("fleetledger.llm.passages.store", store_spy)
    text = " ".join(words(1, 5000))
    records = collect_records(
        remove_repeated_passages(documents(spark, [(1, text), (2, text)]))
    )
    assert {row["doc_id"]: row["n_removed"] for row in records} == {
        1: 0,
        2: 5000,
    } and sum(hit_counts) < 2 * 5000


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def make_tile(seed, contexts):
    size = len(contexts)
    return (
        seed,
        np.arange(size),
        [[50]] * size,
        [row.astype(CODE_DTYPE).tobytes() for row in contexts],
        np.zeros(size, int),
    )


def make_edited_contexts(rng, count):
    """Generate synthetic contexts around one text's seed n-gram, with word substitutions, insertions and deletions."""
    tokens, contexts = rng.integers(1, 300, 105), []
    for _ in range(count):
        flanks = []
        for flank in (tokens[49::-1], tokens[55:]):
            edited = np.repeat(flank, rng.choice(3, 50, p=[0.04, 0.92, 0.04]))[
                : rng.integers(10, 51)
            ]
            edited = np.where(
                rng.random(len(edited)) < 0.06,
                rng.integers(1, 300, len(edited)),
                edited,
            )
            flanks.append(
                np.append(edited, rng.integers(1, 300, 50) * rng.integers(2))[:50]
            )
        contexts.append(np.concatenate([flanks[0][::-1], tokens[50:55], flanks[1]]))
    return contexts


def test_candidates_sharing_only_a_short_span_skip_pairwise_comparison(monkeypatch):
    contexts = np.random.default_rng(1).integers(1, 5000, (600, 105))
    contexts[:, 35:75] = contexts[0, 35:75]
    contexts[-1, 20:90] = contexts[400, 20:90]
    comparison_counts = []
    original_reach = CandidateSourceSearch._reach

    def reach_spy(search, has_word, has_pair):
        comparison_counts.append(len(has_word))
        return original_reach(search, has_word, has_pair)

    monkeypatch.setattr(CandidateSourceSearch, "_reach", reach_spy)
    assert list(
        CandidateSourceSearch(50, 5, 0.8)._compare_tiles([make_tile(7, contexts)])
    ) == [(7, 599, 50, 400, 50)]
    assert sum(comparison_counts) < len(contexts)


@pytest.mark.parametrize("min_identity", [0.5, 0.8, 0.95])
def test_prefiltering_and_tile_batching_do_not_change_hits(monkeypatch, min_identity):
    rng = np.random.default_rng(2)
    search = CandidateSourceSearch(50, 5, min_identity)
    tiles = [
        make_tile(seed, make_edited_contexts(rng, size))
        for seed, size in enumerate([2, 3, 8, 5] * 10 + [9, 40, 200])
    ]
    tiles += [(seed + len(tiles), *rest) for seed, *rest in tiles[30:40]]
    monkeypatch.setattr("fleetledger.llm.holders.SCREENED_PAIRS", np.inf)
    expected = sorted(hit for tile in tiles for hit in search._compare_tiles([tile]))
    monkeypatch.setattr("fleetledger.llm.holders.SCREENED_PAIRS", 1)
    assert expected and sorted(search._compare_tiles(tiles)) == expected


def test_common_runs_equal_difflib_matching_blocks():
    rng = np.random.default_rng(3)
    for vocab_size in [1, 2, 3, 5, 20] * 100:
        target, source = (
            rng.integers(0, vocab_size, rng.integers(1, 40)) for _ in range(2)
        )
        expected = SequenceMatcher(
            None, target.tolist(), source.tolist(), autojunk=False
        ).get_matching_blocks()[:-1]
        assert sorted(find_common_runs(target, source)) == expected
