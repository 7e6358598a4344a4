import math
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from fleetledger.llm import token_counts, vocabularies
from fleetledger.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.corpus import (
    documents,
    keeps_extra_columns,
    make_edge_case_docs,
    prose,
    words,
)
from tests.support.tables import to_multiset


def viterbi_count(text, vocabulary):
    """Count tokens with a single Viterbi pass over the whole text, without pre-tokenization or a trie."""
    text = f" {text}" if text else ""
    unknown_score = min(vocabulary.scores.values()) - 10
    max_piece_length = max(map(len, vocabulary.scores))
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        fallback_count = len(text[end - 1].encode()) if vocabulary.byte_fallback else 1
        candidates = [
            (best[end - 1][0] + unknown_score, best[end - 1][1] - fallback_count)
        ]
        for start in range(max(end - max_piece_length, 0), end):
            if text[start:end] in vocabulary.scores:
                candidates.append(
                    (
                        best[start][0] + vocabulary.scores[text[start:end]],
                        best[start][1] - 1,
                    )
                )
        best.append(max(candidates))
    return -best[-1][1]


def test_counts_match_reference_viterbi(spark):
    vocabulary = UnigramVocabulary.from_sentencepiece("piece_bpe_32k.model")
    assert sum(map(math.exp, vocabulary.scores.values())) == pytest.approx(1)
    rows = [
        (n, prose(n, 60, language)) for n, language in enumerate(["en", "fr", "ru"] * 5)
    ]
    rows += [
        (99, "Two  spaces,\n\n    an indent and a tail   "),
        *make_edge_case_docs(),
    ]
    result = count_tokens(documents(spark, rows), vocabulary)
    assert to_multiset(result.select("doc_id", "n_tokens")) == to_multiset(
        (n, viterbi_count(text, vocabulary)) for n, text in rows
    )
    assert keeps_extra_columns(result)


def test_uses_most_likely_segmentation_and_breaks_ties_by_fewest_tokens(spark):
    scores = {" ": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "ba": -3.0}
    rows = [(1, "ab"), (2, "ba"), (3, "é"), (4, "ab ab\n")]
    docs = documents(spark, rows).withColumnRenamed("count", "n_tokens")
    result = count_tokens(docs, UnigramVocabulary(scores, byte_fallback=False))
    expected = [(1, 1, 2), (2, 1, 3), (3, 1, 2), (4, 3, 5)]
    assert to_multiset(
        result.select("doc_id", "n_pre_tokens", "n_tokens")
    ) == to_multiset(expected)


def test_shared_prefix_is_scored_once():
    rng = random.Random(1)
    vocabulary = UnigramVocabulary(
        {
            piece: -rng.uniform(1, 9)
            for piece in (" ", " a", "a", "b", "ab", "bab", "aab")
        }
    )
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 8))) for _ in range(300)]
    counts, node_count = token_counts._TrieCounter(vocabulary).terminal_counts(
        pa.array(f" {text}" for text in texts)
    )
    assert counts.tolist() == [viterbi_count(text, vocabulary) for text in texts]
    assert node_count == len(
        {f" {text}"[:end] for text in texts for end in range(len(text) + 2)}
    )


def test_counts_match_sentencepiece_unigram_encoding():
    # These four bytes set the model type to unigram, so SentencePiece reads the scores as log probabilities.
    unigram_proto = (
        vocabularies.read_tokenizer_file("piece_bpe_32k.model") + b"\x12\x02\x18\x01"
    )
    model = SentencePieceProcessor(model_proto=unigram_proto)
    scores = {
        model.id_to_piece(n).replace("▁", " "): model.get_score(n)
        for n in range(259, model.vocab_size())
    }
    counter = token_counts._TrieCounter(UnigramVocabulary(scores))
    samples = [
        word for language in ("en", "fr", "ru") for word in words(1, 500, language)
    ] + ["a𐍈"]
    _, counts = counter.count(pa.array(f" {word}".encode() for word in samples))
    assert counts.tolist() == [len(model.encode(word)) for word in samples]


def test_batch_of_empty_texts_has_no_tokens():
    counts = token_counts._TrieCounter(UnigramVocabulary({})).count(
        pa.array([b"", b""])
    )
    assert [column.tolist() for column in counts] == [[0, 0], [0, 0]]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), UnigramVocabulary({})).isEmpty()


def test_rejects_tokenizer_file_too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(vocabularies, "MAX_FILE_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        UnigramVocabulary.from_sentencepiece("piece_bpe_32k.model")
