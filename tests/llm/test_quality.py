import math
import random
import string
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from fleetledger.llm.kneser_ney import fit_ngram_models, with_surprisal
from fleetledger.llm.quality import evaluate_quality, text_counts
from fleetledger.llm.word_model import word_surprisals
from tests.llm.corpus import documents, make_edge_case_docs, prose, words
from tests.llm.plain import reference_quality_counts
from tests.support.tables import to_multiset, collect_records, collect_tuples

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def grams_of(text, order):
    padded = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
    return [padded[n : n + order] for n in range(len(padded) - order + 1)]


def word_grams_of(text, order):
    padded = (b"",) * (order - 1) + (*(text or "").encode().split(), b"")
    return [padded[n : n + order] for n in range(len(padded) - order + 1)]


def reference_kneser_ney(texts, order, extract_ngrams=grams_of, vocab_size=256):
    """Return a recursive Kneser-Ney function mapping an n-gram to the probability of its last byte or word."""
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for size, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        for k in (1, 2, 3):
            estimate = (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if n[k] and n[1]
                else 0
            )
            discounts[size, k] = estimate if 0 < estimate < k else k / 2
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        if not ngram:
            return 1 / vocab_size
        if not (successor_counts := counts_by_context[ngram[:-1]]):
            return probability(ngram[1:])
        count = counts[len(ngram)][ngram]
        discounted_count = count and count - discounts[len(ngram), min(count, 3)]
        return (
            discounted_count
            + sum(discounts[len(ngram), min(c, 3)] for c in successor_counts)
            * probability(ngram[1:])
        ) / sum(successor_counts)

    return probability


@pytest.mark.parametrize(
    ("order", "shard_entries"), [(4, 2500), (2, 10**6), (6, 10**6)]
)
def test_surprisal_matches_reference_across_shard_counts(spark, order, shard_entries):
    training_rows = [
        (n % 2, prose(n, 40, "fr" if n % 2 else "en")) for n in range(20)
    ] + [(0, None), (0, "a")]
    eval_rows = [
        (n % 3, prose(50 + n, 30, language))
        for n, language in enumerate(["en", "fr", "ru", "fr"] * 2)
    ]
    eval_rows += [*training_rows[:2], (0, ""), (1, None), (0, "\x00\x00\x00\x00")]
    reference_models = [
        reference_kneser_ney(
            [text for n, text in training_rows if n == model_id], order
        )
        for model_id in range(3)
    ]
    assert sum(
        reference_models[0](b"ather"[1 - order :] + bytes([byte]))
        for byte in range(256)
    ) == pytest.approx(1)

    models = fit_ngram_models(documents(spark, training_rows), col("doc_id"), order)
    result = with_surprisal(
        documents(spark, eval_rows), models, col("doc_id"), shard_entries
    )
    expected = {
        (n, text): -sum(
            math.log(reference_models[n](ngram)) for ngram in grams_of(text, order)
        )
        for n, text in eval_rows
    }
    assert {
        row[:2]: row[2]
        for row in collect_tuples(result.select("doc_id", "text", "surprisal"))
    } == pytest.approx(expected)


def test_word_surprisal_matches_reference(spark):
    rows = [(n, f"{prose(n % 7, 20)} {prose(n, 60)}") for n in range(30)] + [
        (30, None),
        (31, " a\x0bb\xa0c\n"),
    ]
    doc_id = col("doc_id")
    result = word_surprisals(documents(spark, rows), doc_id, doc_id % 2, doc_id % 3, 3)
    expected = {}
    for n, text in rows:
        training_texts = [other for m, other in rows if m % 2 == n % 3]
        vocabulary = {
            ngram for other in training_texts for ngram in word_grams_of(other, 1)
        }
        probability = reference_kneser_ney(
            training_texts, 3, word_grams_of, len(vocabulary) + 1
        )
        ngrams = word_grams_of(text, 3)
        expected[n] = -sum(math.log(probability(ngram)) for ngram in ngrams) / len(
            ngrams
        )
    assert dict(
        collect_tuples(result.select("key", "word_surprisal"))
    ) == pytest.approx(expected)


@pytest.mark.parametrize("order", [2, 4])
def test_word_scores_unchanged_by_context_splitting_vocabulary_join_and_multiple_passes(
    spark, monkeypatch, order
):
    rows = [
        (n, f"{prose(n % 7, 20)} {' of '.join(words(n, 30))} {'of the ' * n}")
        for n in range(30)
    ] + [(30, None)]
    doc_id = col("doc_id")

    def compute_scores():
        result = collect_tuples(
            word_surprisals(
                documents(spark, rows), doc_id % 20, doc_id % 2, doc_id % 3, order
            )
        )
        return [value for row in sorted(result) for value in row]

    single_bucket_scores = compute_scores()
    for name, value in {"BUCKET_GRAMS": 300, "SPLIT_GRAMS": 100, "PASSES": 2}.items():
        monkeypatch.setattr(f"fleetledger.llm.word_grams.{name}", value)
    monkeypatch.setattr("fleetledger.llm.word_model.FREQUENT_WORDS", 20)
    assert compute_scores() == pytest.approx(single_bucket_scores, rel=1e-12)


def test_word_ngram_counts_are_not_materialized(spark, monkeypatch):
    # Synthetic data: 400,000 words with almost no repeated trigrams.
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(1000)]
    rows = [(n, " ".join(rng.choices(vocabulary, k=2000))) for n in range(200)]
    file_sizes = []
    original_write = DataFrameWriter.parquet

    def write_and_record_sizes(writer, path):
        original_write(writer, path)
        file_sizes.extend(
            file.stat().st_size
            for file in Path(path.removeprefix("file:")).glob("*.parquet")
        )

    docs = documents(spark, rows)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_sizes)
    assert word_surprisals(docs, col("doc_id"), lit(0), lit(0), 3).count() == 200
    assert 0 < sum(file_sizes) < 3 * 400_000


def max_operator_output_rows(spark, action):
    """Return the largest output row count of any operator in the queries executed by `action`."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    start_ms = spark._jvm.System.currentTimeMillis()
    max_rows = 0
    action()
    listener_bus.waitUntilEmpty()
    for execution in as_java(status_store.executionsList()):
        if execution.submissionTime() >= start_ms:
            metric_values = {
                pair._1(): pair._2()
                for pair in as_java(
                    status_store.executionMetrics(execution.executionId()).toSeq()
                )
            }
            for metric in as_java(execution.metrics()):
                if metric.name() == "number of output rows":
                    max_rows = max(
                        max_rows,
                        int(
                            metric_values.get(metric.accumulatorId(), "0").replace(
                                ",", ""
                            )
                        ),
                    )
    return max_rows


def test_texts_and_words_are_not_exploded_per_bucket(spark, monkeypatch):
    # Synthetic data: 200 texts and 300 words, each of which appears in most of the 60 buckets.
    rng = random.Random(6)
    vocabulary = [f"w{n}" for n in range(300)]
    docs = documents(
        spark, [(n, " ".join(rng.choices(vocabulary, k=300))) for n in range(200)]
    ).coalesce(1)
    for name, value in {"BUCKET_GRAMS": 1000, "PASSES": 1}.items():
        monkeypatch.setattr(f"fleetledger.llm.word_grams.{name}", value)
    max_rows = max_operator_output_rows(
        spark, lambda: word_surprisals(docs, col("doc_id"), lit(0), lit(0), 3)
    )
    assert 200 <= max_rows < 2000


def test_batched_text_counts_match_per_text_reference():
    # Synthetic data: the vocabulary is small enough that windows repeat within texts and across text boundaries.
    rng, chars = random.Random(8), [
        "a",
        "b",
        "é",
        "#",
        "\x00",
        "\x1c",
        "\xa0",
        *" " * 6,
        *"\t\n\x0b\x0c\r",
    ]
    texts = [
        "".join(rng.choices(chars, k=rng.choice([0, 1, 3, 9, 400]))) for _ in range(300)
    ] + [""] * 130
    counts = text_counts(pa.array([text.encode() for text in texts]))
    assert list(zip(*(column.to_pylist() for column in counts))) == [
        reference_quality_counts(text)[:5] for text in texts
    ]


def test_rejects_valid_words_in_scrambled_order(spark):
    # Synthetic grammar: each word has three possible successors, which cannot be predicted from its suffix.
    rng = random.Random(3)
    vocabulary = sorted({f"{word}en" for word in words(7, 500)})
    successors = {word: rng.sample(vocabulary, 3) for word in vocabulary}
    texts = [[rng.choice(vocabulary)] for _ in range(203)]
    for text in texts:
        while len(text) < 120:
            text.append(rng.choice(successors[text[-1]]))
    # Deliberately corrupt these texts by swapping every eighth word with the next.
    for text in texts[200:]:
        text[::8], text[1::8] = text[1::8], text[::8]
    rows = [(n, " ".join(text), "en") for n, text in enumerate(texts)]

    results = collect_records(evaluate_quality(documents(spark, rows, LABELLED_SCHEMA)))
    assert not any(row["base_failed"] for row in results)
    assert all(
        row["min_perplexity"] <= row["perplexity"] <= row["max_perplexity"]
        for row in results
    )
    assert {row["doc_id"] for row in results if not row["kept"]} == {200, 201, 202}


def test_counts_match_reference_and_low_and_high_perplexity_are_rejected(spark):
    rng = random.Random(1)
    clean_rows = [
        (n, prose(n, 200 + n, language), language)
        for n, language in enumerate(["en", "ru"] * 60)
    ]
    # Deliberately corrupted synthetic texts that only the perplexity filter can detect.
    corrupted_rows = [
        (
            200,
            " ".join(
                "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(200)
            ),
            "en",
        ),
        (201, " ".join(word + rng.choice("#$%") * 3 for word in words(201, 200)), "en"),
        (202, prose(202, 200, "en"), "ru"),
        (203, " ".join("er" * n for n in range(1, 90)), "en"),
        (204, " ".join("er" * n for n in range(2, 91)), "en"),
        (205, " ".join("er" * n for n in range(3, 92)), "en"),
        (206, " ".join("er" * n for n in range(4, 93)), "en"),
    ]
    corrupted_rows += [corrupted_rows[0]] * 3
    edge_cases = [
        (300, prose(3, 49)),
        (301, prose(3, 50)),
        (302, "a b\n\n \n \na b\na b\r\na b"),
        (303, "x x x x <#> &"),
    ]
    edge_cases += [
        (304 + n, f"{prose(4, 25)} {prose(5, 50 - n)} {prose(4, 25)}") for n in range(2)
    ]
    rows = (
        clean_rows
        + corrupted_rows
        + [(*row, None) for row in edge_cases + make_edge_case_docs()]
    )

    results = collect_records(evaluate_quality(documents(spark, rows, LABELLED_SCHEMA)))
    assert to_multiset(list(row.values())[:7] for row in results) == to_multiset(
        (n, *reference_quality_counts(text)) for n, text, _ in rows
    )
    results_by_id = {row["doc_id"]: row for row in results}
    assert [results_by_id[n]["base_failed"] for n in (300, 301, 304, 305)] == [
        True,
        False,
        False,
        True,
    ]
    assert all(results_by_id[n]["kept"] for n, _, _ in clean_rows)
    assert not any(
        results_by_id[n]["kept"] or results_by_id[n]["base_failed"]
        for n, _, _ in corrupted_rows
    )
    assert (
        results_by_id[203]["perplexity"]
        < results_by_id[203]["min_perplexity"]
        < results_by_id[200]["max_perplexity"]
    )
    assert all(row["kept"] is False for row in results if row["base_failed"])
    assert all(row["kept"] is not None for row in results)


@pytest.mark.parametrize("rows", [[], [(1, prose(1, 60), "en")]])
def test_empty_or_single_document_corpus_has_no_rejections(spark, rows):
    assert collect_tuples(
        evaluate_quality(documents(spark, rows, LABELLED_SCHEMA)).select("kept")
    ) == [(True,)] * len(rows)
