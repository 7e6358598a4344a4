"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a normalised TF-IDF vector of hashed character n-grams. Spherical k-means fits a few
centroids per language to cover different scripts or registers. A text is rejected as an unknown language if it is
much further from its nearest centroid than training texts of similar length.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, row_number, xxhash64

from fleetledger.llm.arrays import run_start_mask, runs
from fleetledger.llm.tasks import store, to_utf8_bytes, with_row_results
from fleetledger.sources.scratch import release

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3
FEATURE_BITS = 16
NUM_FEATURES = 2**FEATURE_BITS
# Knuth's multiplicative hash constant for 32-bit integers.
HASH_MULTIPLIER = np.uint32(2654435761)
# The model is broadcast, at 256 KB per centroid. Fitting raises an error if it could exceed this many centroids.
MAX_CENTROIDS = 1024


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid classifier. `centroids` has shape (features, centroids), and `languages` labels its columns.

    `typical` maps each language to log2 text lengths and the median similarity of training texts at each length.
    """

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    typical: dict[str, tuple[list[float], list[float]]]


def fit_language_model(
    labelled_docs: DataFrame,
    max_rows_per_language: int = 2000,
    centroids_per_language: int = 3,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling at most `max_rows_per_language` rows per language.

    Rows are sampled by a hash of `doc_id` and `text`. Texts are deduplicated and never truncated. Rows with a null
    `lang` or no letters are ignored. If no usable rows remain, the model has no languages.
    """
    sample = _sample_per_language(
        labelled_docs, max_rows_per_language, MAX_CENTROIDS // centroids_per_language
    )
    ngram_counts = with_row_results(
        sample, "features array<int>, counts array<int>", _count_ngrams, to_utf8_bytes()
    )
    vectors = store(ngram_counts.filter("size(features) > 0").drop("text"))
    feature_counts = (
        vectors.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
    )
    doc_frequencies = np.zeros(NUM_FEATURES)
    doc_frequencies[feature_counts["feature"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()
    idf = (1 + np.log((1 + vectors.count()) / (1 + doc_frequencies))).astype(np.float32)
    fitted = (
        vectors.groupBy("lang")
        .applyInArrow(
            lambda rows: _fit_language_centroids(rows, idf, centroids_per_language),
            "lang string, centroid array<float>, lengths array<double>, similarities array<double>",
        )
        .toArrow()
        .sort_by("lang")
    )
    release(vectors)
    languages = fitted["lang"].to_pylist()
    centroids = (
        fitted["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    baselines = dict(
        zip(
            languages,
            zip(fitted["lengths"].to_pylist(), fitted["similarities"].to_pylist()),
        )
    )
    return LanguageModel(languages, np.ascontiguousarray(centroids.T), idf, baselines)


def identify_language(
    docs: DataFrame, model: LanguageModel, min_relative_score: float = 0.5
) -> DataFrame:
    """Add `lang_pred` (the nearest centroid's language), `score` (cosine similarity to it) and `rejected`.

    A text is rejected if it scores below `min_relative_score` times the median training score for that language
    and text length. The full text is the only input to the prediction. Ties are broken by language name, ascending.

    Null texts and texts with no letters are labelled `und`, score 0 and are rejected. A model with no languages
    also labels all other texts `und`, but does not reject them. All rows are preserved regardless of id, including
    duplicates. Other columns pass through unless they share a name with an output column.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def classify(text: bytes) -> tuple[str, float, bool]:
        local_model = broadcast_model.value
        features, counts = _count_ngrams(text)
        if not len(features) or not local_model.languages:
            return UNDETERMINED, 0.0, not len(features)
        scores = _normalized_tfidf(
            features, counts, local_model.idf
        ) @ local_model.centroids.take(features, axis=0)
        language = local_model.languages[scores.argmax()]
        score = min(float(scores.max()), 1.0)
        baseline_score = np.interp(
            np.log2(counts.sum()), *local_model.typical[language]
        )
        return (
            language,
            round(score, 6),
            bool(score < min_relative_score * baseline_score),
        )

    return with_row_results(
        docs,
        "lang_pred string, score double, rejected boolean",
        classify,
        to_utf8_bytes(),
    )


def _sample_per_language(
    labelled_docs: DataFrame, max_rows: int, max_languages: int
) -> DataFrame:
    """Sample the rows with the lowest hashes in each language, shuffling only about `max_rows` rows per language."""
    labelled_docs = labelled_docs.select(
        "doc_id", "text", col("lang").cast("string")
    ).dropna(subset=["lang", "text"])
    language_counts = store(labelled_docs.groupBy("lang").count())
    if language_counts.count() > max_languages:
        raise ValueError(
            f"More than {max_languages} languages would make the model too large to broadcast"
        )
    return (
        labelled_docs.join(broadcast(language_counts), "lang")
        .withColumn("draw", xxhash64("doc_id", "text") / 2.0**64 + 0.5)
        .filter(col("draw") * col("count") <= max_rows + 4 * max_rows**0.5)
        .groupBy("lang", "text")
        .agg(F.min("draw").alias("draw"))
        .withColumn(
            "draw",
            row_number().over(Window.partitionBy("lang").orderBy("draw", "text")),
        )
        .filter(col("draw") <= max_rows)
    )


@cache
def _build_codepoint_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookup tables: the lowercase form (0 unless a letter or mark) and an is-letter flag."""
    lowercase = np.zeros(sys.maxunicode + 1, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for codepoint in range(sys.maxunicode + 1):
        if (category := unicodedata.category(chr(codepoint))[0]) in "LM":
            lowercase[codepoint], is_letter[codepoint] = (
                ord(chr(codepoint).lower()[0]),
                category == "L",
            )
    return lowercase, is_letter


def _count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hashed n-grams and their counts. Consecutive separators count as one word boundary."""
    lowercase, is_letter = _build_codepoint_tables()
    codepoints = np.frombuffer(
        f" {text.decode(errors='replace')} ".encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    if not is_letter[codepoints].any():
        return np.empty(0, np.int32), np.empty(0, np.int32)
    symbols = lowercase[codepoints]
    symbols = symbols[(symbols > 0) | run_start_mask(symbols)] + np.uint32(1)
    ngram_hashes = [symbols * HASH_MULTIPLIER]
    for size in range(1, MAX_NGRAM_SIZE):
        ngram_hashes.append((ngram_hashes[-1][:-1] + symbols[size:]) * HASH_MULTIPLIER)
    features = np.sort(np.concatenate(ngram_hashes) >> 32 - FEATURE_BITS)
    starts, counts = runs(run_start_mask(features))
    return features[starts].astype(np.int32), counts.astype(np.int32)


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = np.sqrt(counts, dtype=np.float32) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


def _fit_language_centroids(
    rows: pa.Table, idf: np.ndarray, num_clusters: int
) -> pa.Table:
    """Run spherical k-means on one language's sample until convergence, and return one row per centroid."""
    rows = rows.sort_by("draw")
    term_counts = [
        (np.asarray(f.values), np.asarray(c.values))
        for f, c in zip(rows["features"], rows["counts"])
    ]
    vectors = [
        (features, _normalized_tfidf(features, counts, idf))
        for features, counts in term_counts
    ]
    assignments = np.arange(len(vectors)) % num_clusters
    prev_objective = 0.0
    while True:
        cluster_sums = np.zeros((num_clusters, NUM_FEATURES))
        for cluster, (features, weights) in zip(assignments, vectors):
            cluster_sums[cluster, features] += weights
        cluster_sums = cluster_sums[np.unique(assignments)]
        centroids = cluster_sums / np.linalg.norm(cluster_sums, axis=1, keepdims=True)
        scores = np.array(
            [
                centroids.take(features, axis=1) @ weights
                for features, weights in vectors
            ]
        )
        assignments, best_scores = scores.argmax(axis=1), scores.max(axis=1)
        if best_scores.sum() <= prev_objective:
            break
        prev_objective = best_scores.sum()
    length_buckets = np.log2([counts.sum() for _, counts in term_counts]).round()
    log_lengths = [0.0, *np.unique(length_buckets)]
    median_scores = [
        0.0,
        *(
            np.median(best_scores[length_buckets == bucket])
            for bucket in log_lengths[1:]
        ),
    ]
    shared_fields = {
        "lang": rows["lang"][0].as_py(),
        "lengths": log_lengths,
        "similarities": median_scores,
    }
    table = pa.Table.from_pylist(
        [
            {**shared_fields, "centroid": centroid.astype(np.float32)}
            for centroid in centroids
        ]
    )
    return table.select(["lang", "centroid", "lengths", "similarities"])
