"""Quality filters: count-based rules for short or repetitive texts, and perplexity bands for other low-quality text.

Gibberish has much higher perplexity than typical text in its language, and templated text much lower, so both tails
are rejected. Correctly spelled words in a meaningless order are only detected by a second, word-level model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, expr, percentile, xxhash64

from fleetledger.llm.arrays import dictionary_encode_words
from fleetledger.llm.kneser_ney import fit_ngram_models, with_surprisal
from fleetledger.llm.tasks import store, to_utf8_bytes, with_batch_results
from fleetledger.llm.word_model import word_surprisals
from fleetledger.sources.scratch import release

SYMBOLS = b"#*$%&|<>"
# Bytes excluded from the word character count: ASCII whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
REPEAT_WINDOW = 3
# Small enough for a batch's words to stay in the CPU cache while they are counted.
TEXTS_PER_BATCH = 64
# Floor on the interquartile range of log perplexity used to build a band, for languages with few distinct texts.
MIN_SPREAD = 0.02
# Tukey's fence for outliers, in interquartile ranges.
OUTLIER_FENCE = 1.5

_COUNTS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    order: int = 4,
    iqr_multiplier: float = 4.0,
    word_order: int = 3,
) -> DataFrame:
    """Return each document's `doc_id`, `text_counts` metrics, `base_failed`, `kept`, `perplexity` and its band.

    A text fails the base rules if it has fewer than `min_words` words, or over `max_repeat_percent` of them are in
    repeated windows. Other texts are kept if their perplexity is between `min_perplexity` and `max_perplexity`.
    That band extends `iqr_multiplier` interquartile ranges beyond the quartiles of log perplexity, computed per
    `lang` over the texts that pass the base rules. Perplexity is normalized by the number of characters excluding
    whitespace and symbols, so predictable filler raises a text's score instead of diluting it.

    `word_perplexity` is per word, using n-grams of `word_order` words. `order_gain` is the mean increase in a word's
    log probability given the preceding words, and must be at least `min_order_gain` for the text to be kept. That
    threshold is the lower bound of a band computed as above, except that in languages with a clearly positive
    gain, a text with no gain is rejected at the standard outlier fence. There is no upper bound, because a
    near-duplicate makes the words of a good text easy to predict.

    All texts are counted, without truncation. Each language is split into two folds by text hash, and each fold is
    scored by the model trained on the other, so neither a text nor its copies leak into the model that scores it.

    A null text has no words and fails. A null `lang` is treated as a separate language. Bounds are inclusive. Rows
    with null or duplicate ids are counted, with one output row per input row. Other columns are ignored.
    """
    texts = docs.select(
        "doc_id",
        "text",
        xxhash64("lang").alias("language"),
        (crc32(to_utf8_bytes()) % 2).alias("half"),
    )
    own_fold = xxhash64("language", "half")
    other_fold = xxhash64("language", 1 - col("half"))
    join_key = xxhash64("language", to_utf8_bytes())
    word_scores = word_surprisals(texts, join_key, own_fold, other_fold, word_order)
    models = fit_ngram_models(texts, own_fold, order)
    scored = with_surprisal(texts.withColumn("key", join_key), models, other_fold)
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    byte_metrics = store(
        with_batch_results(scored, _COUNTS_SCHEMA, text_counts, to_utf8_bytes())
        .withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
        .withColumn("level", expr("round(surprisal / (word_chars - n_symbols + 1), 3)"))
        .drop("text", "half", "surprisal")
    )
    word_metrics = word_scores.selectExpr(
        "key", "round(word_surprisal, 3) AS word_level", "round(gain, 3) AS order_gain"
    )
    metrics = store(byte_metrics.join(word_metrics, "key", "left").drop("key"))
    release(models.weights, byte_metrics, word_scores)
    return metrics.join(
        store(_compute_perplexity_bands(metrics, iqr_multiplier)), "language", "left"
    ).selectExpr(
        "doc_id",
        *(column.split()[0] for column in _COUNTS_SCHEMA.split(", ")),
        "base_failed",
        "NOT base_failed AND level BETWEEN lowest AND highest AND order_gain >= min_order_gain AS kept",
        "exp(level) AS perplexity",
        "exp(lowest) AS min_perplexity",
        "exp(highest) AS max_perplexity",
        "exp(word_level) AS word_perplexity",
        "order_gain",
        "min_order_gain",
    )


def text_counts(texts: pa.Array) -> list[pa.Array]:
    """Compute `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` for non-null binary texts.

    Words are split on ASCII whitespace and measured in code points. A duplicate line is a non-blank line equal to
    an earlier one. A repeated word is part of a three-word window that occurs more than once in the text.
    """
    counts = np.empty((5, len(texts)), np.int64)
    for offset in range(0, len(texts), TEXTS_PER_BATCH):
        batch = texts.slice(offset, TEXTS_PER_BATCH)
        words, lengths, vocabulary = dictionary_encode_words(batch)
        char_line_counts = zip(*map(_compute_char_and_line_counts, batch.to_pylist()))
        counts[:, offset : offset + len(batch)] = (
            lengths,
            *char_line_counts,
            _count_repeated_words(words, lengths, len(vocabulary)),
        )
    return [pa.array(column) for column in counts]


def _compute_char_and_line_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text.translate(None, _NON_WORD_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _count_repeated_words(
    words: np.ndarray, lengths: np.ndarray, vocabulary_size: int
) -> np.ndarray:
    """Count the words covered by repeated windows in each text, using partition refinement.

    Windows start grouped by text. Each pass splits the groups on the next word and drops singletons.
    """
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_WINDOW] == text_indices[REPEAT_WINDOW - 1 :]
    )
    group_ids = text_indices.take(starts)
    for offset in range(REPEAT_WINDOW):
        group_ids, _ = pd.factorize(
            group_ids * vocabulary_size + words.take(starts + offset)
        )
        repeated_indices = np.flatnonzero(np.bincount(group_ids).take(group_ids) > 1)
        starts = starts.take(repeated_indices)
        group_ids = group_ids.take(repeated_indices)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(text_indices[is_repeated], minlength=len(lengths))


def _compute_quartiles(metrics: DataFrame, metric_col: str) -> DataFrame:
    """Compute per-language quartiles and spread of `metric_col` over texts that pass the base rules.

    Values are already rounded to three decimals, so the histogram stays small regardless of the number of texts.
    """
    return (
        metrics.where("NOT base_failed")
        .groupBy("language", metric_col)
        .count()
        .groupBy("language")
        .agg(percentile(metric_col, [0.25, 0.75], col("count")).alias("quartiles"))
        .selectExpr("language", "quartiles[0] AS lower", "quartiles[1] AS upper")
        .withColumn("spread", expr(f"greatest(upper - lower, {MIN_SPREAD})"))
    )


def _compute_perplexity_bands(metrics: DataFrame, iqr_multiplier: float) -> DataFrame:
    perplexity_bounds = _compute_quartiles(metrics, "level").selectExpr(
        "language",
        f"lower - {iqr_multiplier} * spread AS lowest",
        f"upper + {iqr_multiplier} * spread AS highest",
    )
    order_gain_bounds = _compute_quartiles(metrics, "order_gain").selectExpr(
        "language",
        f"""greatest(lower - {iqr_multiplier} * spread, if(lower > spread, least(0, lower - {OUTLIER_FENCE} * spread), NULL))
            AS min_order_gain""",
    )
    return perplexity_bounds.join(order_gain_bounds, "language")
