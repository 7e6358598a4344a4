"""Jobs that run each operator with production settings on a source's `documents`, `pages` and `benchmark` tables.

Tokenizer files are loaded from the directory set by the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fleetledger.llm.decontamination import decontaminate
from fleetledger.llm.html_extraction import extract_main_text
from fleetledger.llm.language_id import fit_language_model, identify_language
from fleetledger.llm.licenses import scan_licenses
from fleetledger.llm.packing import pack_pieces, tokenize_pieces
from fleetledger.llm.passages import remove_repeated_passages
from fleetledger.llm.quality import evaluate_quality
from fleetledger.llm.simhash import near_duplicate_groups
from fleetledger.llm.suffix_dedup import remove_repeated_strings
from fleetledger.llm.token_counts import UnigramVocabulary, count_tokens

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
LANGUAGE_FOLDS = 5
PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
]


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def token_counts(
    spark: SparkSession, source: str, vocabulary_file: str = COUNTING_VOCABULARY
) -> DataFrame:
    """Count the pre-tokens and unigram tokens in each document."""
    vocabulary = UnigramVocabulary.from_sentencepiece(vocabulary_file)
    return count_tokens(read_table(spark, source, "documents"), vocabulary).select(
        "doc_id", "n_pre_tokens", "n_tokens"
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted_df = extract_main_text(read_table(spark, source, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "by_consensus"
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Detect known licences that match a whole document or one of its paragraphs or lines."""
    return scan_licenses(read_table(spark, source, "documents"))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash (4-word shingles) and its group's first document (Hamming distance <= 4)."""
    groups_df = near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words=4, max_distance=4
    )
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words in 13-grams shared with benchmark items, and hash the ids of those items."""
    scanned_df = decontaminate(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return scanned_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return passages of 50+ words at least 80% identical to an earlier document's, and the text with them removed."""
    deduplicated_df = remove_repeated_passages(read_table(spark, source, "documents"))
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        "bigint(size(passages)) AS n_passages",
        "passages",
        "clean_text AS text",
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_file: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces_df = tokenize_pieces(
        read_table(spark, source, "documents"), tokenizer_file, END_OF_DOCUMENT
    )
    return (
        pack_pieces(pieces_df, summarize=crc32)
        .withColumnRenamed("ids", "ids_crc32")
        .select(*PIECE_COLUMNS)
    )


def repeated_strings(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings found in earlier documents, and hash the remaining bytes."""
    return remove_repeated_strings(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "bigint(coalesce(octet_length(text), 0) - length(kept_bytes)) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding one of five folds (flagged `held_out`) from training.

    A document with a null id belongs to no fold, so it is in neither the training set nor the holdout set.
    """
    fold = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS
    docs_df = read_table(spark, source, "documents")
    predictions_df = identify_language(
        docs_df, fit_language_model(docs_df.filter(fold != 0))
    )
    return predictions_df.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score", "rejected"
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality filters."""
    return evaluate_quality(read_table(spark, source, "documents"))
