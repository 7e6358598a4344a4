"""Pipeline stages. Each takes `(spark, docs, source)`, and all but the last return the same columns as `docs`.

Each stage inherits its operator's handling of nulls, empty and long texts, ties and duplicate rows. Empty input
produces empty output. Internal columns never collide with the columns of `docs`, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from fleetledger.llm.decontamination import decontaminate
from fleetledger.llm.jobs import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    PIECE_COLUMNS,
    read_table,
)
from fleetledger.llm.language_id import fit_language_model, identify_language
from fleetledger.llm.packing import pack_pieces, tokenize_pieces
from fleetledger.llm.passages import remove_repeated_passages
from fleetledger.llm.simhash import drop_near_duplicates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop documents rejected by a language classifier trained on the input's `lang` labels.

    Documents with no letters are always rejected. Accepted documents are unchanged, even if their label is null
    or differs from the prediction.
    """
    return _restore_columns(
        identify_language(
            _pack_passthrough_columns(docs), fit_language_model(docs)
        ).filter("NOT rejected"),
        docs,
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the first document of each SimHash group, using 4-word shingles and a maximum Hamming distance of 4.

    Duplicate rows are reduced to one, and all null and empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document.

    A document is dropped if all its words are removed. Null and empty texts pass through unchanged.
    """
    deduplicated = remove_repeated_passages(_pack_passthrough_columns(docs))
    return _restore_columns(
        deduplicated.filter("n_removed = 0 OR n_removed < n_words"),
        docs,
        text="clean_text",
    )


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop documents contaminated by the source's `benchmark` table and remove benchmark passages from the rest.

    Null and empty texts are kept.
    """
    scanned = decontaminate(
        _pack_passthrough_columns(docs), read_table(spark, source, "benchmark")
    )
    return _restore_columns(scanned.filter("NOT contaminated"), docs, text="clean_text")


def pack_for_training(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Return document pieces with their token `ids` and their positions in 2048-token sequences.

    Every row is packed; a null or empty text yields only the end-of-document token. Use
    `packing.assemble_sequences` to concatenate the pieces.
    """
    pieces = tokenize_pieces(docs, PACKING_TOKENIZER, END_OF_DOCUMENT)
    return (
        pack_pieces(pieces)
        .withColumn("ids_crc32", crc32("ids"))
        .select(*PIECE_COLUMNS, "ids")
    )


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and nest the rest by position in the `other` struct to avoid name collisions."""
    renamed = docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )
    return renamed.select(
        "doc_id", "text", struct(*renamed.drop("text").columns).alias("other")
    )


def _restore_columns(
    packed_docs: DataFrame, docs: DataFrame, text: str = "text"
) -> DataFrame:
    """Restore the columns of `docs`, taking the text from the column named by `text`.

    `n_chars` is recomputed for rows whose text changed.
    """
    columns = []
    for i, field in enumerate(docs.schema):
        column = {"doc_id": col("doc_id"), "text": col(text)}.get(
            field.name, col("other")[f"_{i}"]
        )
        if field.name == "n_chars":
            column = when(
                col(text) != col("text"), length(text).cast(field.dataType)
            ).otherwise(column)
        columns.append(column.alias(field.name))
    return packed_docs.select(*columns)
