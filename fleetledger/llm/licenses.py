"""Licence detection by canonical text digests, using only Spark SQL functions.

Texts that differ only in case, punctuation, layout, copyright lines or spelling share one canonical form.
Documents and known licences are normalised with the same expressions, then matched with a hash join on the digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    split,
    transform,
    when,
)

from fleetledger.llm.license_catalog import known_digests, known_licenses
from fleetledger.operators.joins import lookup_join
from fleetledger.sources.scratch import materialize

# Spelling variants and their canonical forms, applied after spaces and punctuation are removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}
# Line prefixes to strip before matching: copyright statements (with any "all rights reserved" on the next line)
# and list item markers. Starting with the word "copyright" is not enough for a line to match.
_DECORATION = r"[ \t#*/;>-]*+"
_COPYRIGHT = r"(?:copyright\W{0,3}(?:\(c\)|©|\d{4}|[<\[]y)|©|\(c\) *\d{4})[^\n]*+"
IGNORED_LINE_PREFIX_PATTERN = rf"\n{_DECORATION}(?:{_COPYRIGHT}(?:\n{_DECORATION}all rights reserved)?|\(?(?:\d\d?|[a-z])[.)] )"

# Broadcast catalogs with up to this many digests (about 100 bytes each). Larger catalogs use a shuffle join.
MAX_BROADCAST_DIGESTS = 200_000


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each document's `doc_id`, canonical text `digest`, sorted `licenses` and widest match `scope`.

    The full text is looked up in `catalog` (`license_id`, `text`), which defaults to `known_licenses` and
    `known_digests`. Each paragraph and line is also looked up, since notices usually appear alongside other text.
    `scope` is `text`, `paragraph`, `line`, or null if nothing matches. Licences only mentioned within a sentence are
    not reported, nor are sample notices inside a text that matches in full.

    Null texts are treated as empty and never match. Catalog rows with nulls or no words are ignored. Texts are not
    truncated. Rows with null or duplicate ids are preserved, one output row per input row. Other columns are ignored.
    """
    digest_lookup = materialize(_build_digest_lookup(docs.sparkSession, catalog))
    if digest_lookup.count() <= MAX_BROADCAST_DIGESTS:
        digest_lookup = broadcast(digest_lookup)
    segment_digests = (
        docs.select("doc_id", _normalize_lines("text").alias("lines"))
        .withColumn("digest", _canonical_digest(col("lines")))
        .select(
            "doc_id", "digest", posexplode(_digests_by_scope()).alias("level", "parts")
        )
        .select("doc_id", "digest", "level", explode_outer("parts").alias("part"))
    )
    full_text_matches = expr("max(licenses) FILTER (WHERE level = 0)")
    segment_matches = array_distinct(flatten(collect_set("licenses")))
    return (
        lookup_join(segment_digests, digest_lookup, "part", "left")
        .filter("level = 0 OR licenses IS NOT NULL")
        .groupBy("doc_id", "digest")
        .agg(
            array_sort(coalesce(full_text_matches, segment_matches)).alias("licenses"),
            expr("min(level) FILTER (WHERE licenses IS NOT NULL) AS scope"),
            expr("count_if(level = 0) AS copies"),
        )
        .withColumn(
            "scope", expr("decode(scope, 0, 'text', 1, 'paragraph', 2, 'line')")
        )
        .withColumn("copies", explode(sequence(lit(1), "copies")))
        .drop("copies")
    )


def _normalize_lines(text: Column | str) -> Column:
    """Lowercase `text` and strip copyright lines, list markers, spaces and punctuation, keeping newlines and `&`."""
    lines = regexp_replace(
        concat(lit("\n"), coalesce(lower(text), lit(""))),
        IGNORED_LINE_PREFIX_PATTERN,
        "\n",
    )
    return regexp_replace(replace(lines, lit(" ")), r"[^a-z\n&\p{L}\p{N}]+", "")


def _canonical_digest(lines: Column) -> Column:
    """Hash the canonical text. Lines are joined before spellings are normalised, so line wrapping has no effect."""
    text = replace(lines, lit("\n"))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return sha2(text, 256)


def _digests_by_scope() -> Column:
    paragraphs = when(col("lines").contains("\n\n"), split("lines", "\n\n")).otherwise(
        array()
    )
    lines = array_remove(split("lines", "\n"), "")
    return array(
        array("digest"),
        transform(paragraphs, _canonical_digest),
        transform(lines, _canonical_digest),
    )


def _build_digest_lookup(spark: SparkSession, catalog: DataFrame | None) -> DataFrame:
    texts = known_licenses(spark) if catalog is None else catalog
    digests = texts.select(
        col("license_id").cast("string"),
        _canonical_digest(_normalize_lines("text")).alias("part"),
    )
    if catalog is None:
        digests = digests.union(known_digests(spark))
    return (
        digests.filter(
            col("license_id").isNotNull() & (col("part") != _canonical_digest(lit("")))
        )
        .groupBy("part")
        .agg(collect_set("license_id").alias("licenses"))
    )
