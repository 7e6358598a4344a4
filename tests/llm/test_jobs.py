"""Validate job output on the sample tables against reference SQL, brute-force implementations or labels."""

import hashlib
import html
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fleetledger.catalog import read_reference_sql
from fleetledger.llm import jobs
from fleetledger.llm.cli import main
from fleetledger.sources.outputs import resolve_current_version
from tests.llm.plain import (
    reference_simhash_groups,
    reference_quality_counts,
    reference_dedup,
    reference_ngram_matches,
    reference_simhash,
    reference_tokenize,
)
from tests.support.tables import (
    assert_matches_sql,
    to_multiset,
    collect_records,
    collect_tuples,
)


def table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(tiny):
    return {row["doc_id"]: row["text"] for row in table(tiny, "documents")}


@pytest.mark.parametrize("job", [jobs.benchmark_overlap, jobs.repeated_strings])
def test_job_matches_reference_sql(spark, typical, job):
    assert_matches_sql(
        job(spark, typical),
        read_reference_sql(job),
        typical,
        ["documents", "benchmark"],
    )


def test_cli_publishes_token_counts(spark, tiny, texts, tmp_path):
    main(["token_counts", tiny, str(tmp_path)])
    counts = {
        doc_id: n_tokens
        for doc_id, _, n_tokens in collect_tuples(
            spark.read.parquet(resolve_current_version(spark, str(tmp_path)))
        )
    }
    assert all(
        len(text.split()) <= counts[doc_id] <= len(text.encode()) + 1
        for doc_id, text in texts.items()
    )


def test_page_texts_match_article_content(spark, tiny):
    expected = []
    for page in table(tiny, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(
        jobs.page_texts(spark, tiny).drop("by_consensus")
    ) == to_multiset(expected)


def test_detects_all_license_notices(spark, tiny, texts):
    licensed_ids = {
        row["doc_id"]
        for row in collect_records(jobs.document_licenses(spark, tiny))
        if row["licenses"]
    }
    assert (
        licensed_ids
        == {
            doc_id
            for doc_id, text in texts.items()
            if re.search("(?i)license|rights reserved", text)
        }
        != set()
    )


def test_near_duplicates_match_reference_hex_fingerprints_and_groups(
    spark, tiny, texts
):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = reference_simhash_groups(fingerprints.values())
    expected = [
        (
            doc_id,
            f"{simhash:016x}",
            min(i for i in fingerprints if fingerprints[i] in groups[simhash]),
        )
        for doc_id, simhash in fingerprints.items()
    ]
    assert to_multiset(jobs.near_duplicates(spark, tiny)) == to_multiset(expected)


def test_benchmark_overlap_hashes_matched_item_ids(spark, tiny, texts):
    items = [
        (str(row["item_id"]), reference_tokenize(row["text"]))
        for row in table(tiny, "benchmark")
    ]
    expected = []
    for doc_id, text in texts.items():
        n_words, hits = len(reference_tokenize(text)), reference_ngram_matches(
            reference_tokenize(text), items, 13
        )
        n_hit = len({i for start, end, _ in hits for i in range(start, end)})
        item_ids = sorted({hit[2] for hit in hits})
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                digest,
                n_hit > 0 and 20 * n_hit >= n_words,
            )
        )
    assert to_multiset(jobs.benchmark_overlap(spark, tiny)) == to_multiset(expected)


def test_repeated_passages_removes_all_text_from_later_duplicates(spark, tiny, texts):
    duplicate_ids = {
        doc_id
        for doc_id, text in texts.items()
        if len(text.split()) >= 50 and text in (texts[i] for i in texts if i < doc_id)
    }
    assert (
        set()
        < duplicate_ids
        <= {
            row["doc_id"]
            for row in collect_records(jobs.repeated_passages(spark, tiny))
            if not row["text"]
        }
    )


def test_packed_piece_checksums_match_token_ids(spark, tiny, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.PACKING_TOKENIZER)
    )
    token_ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for doc_id, text in texts.items()
    }
    result_df = jobs.packed_pieces(spark, tiny)
    segments = collect_tuples(result_df)
    assert result_df.dtypes == [(name, "bigint") for name in jobs.PIECE_COLUMNS]
    assert sum(segment[2] for segment in segments) == sum(map(len, token_ids.values()))
    for doc_id, start, length, checksum, n_tokens, _, _ in segments:
        assert (checksum, n_tokens) == (
            zlib.crc32(np.array(token_ids[doc_id][start : start + length], "<u4")),
            len(token_ids[doc_id]),
        )


def test_repeated_strings_hashes_deduplicated_bytes(spark, tiny, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped),
            len(boundaries) // 2,
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, boundaries, deduped in reference_dedup(texts.items(), 50)
    ]
    assert to_multiset(jobs.repeated_strings(spark, tiny)) == to_multiset(expected)


def test_predicts_language_of_held_out_documents_without_label_leakage(
    spark, typical, tmp_path
):
    labels = {row["doc_id"]: row["lang"] for row in table(typical, "documents")}
    masked_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 'leak', lang) AS lang"
    docs_df = jobs.read_table(spark, typical, "documents").selectExpr(
        "doc_id", "text", masked_label_expr
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = collect_records(jobs.document_languages(spark, str(tmp_path)))
    assert {row["doc_id"]: row["held_out"] for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.98
    )
    assert np.mean([row["rejected"] for row in predictions]) <= 0.01


def test_quality_verdicts_match_labels(spark, typical):
    texts = {row["doc_id"]: row["text"] for row in table(typical, "documents")}
    rows_by_id = {
        row[0]: row for row in collect_tuples(jobs.quality_verdicts(spark, typical))
    }
    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == {
        doc_id: reference_quality_counts(text) for doc_id, text in texts.items()
    }
    keep_flags_by_label = {0: [], 1: []}
    for label in table(typical, "labels"):
        if not rows_by_id[label["doc_id"]][6]:
            keep_flags_by_label[label["quality"]].append(rows_by_id[label["doc_id"]][7])
    assert (
        np.mean(keep_flags_by_label[1]) >= 0.97
        and np.mean(keep_flags_by_label[0]) <= 0.3
    )
