import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from fleetledger.sources.scratch import materialize
from tests.llm.corpus import documents, make_edge_case_docs, prose
from tests.support.tables import make_arrow_table, to_multiset, collect_records

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE, QUESTION = prose(500, 70), prose(501, 20)
CLEAN_TEXTS = {n: prose(n, 100 + n) for n in range(30)}
INJECTED_TEXTS = {
    40: "αβγ δεζ ηθι κλμ νξο πρσ τυφ χψω " * 20,
    41: CLEAN_TEXTS[1].upper(),
    42: f"{prose(42, 100)} {PASSAGE}",
    43: f"{PASSAGE} {prose(43, 100)}",
    44: PASSAGE,
    45: f"{prose(45, 100)} {QUESTION}",
    46: f"{QUESTION} {prose(46, 1000)}",
}
EXPECTED_TEXTS = {
    **CLEAN_TEXTS,
    42: INJECTED_TEXTS[42],
    43: prose(43, 100),
    46: prose(46, 1000),
}


def make_document_rows(texts):
    return [
        (n, text, "en" if n and n < 30 else None, None, len(text) if text else None)
        for n, text in texts
    ]


@pytest.fixture
def source(tmp_path):
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(1, QUESTION)]),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_each_stage_filters_expected_documents_and_preserves_schema(spark, source):
    rows = make_document_rows(
        [*CLEAN_TEXTS.items(), *INJECTED_TEXTS.items(), *make_edge_case_docs()]
    )
    internal_columns = [
        "score",
        "rejected",
        "n_words",
        "clean_text",
        "contaminated",
        "fingerprint",
        "length",
        "_0",
    ]
    docs = documents(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {name: lit("extra") for name in internal_columns}
    )
    before = collect_records(docs)
    affected_ids = {
        "language_id": {40, 9000, 9001, 9002, 9004, 9006, None},
        "simhash_near_dedup": {41, 9001, 9002, 9007, None},
        "substring_dedup": {41, 43, 44},
        "benchmark_decontamination": {45, 46},
    }
    trimmed_ids = {"substring_dedup": [43], "benchmark_decontamination": [46]}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, str(source)))
        assert result.dtypes == docs.dtypes
        after = to_multiset(result)
        assert {row[0] for row in to_multiset(before) - after} == affected_ids[name]
        assert [row[:5] for row in after - to_multiset(before)] == make_document_rows(
            (n, EXPECTED_TEXTS[n]) for n in trimmed_ids.get(name, [])
        )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(source))
    assert to_multiset(packed_df.filter("start = 0").select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )


def test_pipeline_packs_retained_documents_and_leaves_one_scratch_table(
    spark, source, scratch_writes
):
    rows = make_document_rows([*CLEAN_TEXTS.items(), *INJECTED_TEXTS.items()])
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), source / "documents.parquet"
    )
    token_ids_by_doc = {}
    for segment in collect_records(
        corpus_pipeline.run(spark, str(source)).orderBy("start")
    ):
        token_ids_by_doc.setdefault(segment["doc_id"], []).extend(
            np.frombuffer(segment["ids"], "<u4")
        )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert token_ids_by_doc == {
        n: tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for n, text in EXPECTED_TEXTS.items()
    }
    assert (
        sum(os.path.exists(path.removeprefix("file:")) for path in scratch_writes) == 1
    )


def test_pipeline_handles_empty_input(spark, source):
    pq.write_table(make_arrow_table(DOCUMENTS_SCHEMA, []), source / "documents.parquet")
    assert corpus_pipeline.run(spark, str(source)).isEmpty()
