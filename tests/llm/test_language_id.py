import random

import numpy as np
import pytest

from fleetledger.llm import language_id
from fleetledger.llm.language_id import fit_language_model, identify_language
from tests.llm.corpus import documents, keeps_extra_columns, make_edge_case_docs, prose
from tests.support.tables import to_multiset, collect_records

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# One label covers two scripts, which a single centroid would represent poorly.
LABELS = {"en": "one", "fr": "two", "ru": "two"}


def make_labelled_rows():
    rows = [
        (i, prose(i, 5 + i, language), LABELS[language])
        for i, language in enumerate(list(LABELS) * 60)
    ]
    edge_cases = [
        (900, None, "one"),
        (901, "1234", "digits"),
        (902, prose(1, 50), None),
        (None, "the", "one"),
        rows[0],
    ]
    return rows + edge_cases


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, make_labelled_rows(), LABELLED_SCHEMA),
        max_rows_per_language=50,
    )


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark, model):
    rng = random.Random(1)
    known_rows = [
        (i, prose(1000 + i, 8 + 5 * i, language).upper(), LABELS[language])
        for i, language in enumerate(list(LABELS) * 20)
    ]
    alphabets = ("αβγδεζηθικλμ  ", "漢字仮名交じり文", "bcfgjkmpqwxyz  ")
    unknown_rows = [
        (100 + i, "".join(rng.choices(alphabet, k=600)), None)
        for i, alphabet in enumerate(alphabets)
    ]
    predictions = collect_records(
        identify_language(
            documents(spark, known_rows + unknown_rows, LABELLED_SCHEMA), model
        )
    )
    assert all(
        row["lang_pred"] in ("one", "two") and 0 <= row["score"] <= 1
        for row in predictions
    )
    assert all(row["rejected"] == (row["lang"] is None) for row in predictions)
    assert all(row["lang_pred"] == row["lang"] for row in predictions if row["lang"])
    assert min(row["score"] for row in predictions if 40 <= row["doc_id"] < 60) > 0.8


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = [*make_edge_case_docs(), (1, "12 + 3 = ½ ²"), (2, "́")]
    result_df = identify_language(
        documents(spark, rows).selectExpr("*", "'stale' AS score"), model
    )
    predictions = collect_records(result_df)
    assert to_multiset(
        (row["doc_id"], row["text"]) for row in predictions
    ) == to_multiset(rows) and keeps_extra_columns(result_df)
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in model.languages
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, model):
    labelled_df = documents(spark, make_labelled_rows(), LABELLED_SCHEMA).repartition(5)
    counts_df = (
        language_id._sample_per_language(labelled_df, 50, 10).groupBy("lang").count()
    )
    assert to_multiset(counts_df) == to_multiset(
        [("one", 50), ("two", 50), ("digits", 1)]
    )
    assert np.array_equal(
        fit_language_model(labelled_df, max_rows_per_language=50).centroids,
        model.centroids,
    )
    with pytest.raises(ValueError, match="too large"):
        fit_language_model(labelled_df, centroids_per_language=500)


def test_tie_resolves_to_first_language(spark):
    tied_df = documents(
        spark, [(1, "same text", "b"), (2, "same text", "a")], LABELLED_SCHEMA
    )
    assert to_multiset(
        identify_language(tied_df, fit_language_model(tied_df)).select("lang_pred")
    ) == to_multiset([("a",), ("a",)])


def test_handles_empty_tables(spark, model):
    assert identify_language(documents(spark, []), model).isEmpty()
    empty_model = fit_language_model(documents(spark, [], LABELLED_SCHEMA))
    predictions_df = identify_language(
        documents(spark, [(1, "text")]), empty_model
    ).select("lang_pred", "score", "rejected")
    assert to_multiset(predictions_df) == to_multiset([("und", 0.0, False)])
