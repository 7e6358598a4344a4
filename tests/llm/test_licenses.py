"""Tests for license detection. The copyright holders and the custom license are fictional."""

import textwrap
from pathlib import Path

import pytest

from fleetledger.llm import licenses
from fleetledger.llm.license_catalog import FULL_TEXTS, LONG_TEXT_DIGESTS, MIT
from fleetledger.llm.licenses import scan_licenses
from tests.llm.corpus import documents, make_edge_case_docs, prose
from tests.support.tables import to_multiset, make_df, collect_records

# Location of the standard license texts on Debian-based systems.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def found(df):
    return to_multiset(
        (row["doc_id"], ",".join(row["licenses"]), row["scope"])
        for row in collect_records(df)
    )


def test_matches_license_variants_but_not_modified_terms(spark):
    respelled = MIT.replace("sublicense", "sub-licence").replace(
        "COPYRIGHT HOLDERS", "Copyright\nOwners"
    )
    bulleted = (
        FULL_TEXTS["BSD-3-Clause"]
        .replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("above ", "above\n")
    )
    uppercased = (
        textwrap.fill(MIT.upper(), 40).replace(" AND ", " & ").replace('"', "”")
    )
    notices = "released under the MIT licence\nLicensed under CC BY-NC 4.0."
    cases = [
        (f"MIT License\n\nCopyright (c) 2020 Ann Example\n\n{MIT}\n", "MIT", "text"),
        (f"© Example Ltd.\r\n{uppercased}", "MIT", "text"),
        (textwrap.indent(respelled, "// "), "MIT", "text"),
        (
            f"# Copyright 1999-2004 Bo Example\n# All rights reserved.\n{bulleted}",
            "BSD-3-Clause",
            "text",
        ),
        (FULL_TEXTS["BSD-2-Clause"], "BSD-2-Clause", "text"),
        (
            f"{prose(1, 50)}\n \n{FULL_TEXTS['Apache-2.0'].replace('http', 'https')}\n\ncode",
            "Apache-2.0",
            "paragraph",
        ),
        (f"{prose(2, 30_000)}\n{notices}", "CC-BY-NC-4.0,MIT", "line"),
        (MIT.replace("free of charge", "for a fee"), "", None),
        (f"{MIT} Not for commercial use.", "", None),
        ("This is not released under the MIT License.", "", None),
    ]
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)] + [
        (0, cases[0][0])
    ]
    expected = [
        (doc_id, ids, scope) for doc_id, (_, ids, scope) in enumerate(cases)
    ] + [(0, "MIT", "text")]
    expected += [(doc_id, "", None) for doc_id, _ in make_edge_case_docs()]
    assert found(
        scan_licenses(documents(spark, rows + make_edge_case_docs()))
    ) == to_multiset(expected)


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="needs the system's copies of the licence texts",
)
def test_matches_long_licenses_with_optional_appendix_but_not_modified_terms(spark):
    rows, expected = [], []
    for doc_id, license_id in enumerate(dict(LONG_TEXT_DIGESTS)):
        filenames = (
            license_id,
            license_id.removesuffix(".0"),
            license_id.removesuffix("-1.0-Perl"),
        )
        text = next(
            path for name in filenames if (path := SYSTEM_LICENSES_DIR / name).exists()
        ).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        reformatted = "Copyright (c) 2021 Ann Example\n\n" + text.upper().replace(
            "LICENSE", "LICENCE"
        )
        rows += [
            (doc_id, variant)
            for variant in (text, terms, reformatted, text.replace(" not ", " ", 1))
        ]
        expected += [(doc_id, license_id, "text")] * 3
    assert found(
        scan_licenses(documents(spark, rows)).where("scope = 'text'")
    ) == to_multiset(expected)


def test_handles_edge_case_rows_in_catalog_above_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", 0)
    catalog_rows = [
        ("A", "Use it well."),
        ("A", "use it well"),
        ("B", "USE IT WELL"),
        (None, "x"),
        ("C", None),
        ("D", "!"),
    ]
    docs_df = documents(spark, [(1, "Use it, well!"), (2, "x"), (3, None)])
    result_df = scan_licenses(
        docs_df, make_df(spark, "license_id string, text string", catalog_rows)
    )
    assert found(result_df) == to_multiset(
        [(1, "A,B", "text"), (2, "", None), (3, "", None)]
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    plan = (
        scan_licenses(documents(spark, [(1, "x")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
