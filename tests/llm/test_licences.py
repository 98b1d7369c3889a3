"""Tests for licence detection and text normalisation. All copyright holders are fictional."""

from __future__ import annotations

import hashlib
import textwrap
from pathlib import Path

import pytest

from quarterbook.llm.known_licences import LICENCE_DIGESTS, LICENCE_TEXTS
from quarterbook.llm.licences import (
    compute_licence_digests,
    scan_licences,
    load_builtin_licences,
)
from quarterbook.sources.literals import create_local_df
from tests.compare import LARGE_DATA_CONF, assert_same_rows, settings
from tests.llm.corpora import (
    assert_native_plan,
    create_documents_df,
    create_edge_case_documents_df,
    edge_case_rows,
)

MIT = LICENCE_TEXTS["MIT"]
BSD = LICENCE_TEXTS["BSD-3-Clause"]

SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def test_matches_licences_in_full_texts_paragraphs_and_lines(spark):
    commented_mit = textwrap.indent(textwrap.fill(MIT, 40), " * ").replace("\n", "\r\n")
    copyright_notice = "Copyright 2031, Example\nAll rights reserved.\n"
    cases = [
        (MIT, "MIT", ["MIT"]),
        (
            f"MIT Licence\n\nCopyright (c) 2031 Example Ltd\n\n{MIT.upper()}",
            "MIT",
            ["MIT"],
        ),
        (
            f"/* © Example\r\n{commented_mit.replace('sublicense', 'sub-licence')} */",
            "MIT",
            ["MIT"],
        ),
        (
            copyright_notice + BSD.replace("HOLDER", "OWNER"),
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (
            BSD.replace(" copyright", "\ncopyright").replace(" AND ", " & "),
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (
            LICENCE_TEXTS["Apache-2.0"].replace("http:", "https:"),
            "Apache-2.0",
            ["Apache-2.0"],
        ),
        (MIT.replace("free of charge", "for a fee"), None, []),
        (f"{MIT} Only for schools.", None, []),
        (
            "Ba ko.\nLicensed under CC BY-NC 4.0.\nDi.\nReleased under the MIT License.",
            None,
            ["CC-BY-NC-4.0", "MIT"],
        ),
        (
            "Ba.\n\n# Licenced under the GNU General\n# Public License, version 3.\n",
            None,
            ["GPL-3.0-only"],
        ),
        ("It is not released under the MIT License.", None, []),
    ]
    result_df = scan_licences(create_documents_df(spark, [text for text, *_ in cases]))
    assert_native_plan(result_df)
    assert_same_rows(
        result_df.drop("digest"),
        [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)],
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(),
    reason="this system keeps no copies of the long licences",
)
def test_identifies_long_licences_by_digest(spark):
    texts = {
        path.name: path.read_text(encoding="utf-8")
        for path in SYSTEM_LICENCES.iterdir()
    }
    texts["restyled"] = textwrap.indent(
        texts["GPL-3"].replace("License", "LICENCE"), "# "
    )
    texts["altered"] = texts["GPL-3"].replace("NO WARRANTY", "A WARRANTY")
    actual = (
        scan_licences(create_documents_df(spark, list(texts.values())))
        .orderBy("doc_id")
        .collect()
    )
    actual = {name: row.licence for name, row in zip(texts, actual)}
    assert set(actual.values()) - {None} == set(LICENCE_DIGESTS)
    assert (actual["restyled"], actual["altered"], actual["LGPL-2.1"]) == (
        "GPL-3.0-only",
        None,
        "LGPL-2.1-only",
    )


def test_digest_is_sha256_of_normalised_text(spark):
    (row,) = scan_licences(
        create_documents_df(
            spark, ["Copyright © 2031 Example\nThe Licence, Été\n v2.0!"]
        )
    ).collect()
    assert row.digest == hashlib.sha256("thelicenseétév20".encode()).hexdigest()


def test_builtin_licences_have_distinct_digests(spark):
    assert (
        compute_licence_digests(load_builtin_licences(spark))
        .filter("licence LIKE '% OR %'")
        .isEmpty()
    )


def test_handles_custom_catalogue_and_edge_case_rows(spark):
    edge_cases = edge_case_rows()
    entries = [
        ("A", edge_cases[5][1]),
        ("B", edge_cases[5][1]),
        ("C", edge_cases[8][1]),
        ("C", edge_cases[8][1]),
        ("D", None),
        (None, edge_cases[3][1]),
    ]
    with settings(spark, LARGE_DATA_CONF):
        result_df = scan_licences(
            create_edge_case_documents_df(spark),
            create_local_df(spark, entries, "licence string, text string"),
        )
        expected = [
            (row[0], {5: "A OR B", 6: "A OR B", 8: "C"}.get(i))
            for i, row in enumerate(edge_cases)
        ]
        assert_same_rows(result_df.select("doc_id", "licence"), expected)


def test_handles_empty_input(spark):
    assert scan_licences(create_documents_df(spark, [])).count() == 0
