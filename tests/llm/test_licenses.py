"""The license notices here are synthetic and license nothing. None is identical to a template."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm import corpus
from tests.support import rows_of
from txnwatch.llm.licenses import scan_licenses
from txnwatch.llm.queries import document_licenses

HELD_OUT_NOTICES = {
    "This library is released under the MIT license, see COPYING.": "MIT",
    "// SPDX-License-Identifier: MIT (since version 4)": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use it.': "Apache",
    "Our tools are distributed under the GNU General Public License, version 2 or later.": "GPL",
    "The plug-in is available under the terms of the GNU Lesser General Public License.": "LGPL",
    "The server is licensed under the GNU Affero General Public License, version 3.": "AGPL",
    "This Source Code Form is governed by the Mozilla Public License, v. 2.0.": "MPL",
    "Everything here is distributed under the BSD 3-Clause licence.": "BSD",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "CC-BY-SA",
    "Photo by the author, licensed under CC BY-NC 2.0.": "CC-BY-NC",
    "These notes are licensed under CC BY 4.0, unless noted.": "CC-BY",
    "© 2021 Sample Press. ALL RIGHTS RESERVED": "proprietary",
    "The scans are dedicated to the public domain by the museum.": "public-domain",
    "My driving license expired under the old rules.": "unknown",
    "The MIT campus lies by the river, and the general public may visit it.": "unknown",
    "This font is licensed under the Foundry End User License, version 2.0.": "unknown",
    "All tables are reserved; the rights to the film were sold.": "unknown",
    "An Apache helicopter was released from the hangar.": "unknown",
    "Er kam mit dem Zug und ging mit uns.": "unknown",
}

MIT = "It is released under the MIT License."
PROPRIETARY = "Logo: all rights reserved."

EDGE_CASE_ROWS = [
    (100, None),
    (101, ""),
    (102, f"{MIT}\n\n{PROPRIETARY}"),
    (102, f"{MIT}\n\n{PROPRIETARY}"),
    (103, f"{corpus.text(1, 100_000)} {MIT}"),
    (104, "\n".join(["the end of it"] * 20_000 + [PROPRIETARY])),
    (None, MIT),
]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        (n, f"{corpus.text(n, 30)}\n{notice}")
        for n, notice in enumerate(HELD_OUT_NOTICES)
    ]
    df = corpus.with_clashing_columns(corpus.documents(spark, rows + EDGE_CASE_ROWS))
    return sorted(scan_licenses(df).collect())


def test_classifies_held_out_notices_and_ignores_incidental_mentions(scanned):
    assert (
        dict(zip(HELD_OUT_NOTICES, (row.license for row in scanned)))
        == HELD_OUT_NOTICES
    )


def test_probabilities_have_low_brier_score(scanned):
    squared_errors = [
        (finding.probability - (finding.family == family)) ** 2
        for row, family in zip(scanned, HELD_OUT_NOTICES.values())
        for finding in row.findings
    ]
    assert np.mean(squared_errors) < 0.1


def test_handles_edge_case_rows(scanned):
    actual = [
        (row.doc_id, row.families, [finding.paragraph for finding in row.findings])
        for row in scanned[len(HELD_OUT_NOTICES) :]
    ]
    assert actual == [
        (100, [], []),
        (101, [], []),
        (102, ["MIT", "proprietary"], [0, 2]),
        (103, ["MIT"], [0]),
        (104, ["proprietary"], [20_000]),
    ]


def test_query_detects_sample_licenses_without_python_operators(
    spark, typical_source, writes
):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public",
        "MIT": "MIT License",
        "proprietary": "rights reserved",
    }
    docs = rows_of(
        spark.read.parquet(f"{typical_source}/documents.parquet"), "doc_id", "text"
    )
    expected = {
        n: [family for family in phrases if phrases[family] in text] for n, text in docs
    }
    assert sum(map(len, expected.values())) > 20
    assert (
        dict(rows_of(document_licenses(spark, typical_source), "doc_id", "families"))
        == expected
    )
    corpus.assert_no_python_operators(writes)


def test_handles_empty_input(spark):
    assert scan_licenses(corpus.documents(spark, [])).isEmpty()
