import random
import re

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from centroidal.llm.license_rules import RULES, Rule
from centroidal.llm.licenses import LicenseScanner, scan_licenses
from centroidal.llm.queries import license_report
from centroidal.llm.queries_sql import BASE_LICENSE_PHRASES
from tests.llm.samples import EDGE_CASE_ROWS, documents_frame, sorted_rows

SCANNER = LicenseScanner(RULES)

# Synthetic license notices mapped to their expected labels after suppression.
NOTICES = {
    "# SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2.0",
        "llvm-exception",
    ],
    'Licensed under the Apache License,\n * Version 2.0 (the "License");': [
        "apache-2.0"
    ],
    "SPDX-License-Identifier: MIT": ["mit"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "the GNU Lesser General Public License, version 3": ["lgpl-3.0"],
    "GNU Affero General Public Licence": ["agpl"],
    "GPL-2.0-or-later OR LGPLv2.1": ["gpl-2.0-or-later", "lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either\n"
    "// version 2 of the License, or (at your option) any later version.": [
        "gpl-2.0-or-later"
    ],
    "Photo: CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International": [
        "cc-by-nc-nd-4.0"
    ],
    "subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2.0"],
    "Contains data under the Open Government Licence v3.0": ["ogl-uk-3.0"],
    "Copyright (c) 2019 Nobody. ALL RIGHTS RESERVED. BSD-3-Clause": [
        "copyright",
        "reserved",
        "bsd-3-clause",
    ],
    "Tous droits réservés.": ["reserved"],
    "Sie kam mit dem Zug. The general public has rights; an Apache helicopter; acc by noon.": [],
}


@pytest.mark.parametrize("text, labels", NOTICES.items())
def test_unsuppressed_labels(text, labels):
    assert [
        label
        for _, label, *_, suppressed in SCANNER.scan(text.encode())[1]
        if not suppressed
    ] == labels


def test_scan_matches_brute_force_without_keyword_prefilter(spark):
    def reference_scan(text: str) -> list[tuple]:
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        normalized = f" {b' '.join(words).decode()} "
        matches = []
        covered = set()
        detections = []
        for rule_index, rule in enumerate(RULES):
            for match in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", normalized):
                start = len(normalized[: match.start()].split())
                length = len(match[0].split())
                matches.append((-rule.priority, -length, rule_index, start))
        for _, neg_length, rule_index, start in sorted(matches):
            positions = set(range(start, start - neg_length))
            reason = (
                "contained"
                if positions <= covered
                else "overlapped" if positions & covered else None
            )
            covered |= set() if reason else positions
            detections.append(
                (rule_index, *RULES[rule_index][:2], start, start - neg_length, reason)
            )
        return sorted_rows(detections)

    rng = random.Random(4)
    fragments = [
        " ".join(notice.split()[offset:]) for notice in NOTICES for offset in range(3)
    ]
    texts = [" ".join(rng.choices(fragments, k=4)) for _ in range(150)]
    rows = sorted(
        scan_licenses(documents_frame(spark, list(enumerate(texts)))).collect()
    )
    assert [sorted_rows(row.detections) for row in rows] == list(
        map(reference_scan, texts)
    )


def test_overlaps_resolve_by_priority_then_length_then_rule_order():
    rules = [
        Rule("short", 50, "b", "b c"),
        Rule("long", 50, "a", "a b c"),
        Rule("twin", 50, "a", "a b c"),
        Rule("weak", 10, "d", "c d e f g"),
        Rule("free", 5, "e", "e"),
        Rule("gated out", 99, "absent", "a"),
    ]
    actual = {
        label: suppressed
        for _, label, *_, suppressed in LicenseScanner(rules).scan(b"a b c d e f g")[1]
    }
    assert actual == {
        "long": None,
        "twin": "contained",
        "short": "contained",
        "weak": "overlapped",
        "free": None,
    }


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) > 200
    for rule_index, rule in enumerate(RULES):

        @settings(
            max_examples=12,
            deadline=None,
            database=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(
            st.from_regex(
                rule.pattern.replace(r"\w", "[a-z]").replace(r"\d", "[0-9]"),
                fullmatch=True,
            )
        )
        def assert_rule_matches(text):
            assert rule_index in [
                detection[0] for detection in SCANNER.scan(text.encode())[1]
            ]

        assert_rule_matches()


def test_edge_case_rows(spark):
    long_text = f"{EDGE_CASE_ROWS[-1][1]} GNU General Public License v3"
    actual = scan_licenses(
        documents_frame(spark, [*EDGE_CASE_ROWS, (20, long_text)])
    ).collect()
    assert sorted_rows(
        [row.doc_id] for row in actual if row.doc_id != 20
    ) == sorted_rows([i] for i, _ in EDGE_CASE_ROWS)
    assert all(row[2:] == ([], [], 0) for row in actual if row.doc_id != 20)
    (gpl_row,) = (row for row in actual if row.doc_id == 20)
    assert (gpl_row.n_words, gpl_row.labels, gpl_row.score) == (
        27_005,
        ["gpl-3.0"],
        0.9,
    )
    assert gpl_row.detections[-1][1:] == ("gpl", 40, 27_001, 27_004, "contained")
    assert scan_licenses(documents_frame(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, sample_rows, tmp_path):
    texts = [
        *NOTICES,
        None,
        "",
        "cc cc BY_cc by  cc-by",
        "General\tPublic-LICENSE; general public licence",
    ]
    documents_frame(spark, sample_rows + list(enumerate(texts, -100))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    report = license_report(spark, str(tmp_path)).collect()
    assert sorted_rows(row[:6] for row in report) == sorted_rows(
        connection.sql(BASE_LICENSE_PHRASES).fetchall()
    )
    assert {row.doc_id: row.labels for row in report}[-96] == "gpl,lgpl-3.0"
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels) for row in report
    )
