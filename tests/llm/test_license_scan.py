"""Tests for license scanning on the sample corpus and on synthetic notices worded differently from the training set."""

from __future__ import annotations

import pytest

from latewatch.llm import jobs
from latewatch.llm.license_notices import NOTICES
from latewatch.llm.license_scan import fit_license_classifier, scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
    read_input_table,
    with_clashing_columns,
)

SAMPLE_LICENSE_PHRASES = {
    "Apache": "apache license",
    "CC-BY-NC": "cc by-nc",
    "GPL": "gnu general public license",
    "MIT": "mit license",
    "proprietary": "all rights reserved",
}
UNSEEN_LICENSE_CASES = {
    "Copyright 2021 A. Writer. The code is released under the MIT licence; see the file COPYING.": [
        "MIT"
    ],
    'Licensed under the Apache License,\n * Version 2.0 (the "License"); you may not use this file': [
        "Apache"
    ],
    "You can redistribute it under the terms of the GNU Lesser General Public License, version 3.": [
        "LGPL"
    ],
    "This server is licensed under the GNU Affero General Public License.": ["AGPL"],
    "Photo by a reader, licensed under CC BY-SA 3.0": ["CC-BY-SA"],
    "This chapter is licensed under a Creative Commons Attribution 3.0 License.": [
        "CC-BY"
    ],
    "(c) 2019 A Company. ALL RIGHTS RESERVED.": ["proprietary"],
    "Released under the MIT License.\n\nThe data is dedicated to the public domain.": [
        "MIT",
        "public-domain",
    ],
    "© 2022 Beispiel GmbH, alle Rechte vorbehalten": ["proprietary"],
    "The plug-in is made available under the Eclipse Public License v1.0": ["EPL"],
    "His fishing license expired, and the general public took no notice.": [],
    "The rights to all of the land were reserved for the tribe under the treaty.": [],
    "Wir fahren mit dem Rad, mit dem Bus oder mit der Bahn.": [],
    "The Apache web server was released in a new version.": [],
}


@pytest.fixture(scope="module")
def classifier(spark):
    background_rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_prose(50, doc_id)) for doc_id in range(300)),
    ]
    return fit_license_classifier(
        with_clashing_columns(create_documents_df(spark, background_rows))
    )


def test_detects_notices_in_sample_corpus(spark, large_data):
    result_df = jobs.document_licenses(spark, large_data)
    assert "Python" not in get_executed_plan(result_df)
    licenses = {
        row.doc_id: set(row.licenses.split(",")) - {""} for row in result_df.collect()
    }
    docs = read_input_table(large_data)
    assert len(licenses) == len(docs)
    n_expected = n_false_negatives = n_false_positives = 0
    for doc in docs:
        normalized_text = " ".join(
            doc["text"].lower().translate(dict.fromkeys(map(ord, "#*$%&|!"))).split()
        )
        expected = {
            family
            for family, phrase in SAMPLE_LICENSE_PHRASES.items()
            if phrase in normalized_text
        }
        n_expected += len(expected)
        n_false_negatives += len(expected - licenses[doc["doc_id"]])
        n_false_positives += len(licenses[doc["doc_id"]] - expected)
    assert (
        n_expected > 300
        and n_false_negatives <= 0.01 * n_expected
        and n_false_positives <= 0.01 * n_expected
    )


def test_detects_unseen_notices_and_rejects_hard_negatives(spark, classifier):
    cases = UNSEEN_LICENSE_CASES | {
        text: [family] for family, texts in NOTICES.items() for text in texts
    }
    docs_df = create_documents_df(
        spark,
        enumerate(
            f"{generate_prose(45, text)}\n{text}\n\n{generate_prose(10, text)}"
            for text in cases
        ),
    )
    licenses = dict(
        scan_licenses(docs_df, classifier).select("doc_id", "licenses").collect()
    )
    assert {text: licenses[doc_id] for doc_id, text in enumerate(cases)} == cases


def test_unknown_license_is_not_assigned_to_known_family(spark, classifier):
    notices = [
        "SPDX-License-Identifier: Zlib",
        "// SPDX-License-Identifier: BUSL-1.1",
        "Distributed under the Boost Software License, Version 1.0.",
        "Licensed under the Server Side Public License, version 1.",
        "Licensed under the Elastic License 2.0.",
        "Released under the Artistic License.",
        "Use of this source code is governed by a commercial license.",
    ]
    actual = scan_licenses(
        create_documents_df(spark, enumerate(notices)), classifier
    ).collect()
    assert {notices[row.doc_id]: row.licenses for row in actual} == dict.fromkeys(
        notices, []
    )


def test_prediction_without_similar_notice_is_unconfirmed(spark, classifier):
    row = scan_licenses(
        create_documents_df(spark, {1: "Hello there.\nGNU Affero AGPL"}), classifier
    ).first()
    (finding,) = row.findings
    assert (finding.paragraph, finding.family, finding.confirmed, row.licenses) == (
        1,
        "AGPL",
        False,
        [],
    )


def test_scans_edge_case_rows_independently(spark, classifier):
    licensed_rows = [
        (None, "All rights reserved."),
        (910, f"{generate_prose(40_000, 1)}\nAll rights reserved."),
    ] * 2
    result_df = scan_licenses(
        with_clashing_columns(
            create_documents_df(spark, [*make_edge_case_rows(), *licensed_rows])
        ),
        classifier,
    )
    expected = [(doc_id, []) for doc_id, _ in make_edge_case_rows()] + [
        (doc_id, ["proprietary"]) for doc_id, _ in licensed_rows
    ]
    assert_same_rows(result_df.select("doc_id", "licenses").collect(), expected)


def test_fits_and_scans_huge_in_vocabulary_paragraph_without_truncation(spark):
    docs_df = create_documents_df(
        spark,
        {
            1: "mit dem Rad " * 200_000 + "\n\nAll rights reserved.",
            2: "mit dem Bus " * 200_000,
        },
    )
    result_df = scan_licenses(docs_df, fit_license_classifier(docs_df))
    assert dict(result_df.select("doc_id", "licenses").collect()) == {
        1: ["proprietary"],
        2: [],
    }


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert scan_licenses(empty_df, fit_license_classifier(empty_df)).collect() == []
