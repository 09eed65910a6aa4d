"""Tests for secret scanning and redaction. All credentials are fake and grant no access."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latewatch.llm import jobs
from latewatch.llm.secret_scan import (
    OwnershipConfig,
    find_candidates,
    redact_secrets,
    scan_secrets,
)
from tests.comparing import assert_same_rows, count_shuffled_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_prose,
    read_input_table,
    table,
    with_clashing_columns,
)

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
BASE_SECRET_KINDS = ("assign", "access", "hex")


def made_up_token(seed: str) -> str:
    return "ghp_" + hashlib.md5(seed.encode()).hexdigest().upper()


def test_secret_spans_on_sample_corpus(spark, large_data):
    expected = []
    for doc in read_input_table(large_data):
        spans = brute_force.find_base_secrets(doc["text"], whole=True)
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in BASE_SECRET_KINDS
        )
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(",".join(spans).encode()).hexdigest(),
                ",".join(spans),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        [row[:6] for row in jobs.secret_spans(spark, large_data).collect()], expected
    )


def test_assignment_span_starts_at_key_name_and_sorts_by_that_offset(spark, tmp_path):
    texts = [
        f'\U0001f600 Token = "{"0f" * 12}"',
        f"secret=AKIA{'Z' * 16} passwd=short",
        "Bearer token=Zq8vLm20Rt5w",
    ]
    docs_df = table(
        spark,
        [(doc_id, text, "owner") for doc_id, text in enumerate(texts)],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = ["assign:2:35,hex:11:35", "assign:0:27,access:7:27", "assign:7:25"]
    rows = sorted(jobs.secret_spans(spark, str(tmp_path)).collect())
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in base_spans
    ]
    assert [row.spans for row in rows] == [*base_spans[:2], "assign:7:25,bearer:7:25"]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [
                *"=: \"'\U0001f600",
                "ToKen",
                "api_key",
                "to\u212aen",
                "AKIA",
                "0A" * 4,
                "0f" * 6,
            ]
        )
    )
)
def test_base_candidates_match_brute_force(parts):
    spans = [
        f"{candidate['kind']}:{candidate['start']}:{candidate['end']}"
        for candidate in find_candidates("".join(parts))
    ]
    assert [
        span for span in spans if span.startswith(BASE_SECRET_KINDS)
    ] == brute_force.find_base_secrets("".join(parts))


def test_ownership_separates_examples_from_live_credentials(strained):
    copied_token, forked_token, live_token = map(
        made_up_token, ("copied", "forked", "own")
    )
    rows = [
        (i, f"use {copied_token} and password=hunter22", f"owner{i}", "docs")
        for i in range(5)
    ]
    rows += [(10 + i, forked_token, f"owner{i % 2}", f"fork{i}") for i in range(50)]
    rows += [
        (100 + i, f"use {live_token}", "careless", f"service{i % 60}")
        for i in range(300)
    ]
    rows += [
        (500, "ghp_xxxxxxxxxxxxxxxx1234", None, None),
        (501, "see db://app:s3cr3tPw9@host/x", None, None),
    ]
    docs_df = table(
        strained, rows, "doc_id long, text string, account string, project string"
    )
    findings = dict(
        scan_secrets(docs_df, OwnershipConfig("account", "project")).collect()
    )

    def summarize_findings(doc_id: int) -> list[tuple]:
        return [
            (
                finding.kind,
                finding.n_owners,
                finding.n_repositories,
                finding.verdict,
                finding.reported,
            )
            for finding in findings[doc_id]
        ]

    assert summarize_findings(0) == [
        ("vendor", 5, 5, "example", False),
        ("assign", 5, 5, "example", True),
    ]
    assert summarize_findings(10) == [("vendor", 2, 50, "example", False)]
    assert summarize_findings(100) == [("vendor", 1, 60, "live", True)]
    assert summarize_findings(500) == [("vendor", 1, 1, "placeholder", False)]
    assert summarize_findings(501) == [("url_password", 1, 1, "live", True)]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_redaction_changes_only_secrets_in_edge_case_rows(request, session):
    spark = request.getfixturevalue(session)
    long_text = generate_prose(40_000, 1)
    hex_secret = "0f" * 20
    expected_redactions = {
        f'\U0001f600 token = "{hex_secret}" and {made_up_token("a")}.': '\U0001f600 token = "[REDACTED]" and [REDACTED].',
        f"{long_text} AKIA{'A1' * 8}": f"{long_text} [REDACTED]",
    }
    rows = [(doc_id, text, None) for doc_id, text in make_edge_case_rows()]
    rows += [
        (doc_id, text, "owner")
        for doc_id in (None, 910, 910)
        for text in expected_redactions
    ]
    docs_df = with_clashing_columns(table(spark, rows, DOCS_WITH_SOURCE_SCHEMA))
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [
        (row[0], expected_redactions.get(row[1], row[1]), *row[2:])
        for row in docs_df.collect()
    ]
    assert_same_rows(redacted_df.collect(), expected)
    n_reported = [
        sum(finding.reported for finding in row.findings)
        for row in scan_secrets(docs_df).collect()
    ]
    assert sorted(n_reported) == [0] * len(make_edge_case_rows()) + [1] * 3 + [3] * 3


@pytest.mark.parametrize("operator", [scan_secrets, redact_secrets])
def test_clean_rows_are_not_shuffled_even_without_broadcasts(strained, operator):
    rows = [
        (doc_id, "clean" if doc_id % 200 else made_up_token(str(doc_id)), "owner")
        for doc_id in range(1000)
    ]
    result_df = operator(table(strained, rows, DOCS_WITH_SOURCE_SCHEMA))
    assert sorted(row.doc_id for row in result_df.collect()) == list(range(1000))
    assert 0 < count_shuffled_rows(result_df) <= 20


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], DOCS_WITH_SOURCE_SCHEMA)
    assert scan_secrets(empty_df).collect() == redact_secrets(empty_df).collect() == []
