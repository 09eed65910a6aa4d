"""Tests that winnowing finds the same benchmark windows as a brute-force scan."""

from __future__ import annotations

import hashlib
import random

import pytest

from latewatch.llm import decontamination, jobs
from latewatch.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    read_input_table,
    table,
    with_clashing_columns,
    generate_words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def assert_matches_brute_force(spark, rows, items, winnowing=WinnowingConfig()):
    docs_df, benchmark_df = map(
        with_clashing_columns,
        (create_documents_df(spark, rows), table(spark, items, BENCHMARK_SCHEMA)),
    )
    actual = find_contamination(docs_df, benchmark_df, winnowing).collect()
    windows = brute_force.benchmark_windows(items, winnowing.window)
    expected = []
    for doc_id, text in rows:
        n_words, hit_positions, item_ids = brute_force.contamination(text, windows)
        starts, ends = (
            sorted(pos for pos in hit_positions if pos + step not in hit_positions)
            for step in (-1, 1)
        )
        spans = [(start, end + 1) for start, end in zip(starts, ends)]
        expected.append((doc_id, n_words, len(hit_positions), spans, item_ids))
    assert_same_rows(
        [(*row[:3], list(map(tuple, row.spans)), row["items"]) for row in actual],
        expected,
    )
    return {row.doc_id: row.n_hit for row in actual}


def test_benchmark_overlap_matches_brute_force_on_sample_corpus(spark, medium_data):
    windows = brute_force.benchmark_windows(
        tuple(item.values()) for item in read_input_table(medium_data, "benchmark")
    )
    expected = []
    for doc in read_input_table(medium_data):
        n_words, hit_positions, item_ids = brute_force.contamination(
            doc["text"], windows
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    overlap_df = jobs.benchmark_overlap(spark, medium_data)
    assert any(row[-1] for row in expected) and "Python" not in get_executed_plan(
        overlap_df
    )
    assert_same_rows(overlap_df.collect(), expected)


def test_detects_ten_word_but_not_nine_word_overlap_at_any_offset(spark):
    item_words = generate_words(30, "item")
    rows = [
        (
            100 * length + offset,
            ", ".join(
                [
                    *generate_words(offset % 7, offset),
                    *item_words[offset : offset + length],
                    *generate_words(offset % 3, 0),
                ]
            ),
        )
        for length in (9, 10)
        for offset in range(21)
    ]
    hit_counts = assert_matches_brute_force(
        spark, rows, [(1, " ".join(item_words).upper())]
    )
    assert hit_counts == {doc_id: 10 if doc_id >= 1000 else 0 for doc_id, _ in rows}


@pytest.mark.parametrize(
    "winnowing",
    [WinnowingConfig(), WinnowingConfig(7, 1), WinnowingConfig(6, 6)],
    ids=str,
)
def test_hash_ties_do_not_drop_matches(spark, winnowing):
    rng = random.Random(3)

    def generate_text(max_words: int) -> str:
        return " ".join(rng.choices("aab", k=rng.randint(0, max_words)))

    assert_matches_brute_force(
        spark,
        [(doc_id, generate_text(50)) for doc_id in range(150)],
        [(item_id, generate_text(22)) for item_id in range(14)],
        winnowing,
    )


@pytest.mark.parametrize("max_broadcast", [10**6, 0], ids=["broadcast", "shuffled"])
def test_handles_edge_case_documents_and_benchmark_items(
    strained, monkeypatch, max_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", max_broadcast)
    suffix = " ".join(generate_words(60_000, "long")[-12:])
    repeated_text = " ".join(generate_words(15, "repeated"))
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "ONE"),
        (5, "École"),
        (6, "la " * 30),
        (9, suffix),
        (10, suffix),
    ]
    items += [
        (7, repeated_text),
        (7, repeated_text),
        (7, "漢字"),
        (8, " ".join(generate_words(11, "one version"))),
    ]
    hit_counts = assert_matches_brute_force(
        strained,
        make_edge_case_rows(),
        [*items, (None, " ".join(generate_words(10, "no id"))), (11, "kelvin")],
    )
    assert (hit_counts[904], hit_counts[905], hit_counts[906], hit_counts[908]) == (
        1,
        2,
        12,
        3000,
    )


def test_drops_only_contaminated_rows(spark):
    docs_df = with_clashing_columns(create_documents_df(spark, make_edge_case_rows()))
    leaked_texts = [
        " ".join(generate_words(10, seed))
        for seed in ("repeated", "one version", "no id")
    ]
    clean_df = drop_contaminated(
        docs_df, table(spark, enumerate(leaked_texts), BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.collect(),
        [
            row
            for row in docs_df.collect()
            if not (row.text or "").startswith(tuple(leaked_texts))
        ],
    )


def test_handles_empty_tables(spark):
    assert assert_matches_brute_force(spark, [(1, "some text")], []) == {1: 0}
    assert assert_matches_brute_force(spark, [], [(1, "some text")]) == {}
