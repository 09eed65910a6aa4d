"""Tests for the quality rules and the quality classifier. The junk documents are deliberately corrupted test data."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from latewatch.llm import jobs
from latewatch.llm.corpus import bounded_sample
from latewatch.llm.quality_classifier import (
    BoostingConfig,
    fit_boosted_trees,
    score_quality,
)
from latewatch.llm.quality_rules import (
    calibrate_threshold,
    drop_low_quality,
    evaluate_quality,
)
from latewatch.llm.text_statistics import COUNT_FIELDS, compute_text_counts
from latewatch.llm.words import chunks
from tests.comparing import assert_same_rows, pairwise_auc
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
    read_input_table,
    table,
    with_clashing_columns,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, quality int"
CLEAN_DOCS = {doc_id: generate_prose(60 + 3 * doc_id, doc_id) for doc_id in range(200)}
JUNK_DOCS = {
    **{300 + i: " | ".join(generate_words(80, i)) for i in range(8)},
    **{310 + i: "### ".join(generate_words(80, i)) for i in range(8)},
    **{320 + i: "!! ".join(generate_words(80, i)).upper() for i in range(8)},
}
EVEN_ID_LABELS = [
    (doc_id, int(doc_id in CLEAN_DOCS))
    for doc_id in CLEAN_DOCS | JUNK_DOCS
    if doc_id % 2 == 0
]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab É#|\n\r\t\x1c\u00a0\U0001f600", max_size=60),
        min_size=1,
        max_size=6,
    )
)
def test_text_counts_match_brute_force(texts):
    counts = compute_text_counts(
        pa.array(["skipped text", *texts], pa.string())[1:]
    ).to_pylist()
    assert [tuple(row[name] for name in COUNT_FIELDS[:5]) for row in counts] == list(
        map(brute_force.rule_counts, texts)
    )


def test_chunks_cover_each_text_exactly_once():
    texts = pa.array(["a" * 30, None, "", "b" * 5, "c" * 5, "d" * 100, "e"])
    text_chunks = [texts[chunk].to_pylist() for chunk in chunks(texts, 16)]
    assert len(text_chunks) > 2 and sum(text_chunks, []) == texts.to_pylist()


def test_quality_verdicts_on_sample_corpus(spark, large_data):
    verdicts = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, large_data).collect()
    }
    docs = read_input_table(large_data)
    assert len(verdicts) == len(docs)
    for doc in docs:
        row, counts = verdicts[doc["doc_id"]], brute_force.rule_counts(doc["text"])
        assert row[1:6] == counts
        assert row.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (row.base_failed and row.kept)
    labelled_rows = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in read_input_table(large_data, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labelled_rows
                if quality == 1 and not row.base_failed
            ]
        )
        >= 0.998
    )
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labelled_rows
                if quality == 0 and not row.base_failed
            ]
        )
        <= 0.02
    )


def test_base_rules_at_boundary_values(spark):
    half_repeated = " ".join(
        generate_words(15, "twice") * 2 + generate_words(30, "once")
    )
    texts = {
        1: " ".join(generate_words(49, 1)),
        2: " ".join(generate_words(50, 2)),
        3: half_repeated,
        4: half_repeated.rsplit(" ", 1)[0],
    }
    failed_by_id = dict(
        evaluate_quality(create_documents_df(spark, texts))
        .select("doc_id", "base_failed")
        .collect()
    )
    assert failed_by_id == {1: True, 2: False, 3: False, 4: True}


@pytest.mark.parametrize(
    "labels", [EVEN_ID_LABELS, None], ids=["calibrated", "without labels"]
)
def test_forest_model_drops_junk_that_passes_base_rules(spark, labels):
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, CLEAN_DOCS | JUNK_DOCS | {400: generate_prose(30_000, "long")}
        )
    )
    filtered_df = drop_low_quality(
        docs_df, labels and table(spark, labels, LABELS_SCHEMA)
    )
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_executed_plan(filtered_df)
    )
    assert {row.doc_id for row in filtered_df.collect()} == {*CLEAN_DOCS, 400}


def test_calibration_picks_midpoint_threshold_and_retains_high_quality_rows():
    def make_histogram(*bins: int) -> np.ndarray:
        return np.bincount(np.array(bins, int), minlength=11).astype(float)

    assert calibrate_threshold(make_histogram(8, 9), make_histogram(1, 3), 3.0) == 0.5
    assert (
        calibrate_threshold(make_histogram(4, 4, 9), make_histogram(1, 8), 3.0) == 0.8
    )
    assert (
        calibrate_threshold(make_histogram(4, 4, 9), make_histogram(3, 8), 1.0) == 0.3
    )
    assert calibrate_threshold(make_histogram(), make_histogram(7), 3.0) == 0.7
    assert calibrate_threshold(make_histogram(), make_histogram(), 3.0) == 0.6


def test_rules_return_one_verdict_per_edge_case_row(spark):
    labels_df = table(
        spark,
        [(None, 1), (909, None), (909, 1), (909, 1), (910, 0), (910, 1), (77, 0)],
        LABELS_SCHEMA,
    )
    verdicts_df = evaluate_quality(
        with_clashing_columns(create_documents_df(spark, make_edge_case_rows())),
        with_clashing_columns(labels_df),
    )
    expected = []
    for doc_id, text in make_edge_case_rows():
        counts = brute_force.rule_counts(text)
        expected.append((doc_id, *counts, counts[0] >= 50 and doc_id != 908))
    assert_same_rows(
        verdicts_df.select("doc_id", *COUNT_FIELDS[:5], "kept").collect(), expected
    )


def test_empty_input_returns_no_verdicts_or_scores(spark):
    empty_docs_df = create_documents_df(spark, [])
    empty_labels_df = table(spark, [], LABELS_SCHEMA)
    assert (
        evaluate_quality(empty_docs_df, empty_labels_df).collect()
        == score_quality(empty_docs_df, empty_labels_df).collect()
        == []
    )


def test_classifier_is_accurate_on_held_out_documents(spark, large_data):
    scores = {
        row.doc_id: row for row in jobs.quality_scores(spark, large_data).collect()
    }
    assert len(scores) == len(read_input_table(large_data))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labelled_rows = [
        (label["quality"], scores[label["doc_id"]])
        for label in read_input_table(large_data, "labels")
    ]
    held_out_rows = [(quality, row) for quality, row in labelled_rows if row.held_out]
    assert np.mean([quality == row.predicted for quality, row in held_out_rows]) >= 0.99
    assert (
        pairwise_auc([(quality, row.score) for quality, row in held_out_rows]) >= 0.995
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_data, tmp_path):
    spark.read.parquet(f"{small_data}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_quality = F.when(jobs.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = spark.read.parquet(f"{small_data}/labels.parquet").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        *(
            jobs.quality_scores(spark, str(folder)).collect()
            for folder in (small_data, tmp_path)
        )
    )


def test_boosting_learns_interaction_and_flat_trees_match_naive_traversal():
    rows = np.random.default_rng(0).random((3000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(int)
    classifier = fit_boosted_trees(
        rows[:2000], labels[:2000], BoostingConfig(n_trees=30)
    )
    assert np.mean((classifier.chances(rows[2000:]) > 0.5) == labels[2000:]) >= 0.98

    trees = classifier.trees
    for row, total in zip(rows[:20], trees.total(rows[:20])):
        expected = 0.0
        for features, thresholds, leaves in zip(
            trees.features, trees.thresholds, trees.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            expected += leaves[node - len(features)]
        assert total == pytest.approx(expected)


def test_classifier_handles_edge_case_rows_and_empty_labels(spark):
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [*CLEAN_DOCS.items(), *JUNK_DOCS.items(), *make_edge_case_rows()]
        )
    )
    labels_df = with_clashing_columns(
        table(
            spark,
            [*EVEN_ID_LABELS, *EVEN_ID_LABELS, (None, 0), (1, None)],
            LABELS_SCHEMA,
        )
    )
    rows = score_quality(docs_df, labels_df).collect()
    scores = dict(rows)
    assert len(rows) == docs_df.count() and all(0 <= score <= 1 for _, score in rows)
    assert scores[901] == scores[902]
    assert (
        min(scores[doc_id] for doc_id in CLEAN_DOCS)
        > 0.7
        > max(scores[doc_id] for doc_id in JUNK_DOCS)
    )
    assert {
        score for _, score in score_quality(docs_df, labels_df.limit(0)).collect()
    } == {0.5}


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 50_000, 1, n), 100, seed=1).collect()
        for n in (2, 7)
    )
    assert first == second and len(first) == 100 and max(first).id > 40_000
