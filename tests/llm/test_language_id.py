"""Tests that Kneser-Ney models match a reference implementation and identify the language of held-out documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from latewatch.llm import jobs
from latewatch.llm.kneser_ney import ALPHABET_SIZE, CharacterModel, probabilities
from latewatch.llm.language_id import (
    StoredLanguageIdentifier,
    fit_language_identifier,
    identify_languages,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_input_table,
    table,
    with_clashing_columns,
)

LABELED_SCHEMA = "doc_id long, text string, lang string"


def to_code_point_matrix(ngrams) -> np.ndarray:
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n_singletons, n_doubletons = (
        list(counts.values()).count(frequency) for frequency in (1, 2)
    )
    discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
    return (
        (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        )
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_probabilities_match_reference_and_sum_to_one():
    text = "  abracadabra  banana  cabana "
    counts = Counter(text[start : start + 3] for start in range(len(text) - 2))
    model = CharacterModel.estimate(
        to_code_point_matrix(counts), np.array(list(counts.values()))
    )
    seen_chars = sorted(set(text))
    for context in ("ab", "an", "za", "zz", "  "):
        ngrams = [context + character for character in (*seen_chars, "z")]
        (probs,) = probabilities([model], to_code_point_matrix(ngrams))
        assert probs.tolist() == pytest.approx(
            [reference_probability(counts, ngram) for ngram in ngrams]
        )
        assert probs[:-1].sum() + probs[-1] * (
            ALPHABET_SIZE - len(seen_chars)
        ) == pytest.approx(1)


def test_held_out_accuracy_on_sample_corpus(spark, large_data):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_input_table(large_data)}
    rows = jobs.document_languages(spark, large_data).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows]) >= 0.99
    )
    assert np.mean([row.rejected for row in held_out_rows]) <= 0.015


def test_held_out_labels_do_not_leak_into_predictions(spark, small_data, tmp_path):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet").repartition(3)
    relabeled_df = docs_df.withColumn(
        "lang", F.when(jobs.is_held_out(), "xx").otherwise(F.col("lang"))
    )
    relabeled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        *(
            jobs.document_languages(spark, str(data_dir)).collect()
            for data_dir in (small_data, tmp_path)
        )
    )


@pytest.mark.parametrize("settings", [{}, {"max_broadcast_grams": 5000}])
def test_uses_all_ngrams_of_high_cardinality_language(spark, settings):
    # Synthetic text of random ideographs. The only code point wider than 16 bits occurs once.
    rng = random.Random(1)
    alphabet = [chr(0x4E00 + offset) for offset in range(300)]
    texts = ["".join(rng.choices(alphabet, k=1000)) for _ in range(250)] + [
        "一\U00020000丁"
    ]
    ngrams_per_doc = [
        [f"   {text} "[start : start + 4] for start in range(len(text) + 1)]
        for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    assert len(counts) > 240_000
    full_model = CharacterModel.estimate(
        to_code_point_matrix(counts), np.array(list(counts.values()))
    )
    expected = [
        -np.log2(probabilities([full_model], to_code_point_matrix(ngrams))).mean()
        for ngrams in ngrams_per_doc
    ]

    docs_df = table(
        spark,
        [(doc_id, text, "zh") for doc_id, text in enumerate(texts)],
        LABELED_SCHEMA,
    )
    predictions = sorted(
        identify_languages(
            docs_df, fit_language_identifier(docs_df, **settings)
        ).collect()
    )
    assert [row.bits for row in predictions] == pytest.approx(expected, rel=1e-12)


def test_stored_and_broadcast_models_give_same_predictions(spark, medium_data):
    docs_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    broadcast_identifier = fit_language_identifier(docs_df)
    stored_identifier = fit_language_identifier(docs_df, max_broadcast_grams=0)
    assert isinstance(stored_identifier, StoredLanguageIdentifier) and not isinstance(
        broadcast_identifier, StoredLanguageIdentifier
    )
    combined_df = with_clashing_columns(
        docs_df.select("doc_id", "text")
        .union(create_documents_df(spark, make_edge_case_rows()))
        .repartition(5)
    )
    for input_df in (
        combined_df,
        create_documents_df(spark, {1: None, 2: "42"}),
        create_documents_df(spark, []),
    ):
        assert_same_rows(
            *(
                identify_languages(input_df, identifier).collect()
                for identifier in (stored_identifier, broadcast_identifier)
            )
        )


def test_stored_models_reject_unseen_language(spark, large_data):
    docs_df = spark.read.parquet(f"{large_data}/documents.parquet")
    identifier = fit_language_identifier(
        docs_df.filter("lang != 'es'"), max_broadcast_grams=5000
    )
    orders = [
        order
        for model in fit_language_identifier(docs_df.filter("lang != 'es'")).models
        for order in model.orders
    ]
    assert identifier.entries.count() == sum(
        len(order.grams) + len(order.contexts) for order in orders
    )
    predictions = identify_languages(
        docs_df.filter("lang = 'es' AND n_chars > 300"), identifier
    ).collect()
    assert (
        np.mean([row.language == "und" and row.confidence < 0.5 for row in predictions])
        >= 0.95
    )
    assert {row.nearest for row in predictions} <= {"de", "en", "fr"}


def test_handles_edge_case_rows_and_ties(spark):
    training_rows = [
        (1, generate_prose(200, 1), "bb"),
        (1, generate_prose(200, 1), "aa"),
        (2, "漢字 漢字", "zh"),
        (3, "qqq", None),
    ]
    training_rows += [(None, None, "none"), (4, "123", "digits")]
    identifier = fit_language_identifier(
        with_clashing_columns(table(spark, training_rows, LABELED_SCHEMA))
    )
    assert identifier.languages == ["aa", "bb", "zh"]
    rows = [*make_edge_case_rows(), (1, "42 + 7 = \u0301?"), (2, "字")]
    predictions = identify_languages(
        with_clashing_columns(create_documents_df(spark, rows)), identifier
    ).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.confidence <= 1 for row in predictions
    )
    assert {by_id[doc_id][1:5] for doc_id in (1, 901, 902, 903)} == {
        ("und", "und", 0.0, False)
    }
    assert (by_id[906].language, by_id[906].confidence, by_id[2].language) == (
        "aa",
        0.5,
        "zh",
    )


def test_handles_empty_training_set_and_empty_input(spark):
    identifier = fit_language_identifier(table(spark, [], LABELED_SCHEMA))
    assert (
        identify_languages(create_documents_df(spark, []), identifier).collect() == []
    )
    assert identify_languages(
        create_documents_df(spark, {1: "some text"}), identifier
    ).first()[1:4] == ("und", "und", 0.0)
