"""Licence detection: logistic regression on word n-grams predicts the licence family of each paragraph.

The features are the unigrams and bigrams of known notices. The classifier is trained on noisy copies of the notices
appended to corpus paragraphs. Plain corpus paragraphs and notices of other licences form the ``unknown`` class. The
probability threshold is calibrated on a holdout set to limit false positives on that class. A prediction is
``confirmed`` if the paragraph also contains most of the n-grams of one of that family's notices. Training uses
Spark ML and inference uses built-in functions; only in-vocabulary n-grams are shuffled.

Paragraphs are split at blank lines and at line breaks that follow a sentence end, so line-wrapped notices stay intact.
Null and empty texts have no licence, and long texts are not truncated. Each row gets the findings for its own text,
regardless of its id. Ties resolve to ``unknown``, then to the family declared first. Empty input produces empty
output, and other columns are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.llm.corpus import bounded_sample, row_key, text_column
from latewatch.llm.license_notices import HARD_NEGATIVES, NOTICES, OTHER_LICENSES
from latewatch.llm.stop_words import STOP_WORDS
from latewatch.operators.frames import create_literal_df
from latewatch.sources.scratch import materialize

UNKNOWN = "unknown"
# N-gram overlap with a notice: the minimum to confirm a prediction, and the limit for ``unknown`` background text.
CONFIRMING_SHARE, UNRELATED_SHARE = 0.55, 0.3

_PARAGRAPH_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|\s*\n)"
_COPIES_PER_NOTICE = 48
_WORD_DROPOUT_ONE_IN = 12
_HOLDOUT_ONE_IN = 4
_MAX_BACKGROUND_BYTES = 10_000


@dataclass(frozen=True)
class Vocabulary:
    """The feature n-gram hashes, and one template per notice with its family and its indices into ``hashes``."""

    hashes: list[int]
    templates: list[dict]

    def terms_of(self, paragraphs: DataFrame) -> DataFrame:
        """Replace each ``paragraph`` with ``terms``, its vocabulary indices. Paragraphs with no terms are dropped."""
        keys = paragraphs.drop("paragraph").columns
        term_lookup = create_literal_df(
            paragraphs.sparkSession, enumerate(self.hashes), "term int, gram long"
        )
        # Safe to broadcast: the vocabulary is built only from the notices.
        matched = _extract_ngrams(paragraphs).join(F.broadcast(term_lookup), "gram")
        return matched.groupBy(*keys).agg(
            F.sort_array(F.collect_set("term")).alias("terms")
        )

    def resemblance(self, family: Column | None = None) -> Column:
        """Return the highest fraction of any notice's n-grams found in ``terms``, optionally within one family."""
        templates = _nested_literal(
            self.templates, "array<struct<family: string, terms: array<int>>>"
        )
        if family is not None:
            templates = F.filter(templates, lambda template: template.family == family)
        overlaps = F.transform(
            templates,
            lambda t: F.size(F.array_intersect(t.terms, "terms")) / F.size(t.terms),
        )
        return F.coalesce(F.array_max(overlaps), F.lit(0.0))


@dataclass(frozen=True)
class LicenseClassifier:
    """A linear model with a ``family``, ``intercept`` and term ``weights`` per class. ``unknown`` is listed first."""

    vocabulary: Vocabulary
    classes: list[dict]
    min_probability: float = 0.0

    def classify(self, terms: DataFrame) -> DataFrame:
        """Add the top ``family`` and its ``probability``. At or below ``min_probability``, the family is unknown."""

        def compute_odds(params: Column) -> Column:
            return F.exp(
                F.aggregate(
                    "terms",
                    params.intercept,
                    lambda acc, term: acc + params.weights[term],
                )
            )

        classes = _nested_literal(
            self.classes,
            "array<struct<family: string, intercept: double, weights: array<double>>>",
        )
        # Explode a one-element array so the odds are evaluated once, however often they are referenced or filtered on.
        scored = terms.withColumn(
            "odds", F.explode(F.array(F.transform(classes, compute_odds)))
        )
        probability = F.array_max("odds") / F.aggregate(
            "odds", F.lit(0.0), lambda acc, x: acc + x
        )
        top_family = classes[F.array_position("odds", F.array_max("odds")) - 1].family
        family = F.when(probability > self.min_probability, top_family).otherwise(
            UNKNOWN
        )
        return scored.withColumns({"family": family, "probability": probability}).drop(
            "odds"
        )


def scan_licenses(docs: DataFrame, classifier: LicenseClassifier) -> DataFrame:
    """Return each row's ``doc_id``, sorted confirmed ``licenses``, and ``findings`` in paragraph order.

    A finding contains the zero-based ``paragraph`` index, the predicted ``family`` and its ``probability``, the
    ``resemblance`` (n-gram overlap) to that family's notices, and a ``confirmed`` flag based on that overlap.
    """
    paragraphs = F.posexplode(F.split("text", _PARAGRAPH_END)).alias(
        "number", "paragraph"
    )
    terms = classifier.vocabulary.terms_of(
        docs.select(row_key(docs), text_column(docs)).select("row", paragraphs)
    )
    predictions = classifier.classify(terms).filter(F.col("family") != UNKNOWN)
    with_overlap = predictions.withColumn(
        "resemblance", classifier.vocabulary.resemblance(F.col("family"))
    )
    is_confirmed = (F.col("resemblance") >= CONFIRMING_SHARE).alias("confirmed")
    finding = F.struct(
        F.col("number").alias("paragraph"),
        "family",
        "probability",
        "resemblance",
        is_confirmed,
    )
    row_findings = with_overlap.groupBy("row").agg(
        F.sort_array(F.collect_list(finding)).alias("findings")
    )

    findings = F.coalesce("findings", F.array())
    licenses = F.sort_array(
        F.array_distinct(F.filter(findings, lambda x: x.confirmed).family)
    )
    all_rows = docs.select(row_key(docs)).join(row_findings, "row", "left")
    return all_rows.select(
        "row.doc_id", licenses.alias("licenses"), findings.alias("findings")
    )


def fit_license_classifier(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_documents: int = 2000,
    false_positive_rate: float = 0.001,
    seed: int = 42,
) -> LicenseClassifier:
    """Train a classifier on ``notices``, with one background paragraph from each of up to ``max_documents`` docs.

    The threshold is calibrated so that at most ``false_positive_rate`` of the unknown holdout examples get a family.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *notices]
    vocabulary = _build_vocabulary(spark, notices)
    examples = _build_training_examples(
        _sample_background(docs, vocabulary, max_documents, seed), notices, seed
    )
    examples = materialize(
        vocabulary.terms_of(examples)
        .repartition(1)
        .sortWithinPartitions("label", "example")
    )
    is_holdout = F.pmod("example", _HOLDOUT_ONE_IN) == 0

    target = (
        F.array_position(_nested_literal(families, "array<string>"), F.col("label")) - 1
    ).alias("target")
    training = examples.filter(~is_holdout).select(
        target, F.col("terms").cast("array<string>")
    )
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", binary=True
    ).fit(training)
    regression = LogisticRegression(
        labelCol="target",
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        maxIter=60,
    )
    model = regression.fit(vectorizer.transform(training))
    classes = []
    for family, intercept, coefficients in zip(
        families, model.interceptVector, model.coefficientMatrix.toArray()
    ):
        weight_by_term = dict(
            zip(map(int, vectorizer.vocabulary), coefficients.round(4).tolist())
        )
        weights = [
            weight_by_term.get(term, 0.0) for term in range(len(vocabulary.hashes))
        ]
        classes.append(
            {
                "family": family,
                "intercept": round(float(intercept), 4),
                "weights": weights,
            }
        )

    uncalibrated = LicenseClassifier(vocabulary, classes)
    negatives = uncalibrated.classify(
        examples.filter(is_holdout & (F.col("label") == UNKNOWN))
    )
    false_positive_score = F.when(
        F.col("family") != UNKNOWN, F.col("probability")
    ).otherwise(0.0)
    threshold = (
        negatives.agg(
            F.percentile(false_positive_score, 1 - false_positive_rate)
        ).first()[0]
        or 0.0
    )
    return replace(uncalibrated, min_probability=max(threshold, 0.5))


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")),
        F.lit("[a-z0-9]+"),
        0,
    )


def _extract_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Explode each ``paragraph`` into two ``gram`` hashes per ``word``: its unigram and its bigram with ``next``.

    Numbers are normalised to a single token, because the licence family does not depend on the version.
    """
    tokenized = paragraphs.withColumn("words", _tokenize("paragraph")).drop("paragraph")
    pairs = F.arrays_zip(F.col("words"), F.slice("words", 2, F.size("words")))
    bigrams = tokenized.select("*", F.inline(pairs).alias("word", "next")).drop("words")
    word, next_word = (
        F.expr(f"if({name} < 'a', '0', {name})") for name in ("word", "next")
    )
    ngram_hashes = F.array(F.xxhash64(word), F.xxhash64(word, next_word))
    return bigrams.select("*", F.posexplode(ngram_hashes).alias("is_pair", "gram"))


def _build_vocabulary(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> Vocabulary:
    """Index the notices' n-grams, excluding those made up only of stop words, single letters and numbers."""
    # Keep family names even if they are stop words, as "mit" is in German.
    stop_words = sorted(STOP_WORDS - {family.lower() for family in notices})

    def is_informative(column: str) -> Column:
        return ~F.col(column).isin(stop_words) & F.col(column).rlike("[a-z].")

    rows = [(family, text, text) for family, texts in notices.items() for text in texts]
    ngrams = _extract_ngrams(
        create_literal_df(spark, rows, "family string, notice string, paragraph string")
    )
    informative = ngrams.filter(
        is_informative("word") | (F.col("is_pair") == 1) & is_informative("next")
    )
    term_ids, templates = {}, {}
    for family, notice, ngram in informative.select(
        "family", "notice", "gram"
    ).collect():
        templates.setdefault((family, notice), set()).add(
            term_ids.setdefault(ngram, len(term_ids))
        )
    return Vocabulary(
        list(term_ids),
        [
            {"family": key[0], "terms": sorted(terms)}
            for key, terms in templates.items()
        ],
    )


def _sample_background(
    docs: DataFrame, vocabulary: Vocabulary, max_documents: int, seed: int
) -> DataFrame:
    """Pick one ``paragraph`` per sampled document, dropping any that are oversized or similar to a notice."""
    sample_ids = bounded_sample(
        docs.select(row_key(docs).doc_id.alias("chosen")), max_documents, seed
    )
    # Safe to broadcast: there are at most max_documents ids.
    sampled = docs.join(
        F.broadcast(sample_ids),
        row_key(docs).doc_id == sample_ids["chosen"],
        "left_semi",
    )
    split_docs = sampled.select(
        F.split(text_column(sampled), _PARAGRAPH_END).alias("all")
    )
    paragraph = F.get(
        "all", F.pmod(F.xxhash64("all"), F.size("all")).cast("int")
    ).alias("paragraph")
    keyed = split_docs.select(paragraph).withColumn("key", F.xxhash64("paragraph"))
    eligible = keyed.filter(F.octet_length("paragraph") <= _MAX_BACKGROUND_BYTES)
    paragraphs = materialize(eligible.orderBy("key").limit(max_documents))
    possible_notices = vocabulary.terms_of(paragraphs).filter(
        vocabulary.resemblance() >= UNRELATED_SHARE
    )
    return paragraphs.join(possible_notices, "key", "left_anti").drop("key")


def _build_training_examples(
    background: DataFrame, notices: Mapping[str, Sequence[str]], seed: int
) -> DataFrame:
    """Build labelled examples from the background and sentences augmented with word dropout and background text."""
    texts_by_label = {UNKNOWN: (*HARD_NEGATIVES, *OTHER_LICENSES), **notices}
    sentences = [
        (label, text) for label, texts in texts_by_label.items() for text in texts
    ]
    copies = create_literal_df(
        background.sparkSession, sentences, "label string, sentence string"
    )
    copies = copies.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(_COPIES_PER_NOTICE)))
    )
    copies = copies.withColumn("example", F.xxhash64(F.lit(seed), "sentence", "copy"))

    def apply_dropout(word: Column, index: Column) -> Column:
        # Mask the word: removing it would form a new bigram, which could belong to another family's notice.
        return F.when(
            F.pmod(F.xxhash64("example", index), _WORD_DROPOUT_ONE_IN) > 0, word
        ).otherwise("blank")

    # The sample is bounded, so a global window is safe. Half the join keys are out of range and get no background.
    numbered = materialize(
        background.withColumn(
            "number", F.row_number().over(Window.orderBy("paragraph"))
        )
    )
    keyed_copies = copies.withColumn(
        "number", F.pmod(F.xxhash64("example"), 2 * numbered.count() + 1)
    )
    paragraph = F.concat_ws(
        " ", "paragraph", F.transform(_tokenize("sentence"), apply_dropout)
    ).alias("paragraph")
    negatives = numbered.select(
        F.lit(UNKNOWN), F.xxhash64(F.lit(seed), "paragraph"), "paragraph"
    )
    return (
        keyed_copies.join(numbered, "number", "left")
        .select("label", "example", paragraph)
        .union(negatives)
    )


def _nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal from JSON, which Spark evaluates once through constant folding."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
