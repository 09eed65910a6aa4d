"""Language identification: predict the language whose character model encodes a text in the fewest bits per character.

Spark counts the character n-grams of all training texts, and one Kneser-Ney model per language is estimated from the
counts. For calibration, 10% of the training texts are first scored by models trained without them, which gives each
language's expected bits per character. A text that exceeds the threshold even for its best language is rejected.

N-grams are never pruned. Small models are sent in full to each task. Larger models are stored in a table, and each
batch of texts is joined to the entries it needs. Both strategies produce the same predictions.

Only letters are scored, after lowercasing; all other characters are word separators. A null text or one without
letters is ``und`` with confidence 0, as is every text if no models were trained. Texts are never truncated. Training
rows with a null language are skipped. Each row is classified independently, regardless of its id, and ties go to the
language that sorts first. Empty input produces empty output. Other columns are ignored.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.arrays import combine_hashes, hash_integers, find_runs
from latewatch.llm.corpus import doc_id_column, text_column
from latewatch.llm.kneser_ney import (
    CharacterModel,
    estimate_entries,
    build_models,
    required_hashes,
    probabilities,
)
from latewatch.llm.words import chunks, split_words
from latewatch.sources.scratch import materialize

UNDETERMINED = "und"

_SPACE = ord(" ")
_CALIBRATE_ONE_IN = 10
_MIN_CALIBRATION_TEXTS = 10
# Bits per character vary less in longer texts. Beyond about this length, topic matters more than sampling noise.
_STABLE_TEXT_LENGTH = 200
_PREDICTION_SCHEMA = "language string, nearest string, confidence double, rejected boolean, bits double, length long"


@dataclass(frozen=True)
class LanguageIdentifier:
    """One in-memory model per language. Rejects texts more than ``tolerance`` margins above their ``usual_bits``."""

    order: int
    languages: list[str]
    models: list[CharacterModel]
    usual_bits: np.ndarray
    tolerance: float = 0.0

    def identify(self, text: Column) -> Column:
        """Return a struct column with the ``nearest`` language, its ``bits`` per character, and the final prediction.

        ``language`` is ``und`` if the text is ``rejected``, otherwise the nearest language. ``confidence`` is the nearest
        language's likelihood, normalized over the trained languages plus an unknown one at the rejection threshold.
        """

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def identify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._identify(texts[chunk]) for chunk in chunks(texts)]
            )

        return identify(text)

    def verdicts(self, texts: DataFrame, key: str) -> DataFrame:
        """Return each row's ``key`` and the ``identify`` fields for its ``text``, without a shuffle."""
        return texts.select(key, self.identify(texts["text"]).alias("verdict")).select(
            key, "verdict.*"
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        grams, gram_indices, word_indices = character_grams(
            words.vocabulary, self.order
        )

        def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
            return words.per_text(
                np.bincount(word_indices, weights, len(words.vocabulary))[words.ids]
            )

        lengths = sum_per_text(None)
        # The last row is a sentinel for texts whose language is undetermined.
        total_bits = np.full((len(self.models) + 1, len(texts)), np.inf)
        for model_bits, gram_bits in zip(
            total_bits, -np.log2(probabilities(self.models, grams))
        ):
            model_bits[:] = sum_per_text(gram_bits[gram_indices])
        has_letter = (
            sum_per_text(
                np.strings.isalpha(grams[:, -1].copy().view("U1"))[gram_indices]
            )
            > 0
        )
        is_scorable = has_letter & bool(self.models)
        total_bits[-1, ~is_scorable] = -1
        nearest = total_bits.argmin(axis=0)
        min_bits = total_bits.min(axis=0)

        clamped_lengths = np.maximum(lengths, 1)
        rejection_threshold = clamped_lengths * (
            np.append(self.usual_bits, np.inf)[nearest]
            + self.tolerance * _margin(clamped_lengths)
        )
        log_normalizer = np.logaddexp2.reduce(
            min_bits - np.vstack((total_bits, rejection_threshold)), axis=0
        )
        nearest_languages = np.array([*self.languages, UNDETERMINED])[nearest]
        predictions = {
            "language": np.where(
                min_bits > rejection_threshold, UNDETERMINED, nearest_languages
            ),
            "nearest": nearest_languages,
            "confidence": np.where(is_scorable, 2**-log_normalizer, 0.0),
            "rejected": min_bits > rejection_threshold,
            "bits": pa.array(min_bits / clamped_lengths, mask=~is_scorable),
            "length": lengths,
        }
        return pa.record_batch(predictions).to_struct_array()


@dataclass(frozen=True)
class StoredLanguageIdentifier:
    """A ``LanguageIdentifier`` backed by an ``entries`` table in scratch storage, so no task loads the full models."""

    order: int
    languages: list[str]
    entries: DataFrame
    usual_bits: np.ndarray
    tolerance: float = 0.0

    def verdicts(self, texts: DataFrame, key: str) -> DataFrame:
        """Like ``LanguageIdentifier.verdicts``, but shuffles each batch of texts once to cogroup it with its entries.

        N-gram lookups are deduplicated within each batch, so frequent n-grams do not become hot keys.
        """
        order = self.order
        languages = self.languages
        usual_bits = self.usual_bits
        tolerance = self.tolerance

        def emit_lookup_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                for start, length in zip(*find_runs(rows["batch"].to_numpy())):
                    words = split_words(rows["text"].slice(start, length))
                    hashes = required_hashes(
                        character_grams(words.vocabulary, order)[0]
                    )
                    yield pa.record_batch(
                        {
                            "batch": pa.repeat(rows["batch"][start], len(hashes)),
                            "hash": hashes,
                        }
                    )

        def identify_batch(rows: pa.Table, entries: pa.Table) -> pa.Table:
            models = build_models(entries, len(languages), order)
            identifier = LanguageIdentifier(
                order, languages, models, usual_bits, tolerance
            )
            predictions = identifier._identify(rows["text"].combine_chunks())
            return pa.Table.from_struct_array(predictions).add_column(0, key, rows[key])

        batched = _assign_batches(texts.select(key, "text"))
        batch_entries = (
            batched.select("batch", "text")
            .mapInArrow(emit_lookup_keys, "batch long, hash long")
            .join(self.entries, "hash")
        )
        cogrouped = batched.groupBy("batch").cogroup(batch_entries.groupBy("batch"))
        return cogrouped.applyInArrow(
            identify_batch, f"{texts.select(key).schema.toDDL()}, {_PREDICTION_SCHEMA}"
        )


Identifier = LanguageIdentifier | StoredLanguageIdentifier


def identify_languages(docs: DataFrame, identifier: Identifier) -> DataFrame:
    """Return each row's ``doc_id`` and the prediction fields from ``LanguageIdentifier.identify``."""
    return identifier.verdicts(
        docs.select(doc_id_column(docs), text_column(docs)), "doc_id"
    )


def fit_language_identifier(
    docs: DataFrame,
    language: str = "lang",
    order: int = 4,
    rejection_rate: float = 0.002,
    max_broadcast_grams: int = 1_000_000,
) -> Identifier:
    """Train on the ``text`` and ``language`` columns of ``docs``, calibrated to reject ``rejection_rate`` of similar texts.

    There is no sampling or pruning. Models with more than ``max_broadcast_grams`` n-grams in total are stored as a
    table, which does not affect predictions. A language with too few calibration texts is never rejected.
    """
    texts = docs.select(
        docs[language].cast("string").alias("language"), text_column(docs)
    ).filter("language IS NOT NULL")
    texts = texts.withColumn(
        "calibrates", F.pmod(F.xxhash64("text"), _CALIBRATE_ONE_IN) == 0
    )
    counts = materialize(_count_grams(texts, order))
    calibration_identifier = _estimate_identifier(
        counts, "n_outside_calibration", order, max_broadcast_grams
    )
    median_bits, tolerance = _calibrate(
        texts.filter("calibrates"), calibration_identifier, rejection_rate
    )

    identifier = _estimate_identifier(counts, "n", order, max_broadcast_grams)
    usual_bits = np.array(
        [median_bits.get(name, np.inf) for name in identifier.languages]
    )
    return replace(identifier, usual_bits=usual_bits, tolerance=tolerance)


def character_grams(
    vocabulary: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ``vocabulary``, plus the n-gram index and word index of each occurrence.

    Each word is left-padded with spaces as context for its first letters, and a trailing space marks its end.
    """
    padding = " " * (order - 1)
    padded_text = (
        "".join(
            [f"{padding}{word} " for word in vocabulary.to_numpy(zero_copy_only=False)]
        )
        + padding
        + " "
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    normalization_table = np.bincount(code_points).astype(np.uint32)
    normalization_table[normalization_table > 0] = [
        _normalize_character(chr(code)) for code in np.flatnonzero(normalization_table)
    ]
    windows = sliding_window_view(normalization_table[code_points], order)
    starts = np.flatnonzero((windows[:, -1] != _SPACE) | (windows[:, -2] != _SPACE))

    hashes = np.zeros(len(windows), np.int64)
    for character_hashes in sliding_window_view(
        hash_integers(normalization_table)[code_points], order
    ).T:
        hashes = combine_hashes(hashes, character_hashes)
    encoded = pa.array(hashes[starts]).dictionary_encode()
    gram_indices = np.argsort(np.argsort(encoded.dictionary.to_numpy()))[
        encoded.indices.to_numpy()
    ]
    representative_starts = np.zeros(len(encoded.dictionary), np.intp)
    representative_starts[gram_indices] = starts
    word_indices = np.repeat(
        np.arange(len(vocabulary)), pc.utf8_length(vocabulary).to_numpy() + order
    )[starts]
    return windows[representative_starts], gram_indices, word_indices


def _normalize_character(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or that of a space for any other character."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _margin(length: np.ndarray | Column) -> np.ndarray | Column:
    """Return the scale factor for the standard deviation of bits per character at a given text length."""
    return (1 / length + 1 / _STABLE_TEXT_LENGTH) ** 0.5


def _count_grams(texts: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.drop_columns("text")).append_column(
                "row", [np.arange(len(batch))]
            )
            for group in (
                indexed.group_by(["language", "calibrates"])
                .aggregate([("row", "list")])
                .to_pylist()
            ):
                group_texts = batch["text"].take(group.pop("row_list"))
                for chunk in chunks(group_texts):
                    words = split_words(group_texts[chunk])
                    grams, gram_indices, word_indices = character_grams(
                        words.vocabulary, order
                    )
                    chunk_counts = {
                        "gram": pa.array(
                            grams.view(f"U{order}").ravel().tolist(), pa.string()
                        ),
                        "n": np.bincount(
                            gram_indices, np.bincount(words.ids)[word_indices]
                        ).astype(np.int64),
                    }
                    yield pa.record_batch(
                        {
                            name: pa.repeat(key, len(grams))
                            for name, key in group.items()
                        }
                        | chunk_counts
                    )

    partial_counts = texts.mapInArrow(
        count_partition, "language string, calibrates boolean, gram string, n long"
    )
    non_calibration_count = F.sum(F.expr("if(calibrates, 0, n)")).alias(
        "n_outside_calibration"
    )
    return partial_counts.groupBy("language", "gram").agg(
        F.sum("n").alias("n"), non_calibration_count
    )


def _assign_batches(texts: DataFrame) -> DataFrame:
    """Add a ``batch`` id to ``texts`` and materialize the result so that every pass sees the same batches."""

    def add_batch_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_chunks = (rows[chunk] for rows in batches for chunk in chunks(rows["text"]))
        for batch_id, rows in enumerate(
            row_chunks, TaskContext.get().partitionId() << 32
        ):
            yield rows.append_column("batch", pa.repeat(batch_id, len(rows)))

    return materialize(
        texts.mapInArrow(add_batch_ids, f"{texts.schema.toDDL()}, batch long")
    )


def _estimate_identifier(
    counts: DataFrame, count_column: str, order: int, max_broadcast_grams: int
) -> Identifier:
    """Estimate an uncalibrated identifier, which rejects nothing, from the counts in ``count_column``."""
    counts = counts.select("language", "gram", F.col(count_column).alias("n")).filter(
        "n > 0"
    )
    grams_per_language = dict(counts.groupBy("language").count().collect())
    languages = sorted(grams_per_language)
    usual_bits = np.full(len(grams_per_language), np.inf)
    if sum(grams_per_language.values()) > max_broadcast_grams:
        model_index = (
            (F.array_position(F.lit(languages), F.col("language")) - 1)
            .cast("int")
            .alias("model")
        )
        entries = estimate_entries(counts.select(model_index, "gram", "n"), order)
        return StoredLanguageIdentifier(order, languages, entries, usual_bits)
    collected_counts, models = counts.toArrow(), []
    for language in languages:
        language_counts = collected_counts.filter(pc.field("language") == language)
        grams = (
            language_counts["gram"]
            .to_numpy()
            .astype(f"U{order}")
            .view(np.uint32)
            .reshape(-1, order)
        )
        models.append(CharacterModel.estimate(grams, language_counts["n"].to_numpy()))
    return LanguageIdentifier(order, languages, models, usual_bits)


def _calibrate(
    texts: DataFrame, identifier: Identifier, rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return median bits per character by language, and the tolerance (in margins) that ``rejection_rate`` of texts exceed.

    Values are rounded first to bound the number of distinct values the percentile aggregation keeps in memory.
    """
    scored = identifier.verdicts(
        texts.select(F.col("language").alias("label"), "text"), "label"
    )
    scored = materialize(scored).filter("label = nearest AND bits IS NOT NULL")
    medians = scored.groupBy("label").agg(
        F.median(F.round("bits", 3)), F.count("*").alias("n_texts")
    )
    median_bits = dict(
        medians.filter(F.col("n_texts") >= _MIN_CALIBRATION_TEXTS)
        .drop("n_texts")
        .collect()
    )
    if not median_bits:
        return {}, 0.0
    expected_bits = F.create_map(
        *(F.lit(item) for pair in median_bits.items() for item in pair)
    )[F.col("label")]
    normalized_excess = F.round(
        (F.col("bits") - expected_bits) / _margin(F.col("length")), 1
    )
    return (
        median_bits,
        scored.agg(F.percentile(normalized_excess, 1 - rejection_rate)).first()[0],
    )
