"""Text statistics used by the quality rules and the quality classifier.

Words are delimited by ASCII whitespace and lines by line feeds. All counts are 0 for a null text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.arrays import combine_hashes, hash_integers, find_runs
from latewatch.llm.corpus import doc_id_column, text_column
from latewatch.llm.words import TokenizedTexts, chunks, split_words
from latewatch.sources.scratch import materialize

COUNT_FIELDS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",  # occurrences of the characters #*$%&|<>
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words covered by a trigram that occurs more than once
    "n_lines",  # non-blank lines
    "n_symbol_words",
    "n_letterless_words",
    "n_upper_words",
    "n_noisy_words",  # words with consecutive punctuation marks
)
_SYMBOL = "[#*$%&|<>]"
_REPEAT_WINDOW = 3


def text_statistics(text: Column) -> Column:
    """Return a struct column of ``COUNT_FIELDS``, computed over each full text."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_FIELDS))
    def count(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_text_counts(texts[chunk]) for chunk in chunks(texts)]
        )

    return count(text)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` per row, materialized so that fitting and scoring share one text scan."""
    return materialize(
        docs.select(
            doc_id_column(docs), text_statistics(text_column(docs)).alias("statistics")
        )
    )


def unpack_counts(statistics: pa.Array | pa.ChunkedArray) -> dict[str, np.ndarray]:
    return {
        name: np.asarray(pc.struct_field(statistics, name)) for name in COUNT_FIELDS
    }


def compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    symbol_counts = pc.count_substring_regex(words.vocabulary, _SYMBOL)
    vocabulary_stats = {
        "word_chars": pc.utf8_length(words.vocabulary),
        "n_symbols": symbol_counts,
        "n_symbol_words": pc.greater(symbol_counts, 0),
        "n_letterless_words": pc.invert(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_upper_words": pc.utf8_is_upper(words.vocabulary),
        "n_noisy_words": pc.match_substring_regex(words.vocabulary, "[[:punct:]]{2}"),
    }
    counts = {
        name: words.per_text(np.asarray(values)[words.ids])
        for name, values in vocabulary_stats.items()
    }
    counts |= {
        "n_words": words.counts,
        "n_repeat_words": _count_repeated_words(words),
        **_line_counts(texts),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    hashes, n_remaining = words.windows(
        hash_integers(np.arange(len(words.vocabulary))), _REPEAT_WINDOW
    )
    ngram_starts = np.flatnonzero(n_remaining >= _REPEAT_WINDOW)
    ngram_keys = combine_hashes(hashes, words.owners)[ngram_starts]
    order = np.argsort(ngram_keys)
    _, occurrences = find_runs(ngram_keys[order])
    repeated_starts = ngram_starts[order[np.repeat(occurrences > 1, occurrences)]]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return words.per_text(is_covered)


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    text_indices = lines.value_parent_indices().filter(has_word).to_numpy()
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(text_indices << 32 | line_ids) >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
