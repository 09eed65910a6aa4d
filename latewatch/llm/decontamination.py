"""Benchmark decontamination by winnowing, implemented with built-in Spark functions.

Winnowing keeps the minimum of every ``w`` consecutive ``k``-gram hashes as a fingerprint (Schleimer et al.,
"Winnowing", 2003). A passage of ``k + w - 1`` words contains ``w`` complete n-grams, so it selects the same fingerprint
at any position. Document fingerprints are joined to benchmark fingerprints, and each candidate match is expanded to
the windows that selected it, which are then compared word by word. There are no false negatives, and hash collisions
cause no false positives. Only candidate matches are shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window``
consecutive words of a benchmark item. A shorter item forms a single window and is checked at every word position,
since the winnowing guarantee does not cover it. Null and empty texts have no words, and texts are never truncated.
Each row is evaluated on its own text regardless of its id, and duplicate rows get the same result. Items that share
an id are reported as one; an item with a null id still matches but is not listed. Empty document input returns no
rows, and an empty benchmark produces no matches. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.corpus import row_key, text_column
from latewatch.sources.scratch import materialize

# Benchmarks with more windows than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_WINDOWS = 5_000_000

# Java regex uses a lookup table for individually listed characters, but tests ranges one by one, several times slower.
_WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


@dataclass(frozen=True)
class WinnowingConfig:
    """Settings for detecting every shared passage of ``window`` words using fingerprints of ``gram`` words.

    Shorter n-grams produce fewer fingerprints, while longer ones produce fewer spurious candidate matches.
    """

    window: int = 10
    gram: int = 5

    def __post_init__(self):
        if not 1 <= self.gram <= self.window:
            raise ValueError(
                "a gram must have at least one word, and no more than a window"
            )

    @property
    def shifts(self) -> range:
        """The offsets within a window at which an n-gram can start."""
        return range(self.window - self.gram + 1)

    def grams(self, texts_df: DataFrame) -> DataFrame:
        """Return one row per word position (``place``) with its n-gram ``hash``, or null if the n-gram is incomplete.

        Each row also carries its text's ``words`` and ``hashes`` arrays. Spark passes these by reference, so consume
        them in the next projection, before any shuffle.
        """

        def hash_ngram(_: Column, position: Column) -> Column:
            words = [F.get("words", position + offset) for offset in range(self.gram)]
            return F.when(words[-1].isNotNull(), F.xxhash64(*words))

        hashed_df = texts_df.withColumn("words", extract_words(F.col("text"))).drop(
            "text"
        )
        hashed_df = hashed_df.withColumn("hashes", F.transform("words", hash_ngram))
        # With a plain posexplode, Spark would push down an inferred filter that recomputes the words for every hash.
        return hashed_df.select(
            "*", F.posexplode_outer("hashes").alias("place", "hash")
        )

    def is_minimum(self, shift: int) -> Column:
        """Check whether an n-gram has the leftmost minimum hash in the window starting ``shift`` words before it."""
        current_hash = F.col("hash")
        position = F.col("place")
        left_checks = (
            F.get("hashes", position - offset) > current_hash
            for offset in range(1, shift + 1)
        )
        right_checks = (
            F.get("hashes", position + offset) >= current_hash
            for offset in range(1, len(self.shifts) - shift)
        )
        return reduce(and_, (*left_checks, *right_checks), current_hash.isNotNull())


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Report the overlap of each row of ``docs_df`` with ``benchmark_df``, which has ``item_id`` and ``text`` columns.

    ``n_hit`` is how many of the document's ``n_words`` fall inside a matching window. ``spans`` holds the maximal runs
    of those words as zero-based ``[start, end)`` ranges, and ``items`` holds the matching item ids as sorted strings.
    """
    positions = F.transform(
        F.collect_set(F.struct("start", "end")),
        lambda span: F.sequence(span.start, span.end - 1),
    )
    matches_by_row = find_shared_windows(docs_df, benchmark_df, config).groupBy("row")
    matches_df = matches_by_row.agg(
        _sorted_union(positions).alias("places"),
        _sorted_union(F.collect_set("items")).alias("items"),
    )

    def find_span_boundaries(step: int) -> Column:
        return F.filter(
            "places",
            lambda position, i: ~F.get("places", i + step).eqNullSafe(position + step),
        )

    spans = F.zip_with(
        find_span_boundaries(-1),
        find_span_boundaries(1),
        lambda start, last: F.struct(start, last + 1),
    )
    matches_df = matches_df.select(
        "row", "items", F.size("places").alias("n_hit"), spans.alias("spans")
    )
    word_counts_df = docs_df.select(
        row_key(docs_df),
        F.regexp_count(text_column(docs_df), F.lit(_WORD)).alias("n_words"),
    )
    return word_counts_df.join(matches_df, "row", "left").select(
        "row.doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array())
        .cast("array<struct<start: int, end: int>>")
        .alias("spans"),
        F.coalesce("items", F.array()).alias("items"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Return the rows of ``docs_df`` that contain no benchmark window, preserving all columns."""
    contaminated_df = materialize(
        find_shared_windows(docs_df, benchmark_df, config).select("row").distinct()
    )
    return docs_df.join(
        contaminated_df, row_key(docs_df) == contaminated_df["row"], "left_anti"
    )


def find_shared_windows(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Return one row per window match: the document's ``row`` key, ``start``, ``end`` and the matching ``items``."""
    windows_df = materialize(_benchmark_windows(benchmark_df, config))
    counts_by_length = dict(windows_df.groupBy("length").count().collect())
    short_lengths = sorted(set(counts_by_length) - {config.window})
    index_df = windows_df.select("fingerprint", "shift", "length").distinct()
    if sum(counts_by_length.values()) <= MAX_BROADCAST_WINDOWS:
        index_df = F.broadcast(index_df)

    candidates_df = (
        _fingerprints(docs_df, config, short_lengths)
        .join(index_df, "fingerprint")
        .filter("shift <= n_before")
    )
    passage = F.concat_ws(
        " ", F.slice("context", F.col("n_before") - F.col("shift") + 1, "length")
    )
    passages_df = candidates_df.select(
        "row",
        (F.col("place") - F.col("shift")).alias("start"),
        passage.alias("passage"),
    )
    return passages_df.join(windows_df, "passage").selectExpr(
        "row", "start", "start + length AS end", "items"
    )


def extract_words(text: Column) -> Column:
    # lower() is much faster than translate(), but also changes letters outside A-Z.
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def _benchmark_windows(benchmark_df: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Return each distinct ``passage`` with its ``length``, ``items`` and the ``fingerprint`` at offset ``shift``."""
    items_df = benchmark_df.select(
        benchmark_df["item_id"].cast("string").alias("item"), text_column(benchmark_df)
    )
    shifts = F.array(
        *(F.when(config.is_minimum(shift), shift) for shift in config.shifts)
    )
    fingerprints_df = (
        config.grams(items_df)
        .withColumn("shift", F.explode(shifts))
        .filter("shift IS NOT NULL")
    )
    window = F.slice("words", F.col("place") - F.col("shift") + 1, config.window)
    full_windows_df = fingerprints_df.select(
        "item", window.alias("words"), F.col("hash").alias("fingerprint"), "shift"
    )

    short_items_df = items_df.select(
        "item", extract_words(F.col("text")).alias("words")
    )
    short_items_df = short_items_df.filter(
        F.size("words").between(1, config.window - 1)
    ).select("*", F.xxhash64("words"), F.lit(0))
    passage = F.concat_ws(" ", "words").alias("passage")
    length = F.size("words").alias("length")
    return (
        full_windows_df.union(short_items_df)
        .groupBy(passage, length, "fingerprint", "shift")
        .agg(F.collect_set("item").alias("items"))
    )


def _fingerprints(
    docs_df: DataFrame, config: WinnowingConfig, short_lengths: Sequence[int]
) -> DataFrame:
    """Return each ``fingerprint`` with its position (``place``) and the ``context`` words its windows can cover."""
    position = F.col("place")
    max_shift = config.shifts[-1]
    fingerprint = F.when(
        reduce(or_, map(config.is_minimum, config.shifts)), F.col("hash")
    )
    short_window_hashes = (
        F.xxhash64(F.slice("words", position + 1, length)) for length in short_lengths
    )
    ngrams_df = config.grams(docs_df.select(row_key(docs_df), text_column(docs_df)))
    fingerprints_df = ngrams_df.withColumn(
        "fingerprint", F.explode(F.array(fingerprint, *short_window_hashes))
    )
    n_before = F.least(position, F.lit(max_shift))
    context = F.slice("words", position - n_before + 1, max_shift + config.window)
    return fingerprints_df.select(
        "row",
        "place",
        "fingerprint",
        n_before.alias("n_before"),
        context.alias("context"),
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))
