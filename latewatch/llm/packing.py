"""Best-fit bin packing of document pieces, minimising the number of fixed-length training sequences.

Pieces of equal length are interchangeable, so the linear program in ``configuration_lp`` plans the packing from the
length histogram. The plan assigns a placement to the nth piece of each length. Spark numbers the pieces and joins
them to the plan, so one plan covers the whole corpus and no capacity is wasted at partition boundaries.

All rows are packed, including duplicates and null ids. Pieces of equal length are placed in id order. Empty input
produces no sequences. See ``tokenizing`` for how null, empty and long texts are handled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.llm.configuration_lp import Configuration, pack_histogram
from latewatch.operators.frames import create_literal_df
from latewatch.operators.running import with_row_number
from latewatch.sources.scratch import materialize

_PLACEMENT_SCHEMA = "length long, first long, last long, per_sequence long, first_sequence long, first_offset long"


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, overwriting those columns if present.

    ``pieces`` must have a ``doc_id``, a ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are passed
    through. Sequence ids start at 0, and each sequence is filled contiguously from offset 0.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = create_literal_df(
        pieces.sparkSession,
        _iter_placements(pack_histogram(histogram, capacity)),
        _PLACEMENT_SCHEMA,
    )
    with_payload = pieces.select(
        "length", "doc_id", "piece", F.struct("*").alias("whole")
    )
    numbered = with_row_number(with_payload, ["length"], ["doc_id", "piece"])
    # Safe to broadcast: each pattern exhausts a length or a configuration, so the plan does not grow with the corpus.
    placed = numbered.join(F.broadcast(plan), "length").filter(
        "position BETWEEN first AND last"
    )
    return placed.selectExpr(
        "whole.*",
        "first_sequence + (position - first) DIV per_sequence AS sequence_id",
        "first_offset + (position - first) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, plus per-piece ``doc_ids`` and ``offsets`` for masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def _iter_placements(bins: Mapping[Configuration, int]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_PLACEMENT_SCHEMA`` row with the position range assigned to each length in each configuration."""
    n_placed, sequence_id = Counter(), 0
    for configuration, n_sequences in bins.items():
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            first_position = n_placed[length] + 1
            n_placed[length] += per_sequence * n_sequences
            yield length, first_position, n_placed[
                length
            ], per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += n_sequences
