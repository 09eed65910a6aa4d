"""Build the sparse document-by-shingle incidence matrix, compressed for computing pairwise overlaps.

The matrix is partitioned into column blocks and then repartitioned into row blocks. In between, columns with only one
document are dropped, since they contribute to no overlap, and columns with identical document sets are merged into one,
weighted by their count. Two copies of a long text then have one cell each, and all overlaps remain exact.

Entries are shuffled as packed arrays, with one record per task and block rather than one per entry. When there are so
many blocks that a record would hold barely more than one entry, intermediate relay partitions repack the entries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from latewatch.llm.arrays import (
    from_blobs,
    look_up,
    hash_integers,
    run_offsets,
    positions_within_runs,
    find_runs,
    to_blobs,
)
from latewatch.llm.words import chunks, split_words

ENTRIES_PER_BLOCK = 1_500_000
# A chunk of texts has about 300,000 entries. Above roughly 1 TB of text, that is fewer than three per block.
_MAX_DIRECT_BLOCKS = 100_000
_N_RELAYS = 8192
# Hot shingles are detected from a sample. Sampling affects only the partitioning, never the overlap counts.
_SAMPLE_FRACTION = 0.01
_HOT_SAMPLE_THRESHOLD = 30
_MAX_HOT_SHINGLES = 500_000
# Sentinel frequency for the cell that stores a document's size instead of a column weight.
_SIZE_CELL = 0
ROW_SCHEMA = "doc_id long, size long, columns array<long>, weights array<long>"


@dataclass(frozen=True)
class BlockLayout:
    """Partitioning plan: the block count, and the sorted hot shingles with their estimated document frequencies.

    A hot column would skew its block, so its entries are partitioned by document instead and left unmerged.
    Above ``max_tasks`` blocks, each task processes several in sequence, which bounds Spark's shuffle metadata.
    """

    n_blocks: int
    hot: np.ndarray
    hot_frequencies: np.ndarray
    n_relays: int = 0
    max_tasks: int = _MAX_DIRECT_BLOCKS

    def hot_frequency(self, shingles: np.ndarray) -> np.ndarray:
        return look_up(self.hot, self.hot_frequencies, shingles, 0)

    def deal(
        self, partition_keys: np.ndarray, are_sizes: bool = False, **fields: np.ndarray
    ) -> pa.RecordBatch:
        """Assign entries to blocks by the hashes in ``partition_keys``, packing ``fields`` into one record per block or relay."""
        block_ids = partition_keys % self.n_blocks
        if self.n_relays:
            return _pack_record_batch(
                block_ids % self.n_relays, are_sizes, fields | {"onward": block_ids}
            )
        return _pack_record_batch(block_ids, are_sizes, fields)

    def schema(self, *fields: str) -> str:
        """Return the DDL schema of the batches that ``deal`` produces for these fields."""
        packed_fields = (*fields, "onward") if self.n_relays else fields
        return ", ".join(
            (
                "block int",
                "are_sizes boolean",
                *(f"{name} binary" for name in packed_fields),
            )
        )

    def by_block(self, packed_df: DataFrame) -> GroupedData:
        if self.n_relays:
            packed_df = packed_df.repartitionById(self.n_relays, "block").mapInArrow(
                _merge_relay_batches, packed_df.drop("onward").schema
            )
        return packed_df.repartitionById(
            min(self.n_blocks, self.max_tasks), "block"
        ).groupBy("block")


def build_incidence_rows(
    texts_df: DataFrame,
    shingle_size: int,
    layout: BlockLayout,
    postprocess: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Build one matrix row per row of ``texts_df``, which must have a ``text`` and a unique, non-null ``doc_id``.

    ``size`` is the document's distinct shingle count. ``columns`` lists the merged columns it shares with other
    documents, rarest first and ordered consistently across rows, and ``weights`` holds the shingle count of each.
    ``postprocess`` maps each row block to rows of ``schema`` in the task that built it, avoiding a second Python worker.
    """

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, doc_indices, shingles in _shingle_batches(batches, shingle_size):
            partition_keys = np.where(
                layout.hot_frequency(shingles) > 0,
                hash_integers(doc_ids)[doc_indices],
                shingles,
            )
            yield layout.deal(partition_keys, doc=doc_ids[doc_indices], value=shingles)
            yield layout.deal(
                hash_integers(doc_ids),
                are_sizes=True,
                doc=doc_ids,
                value=np.bincount(doc_indices, minlength=len(doc_ids)),
            )

    def merge_and_partition_cells(block: pa.Table) -> pa.Table:
        sizes = block.filter(block["are_sizes"])
        entries = block.filter(pc.invert(block["are_sizes"]))
        cells = _merge_columns(
            from_blobs(entries["doc"]), from_blobs(entries["value"]), layout
        )
        doc_ids = from_blobs(sizes["doc"])
        size_cells = (
            doc_ids,
            np.zeros_like(doc_ids),
            np.full_like(doc_ids, _SIZE_CELL),
            from_blobs(sizes["value"]),
        )
        doc, column, frequency, weight = map(np.concatenate, zip(cells, size_cells))
        return pa.table(
            layout.deal(
                hash_integers(doc),
                doc=doc,
                column=column,
                frequency=frequency,
                weight=weight,
            )
        )

    entries_df = texts_df.mapInArrow(partition_entries, layout.schema("doc", "value"))
    cells_df = layout.by_block(entries_df).applyInArrow(
        merge_and_partition_cells, layout.schema("doc", "column", "frequency", "weight")
    )
    return layout.by_block(cells_df).applyInArrow(
        lambda block: postprocess(_aggregate_row_block(block)), schema
    )


def plan_layout(texts_df: DataFrame, shingle_size: int) -> BlockLayout:
    """Choose the block count and detect hot shingles from a small sample."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, shingles in _shingle_batches(batches, shingle_size):
            yield pa.record_batch(
                list(np.unique(shingles, return_counts=True)), ["shingle", "n"]
            )

    counts_df = texts_df.sample(_SAMPLE_FRACTION, seed=0).mapInArrow(
        count_shingles, "shingle long, n long"
    )
    # The rollup adds a grand total row with a null shingle.
    frequent_df = (
        counts_df.rollup("shingle")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= _HOT_SAMPLE_THRESHOLD)
    )
    top_counts = frequent_df.orderBy(F.desc("n")).limit(_MAX_HOT_SHINGLES + 1).toArrow()
    n_entries = top_counts["n"].to_numpy().max(initial=0) / _SAMPLE_FRACTION
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(n_partitions, math.ceil(n_entries / ENTRIES_PER_BLOCK))
    hot_shingles = top_counts.drop_null().sort_by("shingle")
    return BlockLayout(
        n_blocks,
        hot_shingles["shingle"].to_numpy(),
        (hot_shingles["n"].to_numpy() / _SAMPLE_FRACTION).astype(np.int64),
        n_relays=_N_RELAYS if n_blocks > _MAX_DIRECT_BLOCKS else 0,
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as parallel arrays of text indices and 64-bit shingle hashes."""
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    ).view(np.int64)
    hashes, n_remaining = words.windows(word_hashes, shingle_size)
    is_shingle = (n_remaining >= shingle_size) | (
        n_remaining == words.counts[words.owners]
    )
    doc_indices = words.owners[is_shingle]
    shingles = hash_integers(hashes[is_shingle])
    dedup_keys = shingles + doc_indices
    order = np.argsort(dedup_keys)
    is_first = np.zeros(len(order), bool)
    is_first[order[find_runs(dedup_keys[order])[0]]] = True
    return doc_indices[is_first], shingles[is_first]


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            yield batch["doc_id"][chunk].to_numpy(), *shingle_sets(
                batch["text"][chunk], shingle_size
            )


def _pack_record_batch(
    block_ids: np.ndarray, are_sizes: bool, fields: dict[str, np.ndarray]
) -> pa.RecordBatch:
    sorted_keys = np.sort(block_ids << 32 | np.arange(len(block_ids)))
    block_ids = sorted_keys >> 32
    order = sorted_keys & 0xFFFFFFFF
    starts, lengths = find_runs(block_ids)
    key_columns = {
        "block": pa.array(block_ids[starts], pa.int32()),
        "are_sizes": pa.repeat(are_sizes, len(starts)),
    }
    return pa.record_batch(
        key_columns
        | {name: to_blobs(values[order], lengths) for name, values in fields.items()}
    )


def _merge_relay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repack entries by destination block. A relay serves few blocks, so many small records merge into a few large ones."""
    for batch in batches:
        for are_sizes in (False, True):
            records = batch.filter(
                pc.equal(batch["are_sizes"], are_sizes)
            ).drop_columns(["block", "are_sizes"])
            fields = {name: from_blobs(records[name]) for name in records.column_names}
            block_ids = fields.pop("onward")
            yield _pack_record_batch(block_ids, are_sizes, fields)


def _merge_columns(
    doc_ids: np.ndarray, shingles: np.ndarray, layout: BlockLayout
) -> tuple[np.ndarray, ...]:
    """Merge identical columns in a block and return the document, column, frequency and weight of the remaining cells.

    A merged column's id is a hash of its document set, so the same set gets the same id in every block.
    """
    order = np.argsort(shingles)
    doc_ids = doc_ids[order]
    shingles = shingles[order]
    starts, lengths = find_runs(shingles)
    hot_frequencies = layout.hot_frequency(shingles[starts])
    is_shared = (lengths > 1) | (hot_frequencies > 0)
    column_ids = np.where(
        hot_frequencies > 0,
        shingles[starts],
        np.add.reduceat(hash_integers(doc_ids), starts),
    )[is_shared]
    columns, first_indices, weights = np.unique(
        column_ids, return_index=True, return_counts=True
    )
    starts, lengths, hot_frequencies = (
        values[is_shared][first_indices]
        for values in (starts, lengths, hot_frequencies)
    )
    column_fields = (
        columns,
        np.where(hot_frequencies > 0, hot_frequencies, lengths),
        weights,
    )
    cell_doc_ids = doc_ids[np.repeat(starts, lengths) + positions_within_runs(lengths)]
    return cell_doc_ids, *(np.repeat(values, lengths) for values in column_fields)


def _aggregate_row_block(block: pa.Table) -> pa.Table:
    """Sum the weights that the column blocks sent to one row block. A document's size cell sorts before its columns."""
    doc, column, frequency, weight = (
        from_blobs(block[name]) for name in ("doc", "column", "frequency", "weight")
    )
    order = np.lexsort((column, frequency, doc))
    starts, _ = find_runs(doc[order], frequency[order], column[order])
    first_indices = order[starts]
    weight = np.add.reduceat(weight[order], starts)
    is_size = frequency[first_indices] == _SIZE_CELL
    offsets = pa.array(run_offsets(find_runs(doc[first_indices])[1] - 1), pa.int32())
    return pa.table(
        {
            "doc_id": doc[first_indices][is_size],
            "size": weight[is_size],
            "columns": pa.ListArray.from_arrays(
                offsets, column[first_indices][~is_size]
            ),
            "weights": pa.ListArray.from_arrays(offsets, weight[~is_size]),
        }
    )
