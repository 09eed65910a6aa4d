"""Shard documents with extendible hashing: a document's hash prefix determines its shard.

All documents start in one bucket. Only buckets over the byte limit are split on the next hash bit, until every
shard fits. As a result, shards are well shuffled, the directory alone is enough to look up a document's shard, and
adding documents moves existing ones only when their shard splits. Only built-in Spark functions are used.

A document's size is the UTF-8 byte length of its text, or 0 for null or empty text. The hash covers both id and
text, which distributes duplicate texts with different ids as well as different texts with the same or a null id.
A single very long text, or rows with identical id and text, cannot be split: if they exceed the limit they get a
dedicated shard flagged as ``oversized``. Empty input produces no shards. Other columns are written unchanged,
regardless of their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.llm.corpus import doc_id_column, text_column, unique_column_name
from latewatch.operators.frames import union_all
from latewatch.sources.scratch import materialize

SHARD_BYTES = 64 << 20

_HASH_BITS = 62
# Extra hash bits evaluated in a pass, beyond the depth estimated from the data size.
_LOOKAHEAD_BITS = 6
# A directory with 2^22 slots is about 200 MB. Larger directories use a shuffle join instead of a broadcast.
_MAX_BROADCAST_DEPTH = 22


@dataclass(frozen=True)
class ShardDirectory:
    """Shard metadata and the global depth, which is the number of leading hash bits used for lookups.

    Each row of ``shards`` has a local ``depth``, the hash ``prefix`` of that length shared by its documents,
    ``n_docs``, ``n_bytes`` and ``oversized``. ``shard_id`` is the prefix with a 1 bit prepended, which makes it
    unique across depths.
    """

    shards: DataFrame
    depth: int

    def assign(self, docs: DataFrame, shard_col: str) -> DataFrame:
        """Add each document's ``shard_id`` as ``shard_col``. The directory must have been built from ``docs``."""
        slots = self._slots()
        doc_hash = document_hash(docs)
        in_shard = _leading_bits(doc_hash, slots["depth"]) == slots["prefix"]
        matched = docs.join(
            slots,
            (_leading_bits(doc_hash, F.lit(self.depth)) == slots["slot"]) & in_shard,
        )
        return matched.select(docs["*"], slots["shard_id"].alias(shard_col))

    def _slots(self) -> DataFrame:
        """Map slots to shards. A shard shallower than the directory spans several slots; deeper shards share one."""
        depth_diff = f"{self.depth} - depth"
        first_slot = f"if({depth_diff} >= 0, shiftleft(prefix, {depth_diff}), shiftright(prefix, -({depth_diff})))"
        slot_expr = f"explode(sequence({first_slot}, {first_slot} + shiftleft(1L, greatest({depth_diff}, 0)) - 1)) AS slot"
        slots = self.shards.selectExpr("shard_id", "depth", "prefix", slot_expr)
        return F.broadcast(slots) if self.depth <= _MAX_BROADCAST_DEPTH else slots


def build_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> ShardDirectory:
    """Build the shard directory by splitting buckets until each holds at most ``max_bytes``.

    Each pass over the hashes and sizes resolves several bits. Further passes are rarely needed, and only process
    rows in buckets that are still too large.
    """
    if max_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    df = materialize(
        docs.select(document_hash(docs).alias("hash"), document_bytes(docs))
    )
    expected_depth = (
        (df.agg(F.sum("n_bytes")).first()[0] or 0) // max_bytes
    ).bit_length()
    leaf_buckets = []
    min_depth = 0
    max_depth = min(expected_depth + _LOOKAHEAD_BITS, _HASH_BITS)
    while True:
        buckets = materialize(_compute_buckets(df, min_depth, max_depth, max_bytes))
        leaf_buckets.append(buckets.filter("NOT splits"))
        pending = buckets.filter(
            F.col("splits") & (F.col("depth") == max_depth)
        ).select("prefix")
        if pending.isEmpty():
            break
        df = materialize(
            df.join(
                pending,
                _leading_bits("hash", F.lit(max_depth)) == F.col("prefix"),
                "left_semi",
            )
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + 2 * _LOOKAHEAD_BITS, _HASH_BITS)
    shard_id = "shiftleft(1L, depth) + prefix AS shard_id"
    oversized = f"n_bytes > {max_bytes} AS oversized"
    shards = union_all(leaf_buckets).selectExpr(
        shard_id, "depth", "prefix", "n_docs", "n_bytes", oversized
    )
    return ShardDirectory(shards, expected_depth)


def write_shards(docs: DataFrame, directory: ShardDirectory, path: str) -> DataFrame:
    """Write ``docs`` to a new ``path``, partitioned by shard with one Parquet file each, and read them back.

    The last column is the partition column: ``shard_id``, with underscores added if that name is taken in ``docs``.
    """
    shard_col = unique_column_name(docs, "shard_id")
    assigned = directory.assign(docs, shard_col)
    # Nearly all shards are at the directory's depth or one deeper. Their ids fall in a contiguous range of this size,
    # so partitioning by id gives each its own task, whereas hash partitioning would cause collisions and skew.
    n_partitions = 3 << directory.depth
    partitioned = assigned.repartitionById(
        n_partitions, F.pmod(shard_col, n_partitions).cast("int")
    )
    partitioned.write.partitionBy(shard_col).parquet(f"{path}/shards")
    directory.shards.write.parquet(f"{path}/directory")
    return docs.sparkSession.read.schema(assigned.schema).parquet(f"{path}/shards")


def document_hash(docs: DataFrame) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(doc_id_column(docs), text_column(docs)), 64 - _HASH_BITS
    )


def document_bytes(docs: DataFrame) -> Column:
    return F.octet_length(text_column(docs)).cast("long").alias("n_bytes")


def _leading_bits(hash_col: Column | str, depth: Column) -> Column:
    return F.call_function("shiftright", hash_col, _HASH_BITS - depth)


def _compute_buckets(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets that splitting produces in the depth range. ``splits`` flags those that split further."""
    deepest_buckets = df.groupBy(_leading_bits("hash", F.lit(max_depth))).agg(
        F.count("*").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    exploded = deepest_buckets.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    aggs = {
        "n_bytes": F.sum("n_bytes"),
        "lowest": F.min("lowest"),
        "highest": F.max("highest"),
    }
    buckets = exploded.groupBy(
        "depth", _leading_bits("lowest", F.col("depth")).alias("prefix")
    ).agg(
        F.sum("n_docs").alias("n_docs"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )

    def should_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash != max_hash)

    # Aggregating two siblings gives their parent. If it splits, so do all its ancestors, which are at least as large.
    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    exists = (F.col("depth") == 0) | should_split(
        *(agg.over(sibling_window) for agg in aggs.values())
    )
    flagged = buckets.withColumns(
        {"splits": should_split(*map(F.col, aggs)), "exists": exists}
    )
    return flagged.filter(F.col("exists")).select(
        "depth", "prefix", "n_docs", "n_bytes", "splits"
    )
