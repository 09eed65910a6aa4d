"""Document schema conventions and row selection helpers shared by all operators.

A documents table has an integer ``doc_id`` and a ``text`` column. Both are nullable, rows may be duplicated,
and additional columns with any name are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.operators.sizing import fits_broadcast
from latewatch.sources.scratch import materialize

_HASH_RANGE = 2**62


def doc_id_column(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("long").alias("doc_id")


def text_column(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text")


def row_key(docs: DataFrame) -> Column:
    """Build a key for joining results back to their source row, even if its id is null or shared with another text."""
    return F.struct(
        doc_id_column(docs), F.xxhash64(text_column(docs)).alias("text_hash")
    ).alias("row")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id and deduplicate by ``doc_id``, keeping the row whose text sorts last.

    Duplicates are detected from the ids alone. If those ids can be broadcast, only their rows' text is shuffled.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        row_num = unique_column_name(df, "place")
        window = Window.partitionBy("doc_id").orderBy(
            F.desc("text"), F.struct("*").cast("string")
        )
        return (
            df.withColumn(row_num, F.row_number().over(window))
            .filter(F.col(row_num) == 1)
            .drop(row_num)
        )

    docs = docs.filter(docs["doc_id"].isNotNull())
    duplicate_ids = materialize(
        docs.groupBy(doc_id_column(docs)).count().filter("count > 1").drop("count")
    )
    if duplicate_ids.isEmpty():
        return docs
    if not fits_broadcast(duplicate_ids):
        return deduplicate(docs)
    join_condition = doc_id_column(docs) == duplicate_ids["doc_id"]
    unique_docs, duplicate_docs = (
        docs.join(duplicate_ids, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_docs.union(deduplicate(duplicate_docs))


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Return a uniform sample of at most ``max_rows`` rows. The rows and their order are independent of partitioning."""
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 2)
    # Pre-filter so that each task does not emit a full sample of its own.
    fraction = min(1.0, (1.2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(row_hash < int(fraction * _HASH_RANGE))
        .orderBy(row_hash)
        .limit(max_rows)
    )


def get_valid_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents labelled 0 or 1, excluding those with conflicting labels."""
    labelled = labels.select(
        doc_id_column(labels), labels[label_column].cast("int").alias("label")
    )
    labelled = labelled.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_ranges = labelled.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")
