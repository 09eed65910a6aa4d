"""Exact Jaccard similarity self-join on word shingles, implemented as a blocked sparse matrix product.

Multiplying the document-by-shingle matrix by its transpose gives the overlap of every document pair. Two documents
are linked if their similarity meets the threshold. Set sizes determine the minimum overlap for a link, which allows
pruning at three stages:

1. Documents with too little overlap with the rest of the corpus are excluded from the product.
2. Prefix filtering: linked documents must share a column in their prefixes (their rarest columns). Rows are assigned
   to bounded-size blocks, and for each block pair only the rows with overlapping prefixes are multiplied.
3. Within each tile (block pair), overlaps below the minimum for the two set sizes are discarded.

Equivalent documents, such as exact duplicates, are multiplied once. A tile emits at most one row per document, never
one per pair.

Each document is represented by its set of distinct ``shingle_words``-word shingles, split on ASCII whitespace with
A-Z lowercased. A shorter text yields a single shingle. A null or blank text has no shingles and no links. Texts are
never truncated. Shingles are compared by 64-bit hash. Rows are deduplicated by ``doc_id``, keeping the text that
sorts last; rows with a null id cannot be referenced by a link and are excluded. Empty input produces empty output,
and other columns are ignored.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.llm.arrays import hash_integers, run_offsets
from latewatch.llm.components import connected_components
from latewatch.llm.corpus import doc_id_column, deduplicate_by_id, text_column
from latewatch.llm.incidence import (
    ROW_SCHEMA,
    BlockLayout,
    build_incidence_rows,
    plan_layout,
)
from latewatch.operators.frames import union_all
from latewatch.sources.scratch import materialize

ROWS_PER_BLOCK = 1024
# When sizing blocks, this many cells count as one additional row.
_CELLS_PER_ROW = 512
_COLUMNS_PER_SLAB = 2048
_BOUNDS = ("long_prefix", "short_prefix", "neighbourhood")


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = True,
    rows_per_block: int = ROWS_PER_BLOCK,
    layout: BlockLayout | None = None,
) -> DataFrame:
    """Link documents with a similarity of at least ``threshold`` and return one row per document.

    ``n_shingles`` is the shingle set size, ``component_id`` is the smallest ``doc_id`` in the document's connected
    component, and ``n_links`` is the number of directly linked documents. Counting links requires computing every tile
    of a large near-duplicate cluster. With ``count_links=False``, the same components are found from only a few tiles.
    ``rows_per_block`` and ``layout`` only affect how the work is partitioned, not the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    bound = Fraction(threshold).limit_denominator(10_000)
    docs = deduplicate_by_id(docs.select(doc_id_column(docs), text_column(docs)))
    layout = layout or plan_layout(docs, shingle_words)
    schema = ", ".join((ROW_SCHEMA, *(f"{name} long" for name in _BOUNDS)))
    rows = build_incidence_rows(
        docs, shingle_words, layout, partial(_with_prefix_lengths, bound=bound), schema
    )
    rows = materialize(_with_equivalence_keys(rows))
    candidates = rows.filter("twins IS NOT NULL")
    representatives = _select_representatives(candidates)
    blocked = _assign_blocks(representatives, "neighbourhood", rows_per_block)
    grouped, known_links = (
        (_split_groups_by_block(blocked), [])
        if count_links
        else _connect_dense_neighbourhoods(blocked, rows_per_block, bound)
    )
    links = union_all(
        [*known_links, _product(_replicate_to_candidate_blocks(grouped), bound)]
    )
    equivalence_classes = (
        representatives.select(F.col("doc_id").alias("node"), "twins", "copies")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(connected_components(links.select("node", "root")), "node", "left")
        .selectExpr(
            "twins",
            "coalesce(component, node) AS component_id",
            "coalesce(n_links, 0) + copies - 1 AS n",
        )
    )
    candidate_components = candidates.join(equivalence_classes, "twins").selectExpr(
        "doc_id", "size", "component_id", "n"
    )
    singletons = rows.filter("twins IS NULL").selectExpr(
        "doc_id", "size", "doc_id AS component_id", "0L AS n"
    )
    components = candidate_components.union(singletons).toDF(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each component, plus all rows with a null id. All columns are preserved."""
    unique_docs = deduplicate_by_id(docs)
    components = jaccard_join(unique_docs, threshold, shingle_words, count_links=False)
    duplicate_ids = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    deduplicated = unique_docs.join(
        duplicate_ids,
        doc_id_column(unique_docs) == duplicate_ids["doc_id"],
        "left_anti",
    )
    return deduplicated.union(docs.filter(docs["doc_id"].isNull()))


def _with_equivalence_keys(rows: DataFrame) -> DataFrame:
    """Add the equivalence key ``twins`` to candidate rows, and null out ``columns`` and ``weights`` for the rest.

    Rows with the same size and columns have the same similarity to every other row. They share a key if they also
    link to each other, which is the case when their short prefix is non-empty.
    """
    is_candidate = F.col("long_prefix") > 0
    equivalence_key = F.when(
        F.col("short_prefix") > 0, F.md5(F.to_json(F.struct("size", "columns")))
    )
    masked_columns = {
        name: F.when(is_candidate, F.col(name)) for name in ("columns", "weights")
    }
    return rows.withColumns(
        {
            "twins": equivalence_key.when(is_candidate, F.col("doc_id").cast("string")),
            **masked_columns,
        }
    )


def _with_prefix_lengths(rows: pa.Table, bound: Fraction) -> pa.Table:
    """Add prefix lengths: the number of leading columns that could be the first one shared with a matching row.

    The overlap is at most the suffix weight from that column. For threshold ``t``, any match needs an overlap of
    ``t * size`` (the long prefix), and a match of equal or larger size needs ``2t / (1 + t) * size`` (the short prefix).
    Also adds ``neighbourhood``, a weighted MinHash of the most frequent columns, which similar rows tend to share.
    """
    sizes, columns, weights = rows["size"].to_numpy(), *(
        rows[name].combine_chunks() for name in ("columns", "weights")
    )
    row_indices = weights.value_parent_indices().to_numpy()
    cell_weights = weights.flatten().to_numpy()
    column_ids = columns.flatten().to_numpy()
    row_offsets = run_offsets(weights.value_lengths().to_numpy())
    cumulative_weights = run_offsets(cell_weights)
    suffix_weights = (
        cumulative_weights[row_offsets[1:]][row_indices] - cumulative_weights[:-1]
    )
    scaled_min_overlap = bound.numerator * sizes[row_indices]
    in_long_prefix = suffix_weights * bound.denominator >= scaled_min_overlap
    in_short_prefix = (
        suffix_weights * (bound.numerator + bound.denominator) >= 2 * scaled_min_overlap
    )

    weight_beyond_prefix = np.clip(
        scaled_min_overlap / bound.denominator - (suffix_weights - cell_weights),
        1e-9,
        cell_weights,
    )
    minhash_values = (
        -np.log((hash_integers(column_ids) % 2**52 + 1) / 2**52) / weight_beyond_prefix
    )
    neighbourhoods = np.append(
        column_ids[np.lexsort((minhash_values, row_indices))], 0
    )[row_offsets[:-1]]
    prefix_lengths = [
        np.bincount(row_indices[mask], minlength=len(sizes))
        for mask in (in_long_prefix, in_short_prefix)
    ]
    return pa.table(
        [*rows.columns, *prefix_lengths, neighbourhoods], [*rows.column_names, *_BOUNDS]
    )


def _select_representatives(candidates: DataFrame) -> DataFrame:
    """Return one row per equivalence class, with its smallest id and its row count as ``copies``."""
    equivalence_classes = candidates.groupBy(
        "twins", "size", "columns", "weights", *_BOUNDS
    )
    return materialize(
        equivalence_classes.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )


def _assign_blocks(rows: DataFrame, key: str, rows_per_block: int) -> DataFrame:
    """Set ``group`` to ``key`` and hash-partition each group into ``n_parts`` blocks of bounded size."""
    load = F.sum(1 + F.size("columns") / _CELLS_PER_ROW)
    skewed_keys = (
        rows.groupBy(key)
        .agg(F.ceil(load / rows_per_block).alias("n_parts"))
        .filter("n_parts > 1")
    )
    with_part_counts = rows.join(materialize(skewed_keys), key, "left").fillna(
        1, "n_parts"
    )
    return with_part_counts.withColumns(
        {"group": F.col(key), "part": F.pmod(F.xxhash64("doc_id"), "n_parts")}
    )


def _split_groups_by_block(blocked: DataFrame) -> DataFrame:
    """Make each block its own group, marked as not known to be connected."""
    single_block_columns = {
        "part": F.expr("0L"),
        "n_parts": F.expr("1L"),
        "is_connected": F.lit(False),
    }
    return blocked.withColumns(
        {"group": F.xxhash64("group", "part"), **single_block_columns}
    )


def _connect_dense_neighbourhoods(
    blocked: DataFrame, rows_per_block: int, bound: Fraction
) -> tuple[DataFrame, list[DataFrame]]:
    """Find components in dense neighbourhoods from a few tiles, and return the regrouped rows and the links found.

    Blocks are multiplied along the edges of a binary tree, then one block of each component is multiplied with its
    candidate blocks. This connects a large near-duplicate cluster at a cost linear in its size, and rows within a
    connected group do not need to be compared again.
    """
    dense_rows = blocked.filter("n_parts > 1")
    if dense_rows.isEmpty():
        return _split_groups_by_block(blocked), []
    tree_neighbours = (
        "array(if(part > 0, (part - 1) DIV 2, NULL), 2 * part + 1, 2 * part + 2)"
    )
    sides = dense_rows.selectExpr(
        "*", "group AS partner", f"explode({tree_neighbours}) AS partner_part"
    )
    links = [_product(sides.filter("partner_part < n_parts"), bound)]
    first_parts = (
        _regroup_by_component(blocked, links, rows_per_block)
        .filter("part = 0")
        .withColumn("n_parts", F.expr("1L"))
    )
    links.append(
        _product(
            _replicate_to_candidate_blocks(
                first_parts, "one.is_connected OR other.is_connected"
            ),
            bound,
        )
    )
    return _regroup_by_component(blocked, links, rows_per_block), links


def _regroup_by_component(
    blocked: DataFrame, links: list[DataFrame], rows_per_block: int
) -> DataFrame:
    """Group the rows in ``links`` by connected component, and the remaining rows by block."""
    components = connected_components(union_all(links).select("node", "root"))
    members = materialize(
        components.union(components.select("component", "component").distinct())
    ).toDF("doc_id", "crowd")
    connected_rows = _assign_blocks(
        blocked.drop("n_parts").join(members, "doc_id"), "crowd", rows_per_block
    )
    unmatched_rows = _split_groups_by_block(
        blocked.join(members, "doc_id", "left_anti")
    )
    return materialize(
        unmatched_rows.unionByName(
            connected_rows.drop("crowd").withColumn("is_connected", F.lit(True))
        )
    )


def _replicate_to_candidate_blocks(
    grouped: DataFrame, pair_filter: str = "true"
) -> DataFrame:
    """Replicate each row once per block (``partner``, ``partner_part``) in which it could find a new link.

    The first column shared by two linked rows is in both long prefixes and in the smaller row's short prefix.
    Only group pairs (``one``, ``other``) that satisfy the SQL predicate ``pair_filter`` are considered.
    """
    prefix = F.slice("columns", 1, F.col("long_prefix").cast("int"))
    prefix_index = grouped.select("*", F.posexplode(prefix).alias("place", "column"))
    prefix_index = prefix_index.groupBy(
        "column", F.struct("group", "n_parts", "is_connected").alias("one")
    ).agg(
        F.bool_or(F.col("place") < F.col("short_prefix")).alias("in_short"),
        F.count("*").alias("n_rows"),
    )
    candidate_pairs = (
        prefix_index.filter("in_short")
        .join(prefix_index.selectExpr("column", "one AS other"), "column")
        .filter(pair_filter)
    )
    symmetric_pairs = candidate_pairs.filter(
        "one != other OR (n_rows > 1 AND NOT one.is_connected)"
    ).selectExpr(
        "column", "stack(2, one.group, other, other.group, one) AS (own, other)"
    )
    partners = symmetric_pairs.groupBy("own", "other").agg(
        F.collect_set("column").alias("met")
    )
    sides = grouped.join(
        partners, (F.col("group") == F.col("own")) & F.arrays_overlap(prefix, "met")
    )
    return sides.selectExpr(
        "*",
        "other.group AS partner",
        "explode(sequence(0, other.n_parts - 1)) AS partner_part",
    )


def _product(sides: DataFrame, bound: Fraction) -> DataFrame:
    """Compute the matrix product for each (block, partner block) tile. See ``_compute_tile_links`` for the output."""

    def multiply_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile, *(block.as_py() for block in key), bound)

    block_ids = (F.xxhash64("group", "part"), F.xxhash64("partner", "partner_part"))
    tile_key = (
        F.least(*block_ids).alias("left_block"),
        F.greatest(*block_ids).alias("right_block"),
    )
    rows = sides.select(
        *tile_key,
        block_ids[0].alias("block"),
        "doc_id",
        "copies",
        "size",
        "columns",
        "weights",
    )
    tiles = rows.groupBy("left_block", "right_block")
    return materialize(
        tiles.applyInArrow(multiply_tile, "node long, root long, n_links long")
    )


def _compute_tile_links(
    tile: pa.Table, left_block: int, right_block: int, bound: Fraction
) -> pa.Table:
    """Return each linked row's smallest reachable id within the tile and its number of linked documents."""
    ids, blocks, copies, sizes = (
        tile[name].to_numpy() for name in ("doc_id", "block", "copies", "size")
    )
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)
    overlaps = _compute_overlaps(
        tile["columns"].combine_chunks(), tile["weights"].combine_chunks(), left, right
    )
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    is_link = (overlaps * bound.denominator >= union_sizes * bound.numerator) & (
        left[:, None] != right
    )
    n_links = np.zeros(len(ids), np.int64)
    n_links[left], n_links[right] = is_link @ copies[right], copies[left] @ is_link

    roots, unvisited = ids.copy(), n_links > 0
    for start in np.argsort(ids):
        frontier = np.array([start] if unvisited[start] else [], np.intp)
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            is_neighbour = np.zeros(len(ids), bool)
            is_neighbour[right] = is_link[np.isin(left, frontier)].any(axis=0)
            is_neighbour[left] |= is_link[:, np.isin(right, frontier)].any(axis=1)
            frontier = np.flatnonzero(is_neighbour & unvisited)
    return pa.table({"node": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _compute_overlaps(
    columns: pa.Array, weights: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the overlap matrix of the ``left`` and ``right`` rows, accumulated over dense slabs of shared columns."""
    row_indices = columns.value_parent_indices().to_numpy()
    cell_weights = weights.flatten().to_numpy()
    _, column_indices, column_counts = np.unique(
        columns.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    slab_ids, slab_offsets = np.divmod(
        np.cumsum(column_counts > 1)[column_indices] - 1, _COLUMNS_PER_SLAB
    )
    slab_ids[column_counts[column_indices] == 1] = -1
    overlaps = np.zeros((len(left), len(right)))
    for slab_id in range(slab_ids.max() + 1):
        in_slab = slab_ids == slab_id
        slab = np.zeros((len(columns), slab_offsets[in_slab].max() + 1))
        slab[row_indices[in_slab], slab_offsets[in_slab]] = cell_weights[in_slab]
        overlaps += slab[left] @ np.sign(slab[right]).T
    return overlaps
