"""Tests that the Jaccard join matches a brute-force pairwise comparison regardless of partitioning."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from latewatch.llm import jaccard_join as product
from latewatch.llm import jobs
from latewatch.llm.components import connected_components
from latewatch.llm.corpus import deduplicate_by_id
from latewatch.llm.incidence import BlockLayout, plan_layout, shingle_sets
from latewatch.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.comparing import assert_same_rows, count_shuffled_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    read_input_table,
    table,
    with_clashing_columns,
    generate_words,
)


def make_overlapping_corpus() -> dict[int, str]:
    """Build a corpus of overlapping texts, keyed by document ID.

    Includes exact duplicates, near-duplicates above and below the similarity threshold,
    a transitive chain, texts contained in other texts, and shared passages.
    """
    rng, texts = random.Random(5), []
    for cluster in range(12):
        original = generate_words(rng.choice([6, 20, 60, 150]), cluster)
        for variant in range(rng.choice([2, 5, 40])):
            edited = original[: rng.randint(len(original) * 4 // 5, len(original))]
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = rng.choice(
                    ["changed", f"own{variant}"]
                )
            texts.append(edited)
    texts += [
        generate_words(400, "chain")[start : start + 60] for start in range(0, 300, 6)
    ]
    texts += [
        generate_words(80, "passage") + generate_words(suffix_length, suffix_length)
        for suffix_length in range(40)
    ]
    texts += [rng.choices("ab", k=rng.randint(1, 40)) for _ in range(120)]
    doc_ids = rng.sample(range(-500, 10**12), len(texts))
    return {
        doc_id: rng.choice([" ", "\n\t"]).join(text)
        for doc_id, text in zip(doc_ids, texts)
    }


def test_groups_match_brute_force_on_sample_corpus(spark, medium_data):
    expected = brute_force.jaccard_groups(
        {doc["doc_id"]: doc["text"] for doc in read_input_table(medium_data)}
    )
    assert any(doc_id != component_id for doc_id, _, component_id, _ in expected)
    assert_same_rows(jobs.near_duplicate_groups(spark, medium_data).collect(), expected)


@pytest.mark.parametrize(
    "threshold, size, rows_per_block", [("0.75", 5, 1024), ("0.4", 3, 8), ("1", 2, 3)]
)
def test_links_match_brute_force(spark, threshold, size, rows_per_block):
    texts = make_overlapping_corpus()
    groups_df = jaccard_join(
        create_documents_df(spark, texts),
        float(threshold),
        size,
        rows_per_block=rows_per_block,
    )
    assert_same_rows(
        groups_df.collect(), brute_force.jaccard_groups(texts, threshold, size)
    )


@pytest.mark.parametrize("threshold, size", [("0.75", 5), ("0.5", 3)])
def test_disabling_link_counts_preserves_components(spark, threshold, size):
    texts = make_overlapping_corpus()
    groups_df = jaccard_join(
        create_documents_df(spark, texts),
        float(threshold),
        size,
        count_links=False,
        rows_per_block=3,
    )
    assert_same_rows(
        groups_df.collect(),
        [row[:3] for row in brute_force.jaccard_groups(texts, threshold, size)],
    )


def test_large_near_duplicate_cluster_needs_few_tiles_per_block(spark, monkeypatch):
    rng, texts = random.Random(2), {}
    for doc_id in range(3000):
        edited = generate_words(200, "template")
        for pos in rng.sample(range(200), 2):
            edited[pos] = f"own{doc_id}"
        texts[doc_id] = " ".join(edited)
    row_counts = []
    original_product = product._product

    def product_spy(operands_df, bound):
        row_counts.append(operands_df.count())
        return original_product(operands_df, bound)

    monkeypatch.setattr(product, "_product", product_spy)
    groups = jaccard_join(
        create_documents_df(spark, texts), count_links=False, rows_per_block=50
    ).collect()
    assert {row.component_id for row in groups} == {0} and sum(row_counts) < 6 * len(
        texts
    )


@pytest.mark.parametrize(
    "routes", [{}, {"n_relays": 2, "max_tasks": 3}], ids=["direct", "relayed"]
)
def test_hot_shingles_and_small_blocks_do_not_affect_results(strained, routes):
    texts = make_overlapping_corpus()
    hot_shingles = np.unique(shingle_sets(pa.array(texts.values()), 5)[1])[::3]
    layout = BlockLayout(
        7,
        hot_shingles,
        np.random.default_rng(1).integers(1, 50, len(hot_shingles)),
        **routes,
    )
    groups_df = jaccard_join(
        create_documents_df(strained, texts), rows_per_block=4, layout=layout
    )
    assert_same_rows(groups_df.collect(), brute_force.jaccard_groups(texts))


@pytest.mark.parametrize("n_relays, n_cells", [(0, 50 * 100), (10, 100)])
def test_relays_merge_cells_when_chunks_have_one_entry_per_block(
    spark, n_relays, n_cells
):
    layout = BlockLayout(100, np.arange(0), np.arange(0), n_relays, max_tasks=4)

    def partition_chunks(batches):
        return (
            layout.deal(np.arange(100), doc=np.arange(100))
            for batch in batches
            for _ in range(len(batch))
        )

    cells_df = spark.range(0, 50, 1, 2).mapInArrow(
        partition_chunks, layout.schema("doc")
    )
    cells_per_block = dict(layout.by_block(cells_df).count().collect())
    assert (sorted(cells_per_block), sum(cells_per_block.values())) == (
        list(range(100)),
        n_cells,
    )


def test_detects_hot_shingle_shared_by_one_third_of_documents(spark):
    text_col = F.expr(
        "if(id % 3 = 0, 'the same five words here', concat('text number ', id))"
    )
    layout = plan_layout(
        spark.range(30_000).select(F.col("id").alias("doc_id"), text_col.alias("text")),
        5,
    )
    assert (
        layout.hot.tolist()
        == shingle_sets(pa.array(["The same five words here"]), 5)[1].tolist()
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    base_words = generate_words(12, "eight shingles")
    boundary_cases = {
        1: base_words,
        2: base_words[:10],
        3: generate_words(12, "other"),
        4: generate_words(12, "other")[:9],
        5: ["One"],
        6: ["ÉCOLE"],
    }
    rows = [
        *((doc_id, " ".join(text)) for doc_id, text in boundary_cases.items()),
        (7, "école"),
        (8, ""),
        *make_edge_case_rows(),
    ]
    groups = jaccard_join(
        with_clashing_columns(create_documents_df(spark, rows))
    ).collect()
    max_text_by_id = dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    assert_same_rows(groups, brute_force.jaccard_groups(max_text_by_id))
    assert {
        row.doc_id: row.component_id for row in groups if row.doc_id != row.component_id
    } == {2: 1, 904: 5}


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = with_clashing_columns(
        create_documents_df(
            spark, [*make_edge_case_rows(), (5, "ONE"), (999, "la " * 40)]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        0,
        0,
        5,
        901,
        902,
        903,
        *range(905, 911),
    ]


@pytest.mark.parametrize("session, most_shuffled", [("spark", 2), ("strained", 501)])
def test_deduplicate_by_id_shuffles_only_duplicates_when_ids_can_be_broadcast(
    request, session, most_shuffled
):
    texts = dict.fromkeys(range(500), "first")
    deduplicated_df = deduplicate_by_id(
        create_documents_df(
            request.getfixturevalue(session),
            [*texts.items(), (7, "last"), (None, "no id")],
        )
    )
    assert_same_rows(deduplicated_df.collect(), (texts | {7: "last"}).items())
    assert count_shuffled_rows(deduplicated_df) <= most_shuffled


def test_empty_input_returns_no_groups(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


def test_connected_components_on_long_random_path_and_star_graph(spark):
    path = random.Random(1).sample(range(300), 40)
    edges = [*zip(path, path[1:]), *((2000, leaf) for leaf in range(1000, 1100))]
    components_df = connected_components(
        table(spark, [*edges, (7000, 7000), (None, 1)], "a long, b long")
    )
    expected_roots = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(components_df.collect()) == {
        node: root for node, root in expected_roots.items() if node != root
    }
