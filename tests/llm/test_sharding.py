"""Tests that extendible hashing splits exactly the oversized buckets and that shards round-trip unchanged."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from latewatch.llm import jobs
from latewatch.llm.sharding import (
    build_directory,
    document_bytes,
    document_hash,
    write_shards,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
    read_input_table,
    with_clashing_columns,
)

TEXTS = {doc_id: generate_prose(5 + doc_id % 90, doc_id) for doc_id in range(400)}


def compute_expected_shard_sizes(
    rows: list[tuple[int, int]], max_bytes: int, prefix: str = ""
) -> dict[int, int]:
    """Return the size in bytes of each shard, given rows of (62-bit hash, size)."""
    if (
        sum(size for _, size in rows) <= max_bytes
        or len({doc_hash for doc_hash, _ in rows}) == 1
    ):
        return {int(f"1{prefix}", 2): sum(size for _, size in rows)} if rows else {}
    zero_bit_rows, one_bit_rows = (
        [row for row in rows if f"{row[0]:062b}".startswith(prefix + bit)]
        for bit in "01"
    )
    return compute_expected_shard_sizes(
        zero_bit_rows, max_bytes, f"{prefix}0"
    ) | compute_expected_shard_sizes(one_bit_rows, max_bytes, f"{prefix}1")


def test_directory_matches_recursive_splitting_when_multiple_passes_are_needed(spark):
    docs_df = create_documents_df(
        spark, {doc_id: "x" * (60 + doc_id % 40) for doc_id in range(2000)}
    )
    directory = build_directory(docs_df, 100)
    shards = directory.shards.collect()
    expected = compute_expected_shard_sizes(
        docs_df.select(document_hash(docs_df), document_bytes(docs_df)).collect(), 100
    )
    assert {shard.shard_id: shard.n_bytes for shard in shards} == expected
    assert max(shard.depth for shard in shards) > directory.depth + 6
    assigned_df = directory.assign(docs_df, "shard")
    assert {row.shard: len(row.text) for row in assigned_df.collect()} == expected
    assert "Python" not in get_executed_plan(
        assigned_df
    ) and "SortMergeJoin" not in get_executed_plan(assigned_df)


def test_adding_documents_only_splits_existing_shards(spark):
    def get_shard_prefixes(n_docs: int) -> dict[int, str]:
        docs_df = create_documents_df(spark, list(TEXTS.items())[:n_docs])
        return {
            row.doc_id: bin(row.shard)
            for row in build_directory(docs_df, 9000).assign(docs_df, "shard").collect()
        }

    before = get_shard_prefixes(300)
    after = get_shard_prefixes(400)
    assert all(after[doc_id].startswith(prefix) for doc_id, prefix in before.items())
    assert 0 < sum(after[doc_id] == prefix for doc_id, prefix in before.items()) < 300


def test_edge_case_rows_round_trip(spark, tmp_path):
    docs_df = with_clashing_columns(
        create_documents_df(
            spark,
            [*TEXTS.items(), *make_edge_case_rows(), *[(77_000, "é" * 100)] * 200],
        )
    )
    directory = build_directory(docs_df, 30_000)
    stored_df = write_shards(docs_df, directory, str(tmp_path / "out"))
    assert stored_df.columns == [*docs_df.columns, "shard_id_"]
    rows = stored_df.collect()
    assert_same_rows([row[:-1] for row in rows], docs_df.collect())

    shards = spark.read.parquet(f"{tmp_path}/out/directory").collect()
    assert {shard.shard_id: shard.n_docs for shard in shards} == Counter(
        row[-1] for row in rows
    )
    assert len(list(Path(tmp_path, "out/shards").glob("*/*.parquet"))) == len(shards)
    oversized_ids = {shard.shard_id for shard in shards if shard.oversized}
    assert len(oversized_ids) == 3 and {
        row.doc_id for row in rows if row[-1] in oversized_ids
    } == {906, 907, 77_000}


def test_sample_corpus_shards_respect_size_limit(spark, medium_data):
    rows = jobs.document_shards(spark, medium_data, max_bytes=200_000).collect()
    doc_sizes = [
        (doc["doc_id"], len(doc["text"].encode()))
        for doc in read_input_table(medium_data)
    ]
    assert_same_rows([row[:2] for row in rows], doc_sizes)
    bytes_by_prefix = Counter()
    for row in rows:
        bytes_by_prefix[row.hash_prefix] += row.n_bytes
    assert all(
        row.shard_bytes == bytes_by_prefix[row.hash_prefix] <= 200_000 for row in rows
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    docs_df = create_documents_df(spark, [])
    directory = build_directory(docs_df)
    assert (
        directory.shards.collect()
        == write_shards(docs_df, directory, str(tmp_path / "out")).collect()
        == []
    )
