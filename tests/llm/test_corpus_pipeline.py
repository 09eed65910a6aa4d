"""End-to-end tests for the five-stage corpus pipeline. The credential and low-quality text are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from latewatch.sources.warehouse import Warehouse
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    table,
    with_clashing_columns,
    generate_words,
)

CLEAN_DOCS = {doc_id: generate_prose(100 + doc_id, doc_id) for doc_id in range(60)}
QUESTION = " ".join(generate_words(25, "question"))
INJECTED_DOCS = {
    100: " | ".join(generate_words(90, "junk")),
    101: CLEAN_DOCS[1],
    102: f"{CLEAN_DOCS[2]} with a new ending",
    103: f"{generate_prose(80, 'leak')} {QUESTION}",
    104: f"{generate_prose(300, 'secret')} password: Zq8vLm20",
}


def write_tables(spark, data_dir, rows) -> list[str]:
    docs_df = create_documents_df(spark, rows).withColumns(
        {"source": F.lit(None).cast("string"), "n_chars": F.length("text")}
    )
    with_clashing_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    table(spark, [(3, 1), (100, 0)], "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return with_clashing_columns(docs_df).columns


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    columns = write_tables(
        spark,
        tmp_path,
        [*CLEAN_DOCS.items(), *INJECTED_DOCS.items(), (105, None), (106, "too short")],
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        Warehouse(spark, f"{tmp_path}/out").read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == columns for df in stage_dfs)
    stage_rows = [{row.doc_id: row for row in df.collect()} for df in stage_dfs]
    assert [sorted(set(rows) ^ set(CLEAN_DOCS)) for rows in stage_rows] == [
        [101, 102, 103, 104],
        [103, 104],
        [104],
        [104],
    ]
    expected_docs = CLEAN_DOCS | {
        104: INJECTED_DOCS[104].replace("Zq8vLm20", "[REDACTED]")
    }
    assert {
        doc_id: (row.text, row.n_chars) for doc_id, row in stage_rows[-1].items()
    } == {doc_id: (text, len(text)) for doc_id, text in expected_docs.items()}
    assert sorted(row.doc_id for row in result_df.collect()) == sorted(expected_docs)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("quality_rules", 8),
        ("jaccard_join", 13),
        ("decontamination", 16),
        ("secret_scan", 16),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, n_rows):
    columns = write_tables(spark, tmp_path, make_edge_case_rows())
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)
    )
    assert result_df.columns == columns and len(result_df.collect()) == n_rows
