"""Helpers for running the reference SQL definitions in DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from latewatch import definitions

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each supplied table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_reference_query(data_dir: str | Path, name: str) -> list[dict]:
    """Run the SQL definition ``name`` against the tables in ``data_dir``."""
    return run_query(data_dir, f"SELECT * FROM ${{{name}}}")


def run_query(data_dir: str | Path, statement: str) -> list[dict]:
    """Run ``statement``, which may reference SQL definitions, against the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(definitions.expand_sql_references(statement))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_reference(
    actual_df: DataFrame, data_dir: str | Path, name: str
) -> None:
    """Assert that ``actual_df`` has the same columns, types and rows as the SQL definition ``name``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(definitions.sql(name))
        types = [str(data_type).lower() for data_type in expected.types]
        assert actual_df.dtypes == list(
            zip(
                expected.columns,
                (_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in types),
            )
        )
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def pairwise_auc(scored_rows: Sequence[tuple[int, float]]) -> float | None:
    """Compute the AUC of (label, probability) rows by comparing every late row with every on-time row."""
    late, on_time = (
        np.array([prob for label, prob in scored_rows if label == class_label])
        for class_label in (1, 0)
    )
    if not (len(late) and len(on_time)):
        return None
    return float(
        np.mean(
            [(prob > on_time).mean() + (prob == on_time).mean() / 2 for prob in late]
        )
    )


def count_scanned_rows(executed_df: DataFrame) -> int:
    """Return the number of rows read by Parquet scans when the DataFrame was executed."""
    return _sum_plan_metric(executed_df, "Scan parquet", "numOutputRows")


def count_shuffled_rows(executed_df: DataFrame) -> int:
    """Return the number of shuffle records written when the DataFrame was executed."""
    return _sum_plan_metric(executed_df, "Exchange", "shuffleRecordsWritten")


def _sum_plan_metric(executed_df: DataFrame, node_prefix: str, metric_name: str) -> int:
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName().startswith(node_prefix):
            total += node.metrics().apply(metric_name).value()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    exact_values = [0 if isinstance(value, float) else value for value in row]
    return repr(exact_values), [
        round(value, 7)
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
