"""Small synthetic document tables and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' own columns, plus some that need quoting.
CLASHING_COLUMNS = (
    *"row place hash words statistics verdict kept score label count length piece block size slot prefix depth".split(),
    *"n_bytes shard_id secrets findings language calibrates paragraph chosen component_id".split(),
    "a.b",
    "two words",
)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_words(n_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_prose(n_words: int, seed: object) -> str:
    """Generate synthetic text with twenty words per line."""
    words = generate_words(n_words, seed)
    return "\n".join(
        " ".join(words[start : start + 20]) + "." for start in range(0, n_words, 20)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, tiny and very long texts, unusual characters, duplicate rows and ids, and null ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "one"),
        (
            905,
            "ÉCOLE école\u00a0ΑΣ İx \U0001f600\U0001f600 a\x00b a\x1cb a\u2028b \u212aelvin 漢字",
        ),
        (906, generate_prose(60_000, "long")),
        (907, "x" * 200_000),
        (908, "la " * 3000),
        *[(909, generate_prose(80, "repeated"))] * 3,
        (910, generate_prose(70, "one version")),
        (910, generate_prose(70, "another version")),
        (None, generate_prose(90, "no id")),
        (None, generate_prose(90, "no id either")),
        (None, None),
    ]


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema))
    ).coalesce(3)


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence] | Mapping[int, str]
) -> DataFrame:
    return table(
        spark,
        rows.items() if isinstance(rows, Mapping) else rows,
        "doc_id long, text string",
    )


def with_clashing_columns(frame: DataFrame) -> DataFrame:
    return frame.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def read_input_table(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def get_executed_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()
