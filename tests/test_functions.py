"""Tests for column expressions on boundary values. The malformed values are synthetic."""

from __future__ import annotations

import csv as python_csv
import io
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from latewatch.functions import csv, delay, parsing, risk, text
from latewatch.functions.arithmetic import round_to_hundredths
from latewatch.sources.schemas import DOUBLE, INT, MONEY, TIMESTAMP_NTZ


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    df = spark.range(1).select(
        F.explode(F.array(*(F.lit(value).cast(data_type) for value in values))).alias(
            "value"
        )
    )
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            TIMESTAMP_NTZ,
            {
                "2024-02-29": datetime(2024, 2, 29),
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            },
            [
                "2023-02-29",
                "2024-1-1",
                " 2024-01-01",
                "2024-01-01\n",
                "2024-01-01T00:00:00",
                "2024-01-01 24:00:00",
            ],
        ),
        (
            INT,
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "+1", "1.0", " 1", "١"],
        ),
        (
            MONEY,
            {"1.005": Decimal("1.01"), "-0.125": Decimal("-0.13")},
            ["19,90", "1e2", "5.", "9999999999.995"],
        ),
        (DOUBLE, {"-1.5": -1.5, "0": 0.0}, ["NaN", "Infinity", "1d", "9" * 400]),
    ],
    ids=["time", "integer", "money", "double"],
)
def test_parse_as_accepts_only_strict_formats(spark, data_type, readable, unreadable):
    parsed = evaluate_expression(
        spark, parsing.parse_as(F.col("value"), data_type), [*readable, *unreadable]
    )
    assert parsed == [*readable.values(), *[None] * len(unreadable)]


def test_split_record_round_trips_python_csv_output(spark):
    rng = Random(0)
    records = [
        ["".join(rng.choices('a ,"\\\n\r🙂', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(200)
    ]
    records.append(['"' * 50_000, ",\n" * 50_000, "x"])

    def serialize_record(fields: list[str]) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([python_csv.QUOTE_ALL, python_csv.QUOTE_MINIMAL])
        python_csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    parsed = evaluate_expression(
        spark,
        F.transform(csv.split_record(F.col("value")), csv.unquote),
        list(map(serialize_record, records)),
    )
    assert parsed == [[field or None for field in fields] for fields in records]


def test_split_record_returns_null_for_malformed_quoting(spark):
    records = ['"', 'a"b', '"a"b', '"a" ,b', ' "a"', '"a,b', '"a""', "a\nb", "a\rb"]
    assert evaluate_expression(spark, csv.split_record(F.col("value")), records) == [
        None
    ] * len(records)


def test_title_case_matches_python(spark):
    cities = ["são d'oeste", " VILA-MIRIM ", "2nd a1b", "", "\tçÃo", "x" * 20_000]
    assert evaluate_expression(spark, text.title_case("value"), [*cities, None]) == [
        *map(str.title, cities),
        None,
    ]


def test_clean_code_trims_spaces_but_not_tabs(spark):
    assert evaluate_expression(
        spark, text.clean_code("value"), [" sp ", "\tsp", "ãé", "", None]
    ) == ["SP", "\tSP", "ÃÉ", "", None]


def test_quoted_literals_and_identifiers_round_trip_through_sql(spark):
    special_text = "it's `a` \\ b.c"
    assert spark.sql(
        f"SELECT {text.quote_text(special_text)} AS {text.quote_name(special_text)}"
    ).first().asDict() == {special_text: special_text}


def test_delay_bucket_upper_bounds_are_inclusive(spark):
    one_second = 1 / 86_400
    expected_buckets = {
        -3.0: "entregue_adiantado",
        -3 + one_second: "no_prazo",
        0.0: "no_prazo",
        one_second: "atraso_leve",
        7.0: "atraso_leve",
        7 + one_second: "atraso_grave",
        None: "entregue_adiantado",
    }
    assert evaluate_expression(
        spark, delay.delay_bucket("value"), list(expected_buckets), "double"
    ) == list(expected_buckets.values())
    assert evaluate_expression(
        spark, delay.is_delayed("value"), [0.0, one_second, None], "double"
    ) == [0, 1, 0]


def test_days_between_ignores_dst_transitions(spark):
    timestamps_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-09 12:00:00' a, TIMESTAMP_NTZ '2024-03-11 00:00:00.000001' b"
    )
    expected = timedelta(hours=36, microseconds=1) / timedelta(days=1)
    assert timestamps_df.select(delay.days_between("a", "b")).first()[
        0
    ] == pytest.approx(expected, abs=1e-15)


def test_round_to_hundredths_rounds_half_to_even(spark):
    rounded = evaluate_expression(
        spark, round_to_hundredths("value"), [0.005, 0.015, 2.675, -0.125], "double"
    )
    assert rounded == [Decimal(value) for value in ("0.00", "0.02", "2.68", "-0.12")]


def test_prediction_and_risk_level_use_unrounded_probability(spark):
    prediction_col = F.struct(*risk.prediction_columns(F.col("value")))
    predictions = evaluate_expression(
        spark, prediction_col, [0.39996, 0.49996, 0.5, 0.69996, 0.7], "double"
    )
    assert list(map(tuple, predictions)) == [
        (0.4, False, "baixo"),
        (0.5, False, "medio"),
        (0.5, True, "medio"),
        (0.7, True, "medio"),
        (0.7, True, "alto"),
    ]
