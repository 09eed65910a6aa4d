"""Tests for CSV ingestion using files on disk. The malformed records are synthetic."""

from __future__ import annotations

import csv
import gzip
from datetime import datetime
from random import Random

import pytest

from latewatch.errors import DeliveryError
from latewatch.operators.sizing import TASK_SIZE_SETTING
from latewatch.plans.ingest import (
    FEED_FIELDS,
    ingest_csv_folder,
    ingest_reviews_csv,
    classify_records,
    rejected_records,
    cast_to_raw_schema,
)
from latewatch.plans.undeclared import ingest_undeclared_csv, sanitize_table_name
from latewatch.sources.delivery import read_delivery
from latewatch.sources.schemas import FEEDS
from latewatch.sources.warehouse import Warehouse
from latewatch.streaming.ingest import stream_ingest_files
from tests import marketplace
from tests.comparing import assert_matches_reference, assert_same_rows, run_query
from tests.stopping import stopped_before_commit

REVIEW_HEADER = ",".join(FEED_FIELDS["order_reviews"])


def test_rerun_after_interrupted_commit_loads_all_feeds(spark, tmp_path):
    tables = marketplace.generate_clean_tables(20)
    delivery = marketplace.write_csv_delivery(tmp_path / "delivery", tables)
    target = str(tmp_path / "raw")
    with stopped_before_commit("raw_orders"):
        ingest_csv_folder(spark, delivery, target)
    report = ingest_csv_folder(spark, delivery, target)
    assert_same_rows(
        report.collect(), [(feed, len(tables[f"raw_{feed}"]), 0, 0) for feed in FEEDS]
    )
    for name, rows in tables.items():
        assert_same_rows(
            Warehouse(spark, target).read(name).collect(),
            [row.values() for row in rows],
        )


def test_csv_file_ingestion_matches_reference(spark, medium_data, tmp_path):
    file_contents_query = """
        SELECT file_name, string_agg(coalesce(line, '') || chr(10), '' ORDER BY line_no) AS content
        FROM csv_lines GROUP BY file_name
    """
    for file in run_query(medium_data, file_contents_query):
        (tmp_path / file["file_name"]).write_bytes(file["content"].encode())
    warehouse = Warehouse(spark, tmp_path / "raw")
    assert_matches_reference(
        ingest_csv_folder(spark, str(tmp_path), warehouse.location),
        medium_data,
        "ingest_csv_folder",
    )
    assert_matches_reference(
        warehouse.read("raw_order_reviews"), medium_data, "ingest_reviews_csv"
    )


@pytest.mark.parametrize("task_size", ["64m", "1k"])
def test_parses_multiline_records_across_input_splits(spark, tmp_path, task_size):
    rng = Random(2)
    tokens = ["a", " ", ",", '"', "\\", "\n", "\r\n", "🙂"]
    comments = ["".join(rng.choices(tokens, k=1 + n % 30)) for n in range(300)]
    with open(
        tmp_path / "order_reviews.csv", "w", newline="", encoding="utf-8"
    ) as file:
        file.write(REVIEW_HEADER + "\r\n")
        csv.writer(file).writerows(
            (f"o{n}", "r", 5, "2024-01-01", comment)
            for n, comment in enumerate(comments)
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set(TASK_SIZE_SETTING, task_size)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    loaded_df = ingest_reviews_csv(session, str(tmp_path)).select(
        "order_id", "review_comment_message"
    )
    assert_same_rows(
        loaded_df.collect(), [(f"o{n}", comment) for n, comment in enumerate(comments)]
    )


def test_rejects_malformed_records_and_keeps_adjacent_records(spark, tmp_path):
    lines = [
        REVIEW_HEADER,
        'o1,r,5,2024-01-01,"cut off',
        "o2,r,five,2024-02-30,",
        'o3,r,5,2024-01-01,"first',
        'second"',
        "",
        'o4,r,5,2024-01-01,a 5" nail',
        "o5,r,5",
        "o6,r,5,2024-01-01,last",
    ]
    (tmp_path / "shop_order_reviews_7.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    warehouse = Warehouse(spark, tmp_path / "raw")
    report = {
        feed: counts
        for feed, *counts in ingest_csv_folder(
            spark, str(tmp_path), warehouse.location
        ).collect()
    }
    assert report == {**dict.fromkeys(FEEDS, [0, 0, 0]), "order_reviews": [3, 3, 2]}
    assert_same_rows(
        warehouse.read("rejected_records").drop("feed").collect(),
        [
            ("shop_order_reviews_7.csv.gz", 2, "invalid quoting", lines[1]),
            ("shop_order_reviews_7.csv.gz", 7, "invalid quoting", lines[6]),
            ("shop_order_reviews_7.csv.gz", 8, "wrong field count", lines[7]),
        ],
    )


def test_maps_columns_by_header_name(spark, tmp_path):
    header = '\ufeff"seller_state",extra,seller_name,seller_city,seller_zip_code_prefix,seller_id'
    (tmp_path / "sellers.csv").write_text(
        f"{header}\nSP,x,Shop,vila,01234,s1\n", encoding="utf-8"
    )
    ingest_csv_folder(spark, str(tmp_path), str(tmp_path / "raw"))
    loaded_df = Warehouse(spark, tmp_path / "raw").read("raw_sellers")
    assert_same_rows(loaded_df.collect(), [("s1", "Shop", "01234", "vila", "SP")])


def test_invalid_delivery_raises_without_writing(spark, tmp_path):
    with pytest.raises(DeliveryError, match="no CSV file"):
        ingest_csv_folder(spark, str(tmp_path), str(tmp_path / "raw"))
    (tmp_path / "notes.csv").write_text("note\nhello\n")
    with pytest.raises(DeliveryError, match="no CSV file"):
        ingest_csv_folder(spark, str(tmp_path), str(tmp_path / "raw"))
    (tmp_path / "sellers.csv").write_text(
        "seller_id,seller_city,seller_state\ns1,vila,SP\n"
    )
    with pytest.raises(DeliveryError, match="sellers.csv lacks seller_zip_code_prefix"):
        ingest_csv_folder(spark, str(tmp_path), str(tmp_path / "raw"))
    assert not (tmp_path / "raw").exists()


def load_reviews(job, spark, source_dir) -> tuple[list, list]:
    warehouse = Warehouse(spark, f"{source_dir}-raw")
    job(spark, str(source_dir), warehouse.location)
    loaded_df = warehouse.read("raw_order_reviews").select(
        "order_id", "review_comment_message"
    )
    return (
        loaded_df.collect(),
        warehouse.read("rejected_records")
        .select("file_name", "line_no", "reason")
        .collect(),
    )


@pytest.mark.parametrize("job", [ingest_csv_folder, stream_ingest_files])
def test_no_data_loss_with_long_records_malformed_rows_or_file_name_variants(
    spark, tmp_path, job
):
    comment = "\n".join(f"inner{n},r,1,2024-01-01,text" for n in range(150_000))
    valid_records = [f"o{n},r,5,2024-01-01,fine" for n in range(500)]
    contents = {
        "order_reviews.csv": [f'long,r,5,2024-01-01,"{comment}"'],
        "order_reviews2.csv": [
            'cut,r,5,2024-01-01,"cut off',
            *valid_records,
            'last,r,5,2024-01-01,"',
            'after a break"',
        ],
        "Order_Reviews_03.csv": ["third,r,5,2024-01-01,", "", REVIEW_HEADER],
        "order_reviews_04.CSV": ["fourth,r,5,2024-01-01,"],
        "order_reviews (1)+100%.csv": ["fifth,r,5,2024-01-01,", "too,short"],
        "notes.csv": ["no feed,r,5,2024-01-01,"],
    }
    for name, records in contents.items():
        (tmp_path / name).write_text("\n".join([REVIEW_HEADER, *records]))
    loaded, rejected = load_reviews(job, spark, tmp_path)
    expected = [
        ("long", comment),
        *((f"o{n}", "fine") for n in range(500)),
        ("last", "\nafter a break"),
    ]
    expected += [
        ("third", None),
        ("order_id", "review_comment_message"),
        ("fourth", None),
        ("fifth", None),
    ]
    assert_same_rows(loaded, expected)
    assert sorted(rejected) == [
        ("notes.csv", None, "the file belongs to no feed"),
        ("order_reviews (1)+100%.csv", 3, "wrong field count"),
        ("order_reviews2.csv", 2, "invalid quoting"),
    ]


@pytest.mark.parametrize("job", [ingest_csv_folder, stream_ingest_files])
def test_loads_feed_subdirectory_created_after_first_run(spark, tmp_path, job):
    def write_review_files(*names: str) -> None:
        for name in names:
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_text(f"{REVIEW_HEADER}\n{name},r,5,2024-01-01,")

    write_review_files("order_reviews.csv", "archive/order_reviews.csv")
    assert load_reviews(job, spark, tmp_path) == ([("order_reviews.csv", None)], [])
    new_files = [
        "order_reviews/monday.csv",
        "order_reviews/order_reviews.csv",
        "order_reviews_2.csv",
    ]
    write_review_files(*new_files)
    loaded, rejected = load_reviews(job, spark, tmp_path)
    assert_same_rows(
        loaded, [(name, None) for name in ("order_reviews.csv", *new_files)]
    )
    assert not rejected


def test_quote_pairing_maximizes_valid_records(strained, tmp_path):
    record_prefix = "{},r,5,2024-01-01,".format
    valid_record = "sound,r,5,2024-01-01,"
    contents = {
        "order_reviews_1.csv": [
            record_prefix("cut") + '"',
            valid_record,
            record_prefix("a") + '"',
            *["word"] * 30,
            'end"',
        ],
        "order_reviews_2.csv": [
            record_prefix("b") + '"x',
            record_prefix("c") + '"',
            valid_record,
            valid_record,
            'stray"',
        ],
        "order_reviews_3.csv": ['cut,"r', valid_record, 'stray"'],
        "order_reviews_4.csv": ['d,"r', 'r",5,2024-01-01,"one', 'two"'],
        "_order_reviews_5.csv": [valid_record],
    }
    for name, records in contents.items():
        (tmp_path / name).write_text("\n".join([REVIEW_HEADER, *records]))
    loaded, rejected = load_reviews(ingest_csv_folder, strained, tmp_path)
    multiline_rows = [
        ("a", "\n" + "word\n" * 30 + "end"),
        ("b", "x\n" + record_prefix("c")),
        ("d", "one\ntwo"),
    ]
    assert_same_rows(loaded, multiline_rows + [("sound", None)] * 4)
    rejected_locations = sorted((name[-5], line_no) for name, line_no, _ in rejected)
    assert rejected_locations == [("1", 2), ("2", 6), ("3", 2), ("3", 4), ("5", None)]


def test_single_line_records_load_without_shuffle(spark, tmp_path):
    records = [
        'x,r,5,2024-01-01,"cut' if n % 100 == 0 else f'o{n},r,5,2024-01-01,"a, b"'
        for n in range(2, 400)
    ]
    (tmp_path / "order_reviews.csv").write_bytes(
        "\r\n".join([REVIEW_HEADER, *records]).encode()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    classified_df = classify_records(
        read_delivery(session, str(tmp_path), tuple(FEEDS)).records
    )
    loaded_df = cast_to_raw_schema(classified_df, "order_reviews")
    rejected_df = rejected_records(classified_df, {})
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in (loaded_df, rejected_df)
    ]
    assert "hashpartitioning" not in plans[0] and [
        plan.count("FileScan text") for plan in plans
    ] == [1, 0]
    assert (
        loaded_df.count(),
        sorted(row.line_no for row in rejected_df.collect()),
    ) == (395, [100, 200, 300])


def test_infers_schema_for_undeclared_files(spark, tmp_path):
    contents = {
        "Geo Limits.csv": 'zip,limit.date,ZIP,note\n007,2024-02-29,1.5,"a\nb"\n7,2023-02-29,-2,\n1,2\n',
        "orders_1.csv": "id,empty\n1,\n",
        "orders_2.csv": "extra,id\nx,99999999999999999999\n",
        "twice.csv": "a,a\n1,2\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    warehouse = Warehouse(spark, tmp_path / "loaded")
    assert sorted(
        ingest_undeclared_csv(spark, str(tmp_path), warehouse.location).collect()
    ) == [
        ("Geo Limits", "ZIP", "double", 2, 1, 0, 2),
        ("Geo Limits", "limit.date", "timestamp", 2, 1, 1, 1),
        ("Geo Limits", "note", "string", 2, 1, 1, 1),
        ("Geo Limits", "zip", "bigint", 2, 1, 0, 1),
        ("orders", "empty", "double", 2, 0, 2, 0),
        ("orders", "extra", "string", 2, 0, 1, 1),
        ("orders", "id", "double", 2, 0, 0, 2),
    ]
    expected_limits = [(7, datetime(2024, 2, 29), 1.5, "a\nb"), (7, None, -2.0, None)]
    assert_same_rows(
        warehouse.read(sanitize_table_name("Geo Limits")).collect(), expected_limits
    )
    rejected_df = warehouse.read("rejected_undeclared").select("file_name", "line_no")
    assert sorted(rejected_df.collect()) == [("Geo Limits.csv", 5), ("twice.csv", 2)]


def test_undeclared_files_require_exactly_one_valid_header(spark, tmp_path):
    headers = {
        "good": ["a,b"],
        "two": ["a,b", "a,c"],
        "blank": ["a,"],
        "broken": ['a,"b'],
        "none": [],
    }
    lines = [
        {
            **marketplace.csv_lines("any/feed", name, [])[0],
            "line_no": line_no,
            "line": line,
        }
        for name, file_headers in headers.items()
        for line_no, line in [*((1, header) for header in file_headers), (2, "1,x")]
    ]
    source = marketplace.write(tmp_path, {"csv_lines": lines})
    report = ingest_undeclared_csv(spark, source)
    assert sorted(row[1:5] for row in report.collect()) == [
        ("a", "bigint", 1, 4),
        ("b", "string", 1, 4),
    ]
    assert_matches_reference(report, source, "ingest_undeclared_csv")
