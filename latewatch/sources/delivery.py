"""Read a delivery of CSV files into a DataFrame of records: feed, file_name, header, line_no and line.

Files are read line by line, so that Spark can split even a single large file across many tasks. A first pass finds
each file's header and checks whether it may contain multiline records. Files without them are neither copied nor
shuffled. Lines of the remaining files are materialized, numbered and assembled into records by ``multiline``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.errors import DeliveryError
from latewatch.functions import csv
from latewatch.operators.frames import create_literal_df, union_all
from latewatch.sources import files
from latewatch.sources.multiline import assemble_multiline_records
from latewatch.sources.schemas import FEEDS
from latewatch.sources.scratch import materialize
from latewatch.sources.warehouse import Warehouse

# A table of this name in the delivery folder holds files that the sender has already split into records.
RECORD_TABLE = "csv_lines"
_CSV_NAME_GLOB = "*.[cC][sS][vV]{,.[gG][zZ],.[bB][zZ]2}"
# Matches CSV files in the delivery folder and in subfolders named exactly after a feed.
CSV_FILES_GLOB = (
    "{"
    + ",".join([_CSV_NAME_GLOB, *(f"{feed}/{_CSV_NAME_GLOB}" for feed in FEEDS)])
    + "}"
)

# Broadcast threshold, in rows, for the line offset table. It has one row per file block (usually 128 MB).
_MAX_BROADCAST_BLOCKS = 500_000
_RECORD_SCHEMA = (
    "feed string, file_name string, header array<string>, line_no bigint, line string"
)
_BYTE_ORDER_MARK = "\ufeff"


class Delivery(NamedTuple):
    """The ``records`` that were read, and a mapping of skipped CSV file names to the reason for skipping them."""

    records: DataFrame
    unread: dict[str, str]


def read_delivery(
    spark: SparkSession, folder: str, feeds: Sequence[str] | None
) -> Delivery:
    """Read the CSV files for ``feeds`` in ``folder``, or all of its CSV files if ``feeds`` is None.

    Files must be in the folder itself or in a subfolder named exactly after their feed. Finding no input raises
    ``DeliveryError`` rather than returning an empty delivery.
    """
    paths = files.glob_paths(spark, folder, CSV_FILES_GLOB)
    paths_by_feed, skipped_files = group_files_by_feed(paths, feeds)
    if paths_by_feed:
        return read_csv_files(spark, paths, feeds)
    warehouse = Warehouse(spark, folder)
    if warehouse.has(RECORD_TABLE):
        records_df = warehouse.read(RECORD_TABLE)
        if not records_df.isEmpty():
            return Delivery(records_df, skipped_files)
    raise DeliveryError(
        f"{folder} holds no CSV file" + (f" of {' or '.join(feeds)}" if feeds else "")
    )


def infer_feed_from_path(path: str) -> str | None:
    """Infer the feed from the file name (e.g. orders.csv, Orders (1).CSV, shop_orders2.csv.gz), or else its folder."""
    *_, folder, file_name = f"/{path}".split("/")
    normalized_name = "_".join(re.findall("[a-z]+", file_name.lower()))
    feed_match = re.search(rf"(?:^|_)({'|'.join(FEEDS)})_", normalized_name)
    return feed_match[1] if feed_match else folder if folder in FEEDS else None


def group_files_by_feed(
    paths: Sequence[str], feeds: Sequence[str] | None
) -> tuple[dict[str, list[str]], dict[str, str]]:
    """Return the paths to read, grouped by feed, and the skipped files to report.

    If ``feeds`` is None, all feeds are read, and a file that matches no feed uses its stem as the feed name.
    """
    paths_by_feed = defaultdict(list)
    skipped_files = {}
    for path in sorted(paths):
        file_name = path.rpartition("/")[2]
        feed = infer_feed_from_path(path)
        if file_name.startswith(("_", ".")):
            skipped_files[file_name] = "Spark skips files whose name starts with _ or ."
        elif feeds is None:
            paths_by_feed[feed or file_name[: file_name.lower().rindex(".csv")]].append(
                path
            )
        elif feed is None:
            skipped_files[file_name] = "the file belongs to no feed"
        elif feed in feeds:
            paths_by_feed[feed].append(path)
    return paths_by_feed, skipped_files


def read_csv_files(
    spark: SparkSession, paths: Sequence[str], feeds: Sequence[str] | None
) -> Delivery:
    """Read CSV files into records. ``line_no`` is a record's first line, or null for one known to be well-formed."""
    paths_by_feed, skipped_files = group_files_by_feed(paths, feeds)
    single_line_files = defaultdict(list)
    multiline_files = defaultdict(list)
    for feed, path, header_line, may_be_multiline in _inspect_files(
        spark, paths_by_feed
    ):
        (multiline_files if may_be_multiline else single_line_files)[
            feed, header_line
        ].append(path)
    record_dfs = [create_literal_df(spark, [], _RECORD_SCHEMA).limit(0)]
    if single_line_files:
        record_dfs += _parse_single_line_records(_read_lines(spark, single_line_files))
    if multiline_files:
        lines_df = materialize(
            _with_block_position(_read_lines(spark, multiline_files)).drop(
                "header_line"
            )
        )
        record_dfs.append(
            assemble_multiline_records(
                _with_line_numbers(lines_df, lines_df.withColumn("n", F.lit(1)))
            )
        )
    return Delivery(
        union_all(df.select(record_dfs[0].columns) for df in record_dfs), skipped_files
    )


def _inspect_files(
    spark: SparkSession, paths_by_feed: Mapping[str, list[str]]
) -> list[tuple[str, str, str, bool]]:
    """Return one row per file: its feed, path and header line, and whether a quoted field may span lines."""
    if not paths_by_feed:
        return []
    lines_df = _with_block_position(
        _read_lines(spark, {(feed, ""): paths for feed, paths in paths_by_feed.items()})
    )
    line = F.col("line")
    field_counters = (csv.fields_if_opening, csv.fields_if_closing)
    opens, closes = (
        F.when(csv.has_unpaired_quote(line) & (fn(line) > 0), F.col("place"))
        for fn in field_counters
    )
    blocks_df = lines_df.groupBy("feed", "file", "block").agg(
        F.min_by("line", "place").alias("opening"),
        F.min(opens).alias("opens"),
        F.max(closes).alias("closes"),
    )
    first_open, last_close = (
        F.expr(f"if({col} IS NULL, NULL, array(block, {col}))")
        for col in ("opens", "closes")
    )
    by_file = blocks_df.groupBy("feed", _decode_uri("file"))
    return by_file.agg(
        F.min_by("opening", "block"), F.min(first_open) < F.max(last_close)
    ).collect()


def _read_lines(
    spark: SparkSession, file_groups: Mapping[tuple[str, str], list[str]]
) -> DataFrame:
    """Read the lines of files grouped by feed and header line. Both are added as literals to avoid a join."""

    def scan(feed: str, header_line: str, paths: list[str]) -> DataFrame:
        column_names = csv.parse_header(
            header_line.removeprefix(_BYTE_ORDER_MARK).removesuffix("\r")
        )
        return spark.read.text(
            list(map(files.escape_glob, paths)), lineSep="\n"
        ).select(
            F.lit(feed).alias("feed"),
            F.col("_metadata.file_path").alias("file"),
            _decode_uri("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.lit(header_line).alias("header_line"),
            F.lit(column_names).cast("array<string>").alias("header"),
            F.col("value").alias("line"),
        )

    return union_all(scan(*key, paths) for key, paths in file_groups.items())


def _parse_single_line_records(lines_df: DataFrame) -> list[DataFrame]:
    """Return the well-formed records, read directly from their files, and the few other lines with line numbers."""
    is_header = F.col("line") == F.col("header_line")
    records_df = lines_df.withColumns(
        {"is_header": is_header, "line": csv.strip_carriage_return(F.col("line"))}
    )
    is_valid = ~F.col("is_header") & (
        csv.count_fields(F.col("line")) == csv.count_header_columns(F.col("header"))
    )
    # A block's well-formed lines aggregate into a single row holding their count and last position.
    invalid_line = F.when(~is_valid, F.struct("place", "line")).alias("unusual")
    line_counts = _with_block_position(records_df).groupBy(
        "feed", "file", "file_name", "header", "block", invalid_line
    )
    line_counts = materialize(
        line_counts.agg(F.count("*").alias("n"), F.max("place").alias("place"))
    )
    invalid_df = _with_line_numbers(
        line_counts.filter("unusual IS NOT NULL").select("*", "unusual.line"),
        line_counts,
    )
    return [
        records_df.filter(is_valid).withColumn("line_no", F.lit(None).cast("bigint")),
        invalid_df,
    ]


def _with_block_position(lines_df: DataFrame) -> DataFrame:
    """Add IDs that are consecutive within a block. They can change between evaluations unless materialized."""
    return lines_df.withColumn("place", F.monotonically_increasing_id())


def _with_line_numbers(lines_df: DataFrame, line_counts_df: DataFrame) -> DataFrame:
    """Add ``line_no``: the line's position in its block plus the line count of the file's earlier blocks.

    Each row of ``line_counts_df`` represents ``n`` lines of a block, the last of which is at position ``place``.
    """
    blocks_df = line_counts_df.groupBy("file", "block").agg(
        F.sum("n").alias("n"), F.max("place").alias("last")
    )
    offset = F.sum("n").over(Window.partitionBy("file").orderBy("block")) - F.col(
        "last"
    )
    offsets_df = materialize(blocks_df.select("file", "block", offset.alias("shift")))
    if offsets_df.count() <= _MAX_BROADCAST_BLOCKS:
        offsets_df = F.broadcast(offsets_df)
    return lines_df.join(offsets_df, ["file", "block"]).withColumn(
        "line_no", F.col("place") + F.col("shift")
    )


def _decode_uri(uri_col: str) -> Column:
    """Decode a file path or name column, which Spark reports percent-encoded."""
    return F.expr(
        f"if(contains({uri_col}, '%'), url_decode(replace({uri_col}, '+', '%2B')), {uri_col})"
    )
