"""Assemble multiline CSV records of any length without letting a malformed line corrupt other records.

A multiline record runs from a line with an unpaired quote to the next such line. A truncated record also has an
unpaired quote, so a span of lines is accepted only if it forms a record with the same field count as the header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions import csv
from latewatch.operators.running import with_running_totals
from latewatch.sources.scratch import materialize

_FILE_METADATA_COLUMNS = ("feed", "file", "file_name", "header")


def assemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Assemble numbered file lines into records, each with the ``line_no`` of its first line."""
    lines_df = lines_df.select(*_FILE_METADATA_COLUMNS, "line_no", "line")
    spans_df = _resolve_overlapping_spans(
        materialize(_find_candidate_spans(lines_df)), lines_df
    )
    # Usually only reviews have line breaks in their fields, so skip the join for files that have none.
    is_multiline_file = F.col("file").isin(
        [row.file for row in spans_df.select("file").distinct().collect()]
    )
    joined_df = materialize(
        lines_df.filter(is_multiline_file).join(
            _explode_span_lines(spans_df), ["file", "line_no"], "left"
        )
    )
    sorted_lines = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    by_record = joined_df.filter("first_line IS NOT NULL").groupBy(
        *_FILE_METADATA_COLUMNS, "first_line"
    )
    single_line_df = joined_df.filter("first_line IS NULL").select(lines_df.columns)
    records_df = (
        lines_df.filter(~is_multiline_file)
        .union(single_line_df)
        .union(by_record.agg(F.array_join(sorted_lines["line"], "\n")))
    )
    return records_df.withColumn("line", csv.strip_carriage_return(F.col("line")))


def _find_candidate_spans(lines_df: DataFrame) -> DataFrame:
    """Find the ``first_line`` and ``last_line`` of each span that would form a valid record, without assembling it."""
    line = F.col("line")
    n_fields = F.array_size("header")
    is_boundary = csv.has_unpaired_quote(line)
    continuation_fields = csv.count_continuation_fields(line)
    # A line that is invalid inside quotes adds enough fields to disqualify any span containing it.
    added_fields = (
        F.when(is_boundary, 0)
        .when(continuation_fields > 0, continuation_fields - 1)
        .otherwise(n_fields)
    )
    quoted_df = lines_df.filter(line.contains('"') & (n_fields > 0)).select(
        "file",
        "line_no",
        n_fields.alias("n_fields"),
        added_fields.alias("added"),
        F.when(is_boundary, csv.fields_if_opening(line)).alias("opening"),
        F.when(is_boundary, csv.fields_if_closing(line)).alias("closing"),
    )
    totals_df = with_running_totals(
        quoted_df.filter("added > 0 OR opening IS NOT NULL"),
        ["file"],
        ["line_no"],
        ["added"],
    )
    boundaries_df = totals_df.filter("opening IS NOT NULL").withColumn(
        "end", F.struct("line_no", "opening", "added_through")
    )
    field_count_expr = (
        "end_before.opening + added_through - end_before.added_through + closing - 1"
    )
    return (
        with_running_totals(boundaries_df, ["file"], ["line_no"], rising=["end"])
        .filter(
            f"end_before.opening > 0 AND closing > 0 AND {field_count_expr} = n_fields"
        )
        .selectExpr("file", "end_before.line_no AS first_line", "line_no AS last_line")
    )


def _resolve_overlapping_spans(spans_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Resolve spans that overlap on a line that could either end one record or start the next.

    Alternate spans are kept in each chain of overlapping spans. If the chain length is odd, this pairs up all quotes.
    If it is even, one line is malformed; it is chosen to minimize the number of valid lines absorbed into spans.
    """
    boundaries_df = spans_df.select(
        "file", F.explode(F.array("first_line", "last_line")).alias("line_no")
    )
    if boundaries_df.groupBy("file", "line_no").count().filter("count > 1").isEmpty():
        return spans_df
    is_valid = csv.count_fields(
        csv.strip_carriage_return(F.col("line"))
    ) == F.array_size("header")
    span_lines_df = _explode_span_lines(spans_df).join(
        lines_df.select("file", "line_no", is_valid.alias("is_sound")),
        ["file", "line_no"],
    )
    valid_counts_df = span_lines_df.groupBy(spans_df.columns).agg(
        F.count_if("is_sound").alias("n_sound")
    )

    def accumulate(
        df: DataFrame, partition_by: list[str], **kwargs: list[str]
    ) -> DataFrame:
        return with_running_totals(df, partition_by, ["first_line"], **kwargs)

    start_expr = "if(last_line_before <=> first_line, NULL, first_line) AS start"
    starts_df = accumulate(
        accumulate(valid_counts_df, ["file"], rising=["last_line"]).selectExpr(
            "*", start_expr
        ),
        ["file"],
        rising=["start"],
    )
    chain_keys = ["file", "chain"]
    numbered_df = accumulate(
        starts_df.selectExpr("*", "coalesce(start, start_before) AS chain", "1 AS n"),
        chain_keys,
        amounts=["n"],
    )
    # At an even span, the running total is the extra loss from placing the malformed line after it instead of first.
    signed_loss_df = numbered_df.selectExpr(
        "*", "if(n_through % 2 = 1, n_sound, -n_sound) AS loss"
    )
    losses_df = materialize(accumulate(signed_loss_df, chain_keys, amounts=["loss"]))
    argmin_expr = "min_by(n_through, array(loss_through, -n_through))"
    even_chains = losses_df.filter("n_total % 2 = 0 AND n_through % 2 = 0").groupBy(
        chain_keys
    )
    malformed_df = even_chains.agg(
        F.expr(f"if(min(loss_through) < 0, {argmin_expr}, 0) AS damage_after")
    )
    keep_condition = "n_through % 2 = int(n_through <= coalesce(damage_after, n_total))"
    return materialize(
        losses_df.join(malformed_df, chain_keys, "left")
        .filter(keep_condition)
        .select(spans_df.columns)
    )


def _explode_span_lines(spans_df: DataFrame) -> DataFrame:
    return spans_df.withColumn(
        "line_no", F.explode(F.sequence("first_line", "last_line"))
    )
