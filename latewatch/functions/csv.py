"""Column expressions for parsing RFC 4180 CSV records.

Spark's CSV reader silently repairs bad quoting, and one unmatched quote can merge later records into a field.
Ingestion must quarantine such records, so their quoting is validated here first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so a field of any length is matched without backtracking or recursion.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|[^",\r\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def is_well_quoted(record: Column) -> Column:
    return record.rlike(rf"\A{_RECORD}\z")


def split_record(record: Column) -> Column:
    """Split a record into fields, preserving their quotes. Return null if the quoting is invalid."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(is_plain, F.split(record, ",")).when(is_well_quoted(record), fields)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from ``split_record``. Empty fields, quoted or not, become null."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def has_unpaired_quote(line: Column) -> Column:
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def count_fields(record: Column) -> Column:
    """Count the fields in a record. Return 0 if it is empty or its quoting is invalid."""
    return F.coalesce(
        F.when(record != "", F.array_size(split_record(record))), F.lit(0)
    )


def fields_if_opening(line: Column) -> Column:
    """Count fields as if ``line`` opens a multiline record and ends inside quotes. Return 0 if invalid."""
    return count_fields(F.concat(line, F.lit('"')))


def count_continuation_fields(line: Column) -> Column:
    """Count fields, including partial ones, as if ``line`` starts and ends inside quotes. Return 0 if invalid."""
    return count_fields(F.concat(F.lit('"'), line, F.lit('"')))


def fields_if_closing(line: Column) -> Column:
    """Count fields as if ``line`` starts inside quotes and closes a multiline record. Return 0 if invalid."""
    return count_fields(F.concat(F.lit('"'), strip_carriage_return(line)))


def count_header_columns(header: Column) -> Column:
    """Count the columns in a header. Return -1 if any name is duplicated or empty."""
    is_valid = F.array_size(
        F.array_except(header, F.array(F.lit(None)))
    ) == F.array_size(header)
    return F.when(is_valid, F.array_size(header)).otherwise(-1)


def parse_header(header: str) -> list[str | None] | None:
    """Parse a Python string, such as a file header, with the same rules as ``split_record`` and ``unquote``."""
    if not re.fullmatch(_RECORD, header):
        return None
    fields = re.findall(f"({_FIELD}),", f"{header},")
    return [
        (field[1:-1].replace('""', '"') if field.startswith('"') else field) or None
        for field in fields
    ]
