"""Validate scoring requests: each must be one JSON object with all eleven features, correctly typed and in range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.parsing import is_whole_number, parse_json_number
from latewatch.ml.features import CATEGORICAL, FEATURES, NUMERIC
from latewatch.sources.schemas import INT, ORDER_FEATURES
from latewatch.sources.warehouse import Warehouse

# Inclusive ranges for integer features. Sunday is day 0. Other integer features must fit in 32 bits.
RANGES = {"purchase_month": (1, 12), "purchase_day_of_week": (0, 6)}
_INT_RANGE = (-(2**31), 2**31 - 1)

_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = {
    **_UNLIMITED_JSON_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# The parser's key length limit cannot be raised. This is a fifth of that limit and far longer than any feature name.
_LONG_NAME_LENGTH = 10_000
_LONG_NAME = (
    rf'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}}){{{_LONG_NAME_LENGTH},}}+'
)
_FRACTION = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,}])"


def validate(requests_df: DataFrame) -> DataFrame:
    """Parse and validate the JSON ``body``, adding ``status``, ``errors`` and the typed feature columns.

    ``errors`` lists the invalid features, or is 'body' if the body is not a single, well-formed JSON object.
    """
    int_features = [name for name in NUMERIC if ORDER_FEATURES[name].dataType == INT]
    raw_numeric_cols = {name: F.col(f"_members.{name}") for name in NUMERIC}
    feature_cols = [
        (
            F.when(is_whole_number(raw), parse_json_number(raw))
            if name in int_features
            else parse_json_number(raw)
        ).alias(name)
        for name, raw in raw_numeric_cols.items()
    ]
    feature_cols += [
        F.expr(f"if(_marked.` {name}` LIKE ' %', _members.{name}, NULL) AS {name}")
        for name in CATEGORICAL
    ]
    typed_df = _with_json_fields(requests_df).select(
        "*", _project_with_barrier(F.struct(*feature_cols))
    )
    typed_df = typed_df.withColumns(
        {name: _int_in_range_or_null(name) for name in int_features}
    )
    invalid_features_sql = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in sorted(FEATURES)
    )
    is_valid = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
    return typed_df.selectExpr(
        *requests_df.columns,
        f"if({is_valid}, 'valid', 'rejected') AS status",
        f"CASE WHEN _members IS NULL THEN 'body' WHEN NOT ({is_valid}) THEN concat_ws(',', {invalid_features_sql}) END AS errors",
        *FEATURES,
    )


def read_logged_requests(spark: SparkSession, source: str) -> DataFrame:
    """Read the logged requests as deduplicated (request_id, body) pairs."""
    return (
        Warehouse(spark, source)
        .read("score_requests")
        .select("request_id", "body")
        .distinct()
    )


def validate_requests(spark: SparkSession, source: str) -> DataFrame:
    """Validate the deduplicated logged requests and return their typed features or rejection reasons.

    Numbers must be finite and may be quoted; integer features must be whole numbers. Strings are used verbatim.
    Unknown fields are ignored, and the last value is used for duplicate keys.
    """
    return validate(read_logged_requests(spark, source)).drop("body")


def _with_json_fields(requests_df: DataFrame) -> DataFrame:
    """Parse the body into two structs of string fields. Both are null unless it is a single, well-formed object.

    Spark's parser ignores content after the first value and does not distinguish 35 from "35", so the body is parsed
    twice: wrapped in braces for ``_members`` and in brackets for ``_marked``. Trailing content makes at least one
    parse fail. For ``_marked``, a space is inserted after every quote, so only JSON strings start with a space.
    """
    fields_ddl = ", ".join(f"{name} string" for name in FEATURES)
    body = _blank_long_keys(F.col("body"))
    object_json = F.concat(
        F.lit('{"members":'), _with_exact_fractions(body), F.lit("}")
    )
    marked_fields_ddl = ", ".join(f"` {name}` string" for name in CATEGORICAL)
    array_json = F.concat(
        F.lit("["), F.replace(body, F.lit('"'), F.lit('" ')), F.lit("]")
    )
    parsed_struct = F.struct(
        F.from_json(
            object_json,
            f"members struct<{fields_ddl}>, malformed string",
            _STRICT_JSON_OPTIONS,
        ).alias("_first"),
        F.from_json(
            array_json, f"array<struct<{marked_fields_ddl}>>", _UNLIMITED_JSON_OPTIONS
        ).alias("_second"),
    )
    is_single_object = "_first.malformed IS NULL AND array_size(_second) = 1"
    return requests_df.select("*", _project_with_barrier(parsed_struct)).selectExpr(
        *requests_df.columns,
        f"if({is_single_object}, _first.members, NULL) AS _members",
        f"if({is_single_object}, get(_second, 0), NULL) AS _marked",
    )


def _blank_long_keys(body: Column) -> Column:
    """Replace valid but oversized JSON keys with empty strings."""
    sanitized_body = F.regexp_replace(
        body, rf'("){_LONG_NAME}(")(?=\s*:)|({_STRING})', "$1$2$3"
    )
    return F.when(F.octet_length(body) > _LONG_NAME_LENGTH, sanitized_body).otherwise(
        body
    )


def _with_exact_fractions(body: Column) -> Column:
    """Quote floating-point field values if the parser might round any of them to an integer."""
    next_float_pattern = rf'\G((?:[^"]++|{_STRING}(?!\s*:\s*{_FRACTION}))*+{_STRING}\s*:\s*)({_FRACTION})'
    return F.when(
        body.rlike("[eE]-|000|999"),
        F.regexp_replace(body, next_float_pattern, '$1"$2"'),
    ).otherwise(body)


def _project_with_barrier(struct_col: Column) -> Column:
    """Expand a struct into columns through a generator, so that predicate pushdown cannot re-evaluate its fields."""
    return F.inline_outer(F.array(struct_col))


def _int_in_range_or_null(name: str) -> Column:
    min_value, max_value = RANGES.get(name, _INT_RANGE)
    return F.expr(f"if({name} BETWEEN {min_value} AND {max_value}, int({name}), NULL)")
