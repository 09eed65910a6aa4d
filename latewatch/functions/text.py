"""String normalisation and display labels. Trimming removes spaces only; nulls and empty strings are preserved."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_name(column: str) -> Column:
    """Trim and lowercase a city, category, status or payment type."""
    return F.lower(F.trim(column))


def clean_code(column: str) -> Column:
    """Trim and uppercase a state code."""
    return F.upper(F.trim(column))


def title_case(column: str) -> Column:
    """Capitalise every run of letters, so that "são d'oeste" becomes "São D'Oeste".

    Spark's ``initcap`` treats only spaces as word boundaries.
    """

    def capitalise(token: Column) -> Column:
        capitalised = F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"^\p{L}"), capitalised).otherwise(token)

    tokens = F.regexp_extract_all(column, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, capitalise), "")


def short_id(column: str) -> Column:
    """Return the first six characters of an id, enough to distinguish sellers on a chart."""
    return F.substring(column, 1, 6)


def seller_alias(id_column: str) -> Column:
    """Build a display name from the id of an unnamed seller."""
    return F.concat(F.lit("Vendedor "), short_id(id_column))


def quote_name(name: str) -> str:
    """Quote an arbitrary column name, such as one from a file header, for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format ``values`` as a comma-separated list of SQL string literals."""
    return ", ".join(map(quote_text, values))
