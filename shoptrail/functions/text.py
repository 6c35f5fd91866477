"""Parse string-encoded lists and numbers in exports and requests."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_replace,
    split,
    transform,
)

from shoptrail.functions.arrays import empty_array

# Used to reject non-decimal strings that Spark's casts would accept: "Infinity", "1f" and hex floats.
NON_DECIMAL_PATTERN = "[^0-9eE+., -]"


def split_words(text: Column) -> Column:
    """Split on commas without trimming or dropping empty tokens. Null or '' returns an empty array."""
    return coalesce(split(nullif(text, lit("")), ","), empty_array("string"))


def parse_sku_list(text: Column) -> Column:
    """Parse text like ``['a', 'b']`` into an array of strings, preserving blank elements."""
    return transform(
        split_words(_strip_brackets(text)), lambda sku: btrim(sku, lit("' "))
    )


def parse_vector(text: Column) -> Column:
    """``[0.1, -8e-05]`` as an array of doubles. A blank or non-numeric element becomes NaN."""
    tokens = split_words(
        regexp_replace(_strip_brackets(text), NON_DECIMAL_PATTERN, "?")
    )
    return transform(
        tokens, lambda token: coalesce(token.try_cast("double"), lit(float("nan")))
    )


def round_to_integer_sql(text: str) -> str:
    """Return SQL that rounds a decimal string to an integer, half away from zero. Invalid input gives null."""
    return f"try_cast(regexp_replace({text}, '{NON_DECIMAL_PATTERN}', '?') AS decimal(38,0))"


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _strip_brackets(text: Column) -> Column:
    return btrim(text, lit("[] "))
