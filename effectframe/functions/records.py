"""Parse ``::``-delimited records. Malformed input yields nulls instead of raising, and quotes are literal characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    isnull,
    lit,
    replace,
    split,
    when,
)

# Export format: the field delimiter and the field order of rating and catalog records.
SEPARATOR = "::"
RATING_FIELDS = ("user_id", "movie_id", "rating", "ts")
CATALOG_FIELDS = ("movie_id", "title", "genres")

# Spark's casts also accept tabs, exponents, "NaN" and similar input, so validate the format explicitly.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer (optional sign, ASCII digits, optional space padding), or return null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite number in plain decimal notation (optional space padding), or return null if invalid."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def to_tab_separated(line: Column | str) -> Column:
    """Replace every field delimiter in the line with a tab."""
    return replace(line, lit(SEPARATOR), lit("\t"))


def parse_ratings(lines_df: DataFrame, text_col: str = "line_text") -> DataFrame:
    """Parse ``user::movie::rating::ts`` lines, adding ``n_fields``, four typed columns and the ``ok`` validity flag."""
    user_id, movie_id, rating, ts = (
        get("_pieces", position) for position in range(len(RATING_FIELDS))
    )
    fields = {
        "n_fields": array_size("_pieces"),
        "user_id": parse_integer(user_id),
        "movie_id": parse_integer(movie_id),
        "rating": parse_decimal(rating),
        "ts": parse_integer(ts),
    }
    parsed_df = (
        lines_df.withColumn("_pieces", split(text_col, SEPARATOR))
        .withColumns(fields)
        .drop("_pieces")
    )
    return parsed_df.withColumn("ok", rating_rejection_reason().isNull())


def parse_catalog(lines_df: DataFrame, text_col: str = "line_text") -> DataFrame:
    """Parse ``movie::title::genres`` lines, adding the three columns and the ``ok`` validity flag.

    ``genres`` contains everything after the second delimiter. A missing ``title`` or ``genres`` defaults to the empty
    string.
    """
    movie_id, title, genres = (
        get("_pieces", position) for position in range(len(CATALOG_FIELDS))
    )
    fields = {
        "movie_id": parse_integer(movie_id),
        "title": coalesce(title, lit("")),
        "genres": coalesce(genres, lit("")),
    }
    raw_fields = split(text_col, SEPARATOR, len(CATALOG_FIELDS))
    parsed_df = (
        lines_df.withColumn("_pieces", raw_fields).withColumns(fields).drop("_pieces")
    )
    return parsed_df.withColumn("ok", catalog_rejection_reason().isNull())


def rating_rejection_reason() -> Column:
    """Return the rejection reason for a row from ``parse_ratings``, or null if the row is valid."""
    reason = when(col("n_fields") != len(RATING_FIELDS), "wrong number of fields")
    for name in RATING_FIELDS:
        reason = reason.when(isnull(name), f"invalid {name}")
    return reason


def catalog_rejection_reason() -> Column:
    """Return the rejection reason for a row from ``parse_catalog``, or null if the row is valid."""
    return when(isnull("movie_id"), "invalid movie_id")
