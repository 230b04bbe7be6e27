"""Features derived from a rating row. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    col,
    date_from_unix_date,
    floor,
    inline_outer,
    length,
    lit,
    rpad,
    split,
    struct,
    trunc,
    when,
)

from effectframe.functions.sql_text import quoted

# Bounds and step size of the star rating scale.
MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5

# Valid range of rating timestamps, in epoch seconds: after the epoch and before the year 2100.
MIN_VALID_TS = 1
MAX_VALID_TS = 4_102_444_799
SECONDS_PER_DAY = 86_400


def is_finite(col_name: str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null input."""
    return F.expr(f"abs(CAST({quoted(col_name)} AS DOUBLE)) < double('Infinity')")


def is_valid_rating(rating_col: str) -> Column:
    """Check whether a rating is one of the allowed values on the rating scale."""
    n_steps = round((MAX_RATING - MIN_RATING) / RATING_STEP)
    return col(rating_col).isin(
        [MIN_RATING + step * RATING_STEP for step in range(n_steps + 1)]
    )


def clip_to_scale(prediction_col: str) -> Column:
    value = col(prediction_col)
    return (
        when(value < MIN_RATING, MIN_RATING)
        .when(value > MAX_RATING, MAX_RATING)
        .otherwise(value)
    )


def utc_day(ts_col: str) -> Column:
    """Convert epoch seconds to a UTC date, or null if the timestamp is null or out of range."""
    seconds = col(ts_col)
    day = date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))
    return when(seconds.between(MIN_VALID_TS, MAX_VALID_TS), day)


def utc_month(ts_col: str) -> Column:
    """Return the first day of the UTC month, or null if the timestamp is null or out of range."""
    return trunc(utc_day(ts_col), "month")


def genre_count(genres_col: str) -> Column:
    """Count the distinct, non-empty genres in a ``|``-separated list. Null input returns null."""
    return array_size(array_remove(array_distinct(split(genres_col, r"\|")), ""))


def floor_power_of_ten(count: Column) -> Column:
    """Round a positive count down to a power of ten, using its digit count to avoid floating-point error."""
    return rpad(lit("1"), length(count.cast("string")), "0").cast("long")


def with_columns_computed_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so Catalyst cannot inline them into downstream lambdas or filters."""
    temp_names = {name: f"_once_{name}" for name in columns}
    computed_df = input_df.select(
        "*", *(expr.alias(temp_names[name]) for name, expr in columns.items())
    )
    struct_col = struct(*(col(temp_names[name]).alias(name) for name in columns))
    return computed_df.select("*", inline_outer(array(struct_col))).drop(
        *temp_names.values()
    )
