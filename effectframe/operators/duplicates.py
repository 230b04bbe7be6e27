"""Flag and number duplicate records, even when the table is heavily skewed towards one record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from effectframe.operators.joins import Lookup, join_lookups
from effectframe.operators.ranking import explode_range
from effectframe.storage.scratch import stage


def flag_duplicates(
    df: DataFrame, columns: Sequence[str], id_column: str, flag_col: str = "repeated"
) -> DataFrame:
    """Flag rows that match a row with a smaller id on all ``columns``."""
    counts_df = df.groupBy(*columns).agg(
        F.min(id_column).alias("_first_id"), count("*").alias("_copies")
    )
    duplicates = stage(counts_df.filter("_copies > 1").drop("_copies"))
    joined_df = join_lookups(df, Lookup(tuple(columns), duplicates))
    return joined_df.withColumn(
        flag_col, (col(id_column) > col("_first_id")).eqNullSafe(True)
    ).drop("_first_id")


def add_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per group as column ``name``, sorted by ``order`` and then by the remaining columns.

    Exact duplicates are collapsed to counts and exploded afterwards, so the window processes each distinct row once.
    """
    tiebreakers = [
        column for column in df.columns if column not in (*group_cols, *order)
    ]
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranges_df = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_last", F.sum("_copies").over(window))
        .withColumn("_first", col("_last") - col("_copies") + 1)
    )
    return explode_range(ranges_df, "_first", "_last", name).drop("_copies")
