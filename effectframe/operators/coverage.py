"""Check whether a row's keys, or the whole row, exist in another table. Null matches null and NaN matches NaN."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull, lit

from effectframe.functions.sql_text import quoted
from effectframe.operators.grouping import build_aggregate_lookups
from effectframe.operators.joins import (
    Lookup,
    broadcast_limit,
    join_lookups,
    null_safe_join,
)
from effectframe.storage.scratch import measure_size, stage


def flag_covered(
    df: DataFrame, known_df: DataFrame, keys: Sequence[str], flag_col: str = "covered"
) -> DataFrame:
    """Flag rows whose keys each exist in ``known_df``. Keys are checked separately, so the combination may be new."""
    lookups = build_aggregate_lookups(known_df, keys, lit(True), "_seen")
    joined_df = join_lookups(df, *lookups.values(), listed_once=True)
    return joined_df.withColumn(
        flag_col, expr(" AND ".join(f"{name} IS NOT NULL" for name in lookups))
    ).drop(*lookups)


def flag_known(
    df: DataFrame, known_df: DataFrame, columns: Sequence[str], flag_col: str = "known"
) -> DataFrame:
    """Flag rows that match a row of ``known_df`` on all ``columns``.

    The intersection of the two tables is computed first. It is usually small, so ``df`` rarely needs a shuffle.
    """
    quoted_cols = [quoted(name) for name in columns]
    input_keys = df.select(*quoted_cols)
    known_keys = known_df.select(*quoted_cols)
    if measure_size(input_keys).n_bytes <= broadcast_limit(df.sparkSession):
        common_keys = null_safe_join(
            known_keys, broadcast(input_keys), columns, "left_semi"
        ).distinct()
    else:
        # Deduplicate both sides so that the join has no hot keys.
        common_keys = null_safe_join(
            known_keys.distinct(), input_keys.distinct(), columns, "left_semi"
        )
    joined_df = join_lookups(
        df, Lookup(tuple(columns), stage(common_keys.withColumn(flag_col, lit(True))))
    )
    return joined_df.withColumn(flag_col, isnotnull(flag_col))


def drop_known(df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Drop rows that match a row of ``known_df`` on all columns that the two tables share by name."""
    common_cols = [name for name in df.columns if name in known_df.columns]
    if not common_cols:
        raise ValueError("The two tables share no column.")
    return (
        flag_known(df, known_df, common_cols, "_known")
        .filter("NOT _known")
        .drop("_known")
    )
