"""Rank rows within groups or globally, without sending a whole group or the whole table to a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from effectframe.functions.sql_text import quoted
from effectframe.operators.joins import shuffle_partitions
from effectframe.storage.scratch import SizedDataFrame, stage

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33

RANGE_CHUNK = 10_000


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in column ``place``.

    Spark pushes the row number filter down to a per-task limit before the shuffle, so a hot group sends at most ``k``
    rows from each task. It does so only up to a threshold; for larger ``k``, salted subgroups are limited first.
    """

    def take_top_k(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        ranked_df = input_df.withColumn(
            place,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order)),
        )
        return ranked_df.filter(col(place) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(
            df,
            *group_cols,
            pmod(xxhash64("*"), lit(shuffle_partitions(df.sparkSession))),
        )
    return take_top_k(df, *group_cols)


def global_top_k(
    df: DataFrame, order: Sequence[Column | str], k: int, place: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in ``place``. Only those rows enter the single-partition window."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(place, F.row_number().over(Window.orderBy(*order)))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``precedence`` per key, nulls lowest. Uses map-side partial aggregation."""
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    latest_df = df.groupBy(*map(quoted, keys)).agg(
        max_by(struct(*value_cols), struct(*precedence)).alias("_row")
    )
    return latest_df.select(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> SizedDataFrame:
    """Add a 0-based global row number as column ``name``, sorted by ``order``.

    The table is range-partitioned, sorted and staged, which keeps each row's position in its partition stable across
    task retries. The per-partition offsets are then added with a broadcast join.
    """
    staged = stage(
        df.orderBy(*order).withColumn("_serial", monotonically_increasing_id())
    )
    sorted_df = staged.frame.withColumn("_range", shiftright("_serial", _POSITION_BITS))
    partition_stats = sorted_df.groupBy("_range").agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - col("size") - col("first")
    joined_df = sorted_df.join(
        broadcast(partition_stats.select("_range", offset.alias("_offset"))), "_range"
    )
    row_number = (col("_serial") + col("_offset")).alias(name)
    return SizedDataFrame(
        joined_df.select(*map(quoted, df.columns), row_number),
        staged.n_rows,
        staged.n_bytes,
    )


def explode_range(
    df: DataFrame, start_col: str, end_col: str, name: str, longest: float = math.inf
) -> DataFrame:
    """Emit one row per integer from ``start_col`` to ``end_col`` inclusive, replacing both columns with ``name``.

    Long ranges are split into chunks and repartitioned before they are exploded. This scans ``df`` twice, unless
    ``longest``, an upper bound on the range length, is at most ``RANGE_CHUNK``.
    """
    if longest > RANGE_CHUNK:
        is_long = col(end_col) - col(start_col) >= RANGE_CHUNK
        chunks_df = df.filter(is_long).withColumn(
            start_col, explode(sequence(start_col, end_col, lit(RANGE_CHUNK)))
        )
        repartitioned_df = chunks_df.repartition(shuffle_partitions(df.sparkSession))
        df = df.filter(~is_long).unionByName(repartitioned_df)
    range_values = sequence(
        start_col, least(end_col, col(start_col) + (RANGE_CHUNK - 1))
    )
    return df.withColumn(name, explode(range_values)).drop(start_col, end_col)
