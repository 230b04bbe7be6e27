"""Exact row numbers and running totals within groups of any size, using only DataFrame functions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from effectframe.operators.joins import (
    SLICES_PER_PARTITION,
    Lookup,
    join_lookups,
    shuffle_partitions,
)
from effectframe.storage.scratch import stage


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the column values."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def rank_in_groups(
    df: DataFrame, group_by: str, order_by: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``group_size`` and a zero-based ``rank`` within each group, ordered by ``order_by``, then ``tiebreakers``."""
    return offsets_in_groups(
        df, group_by, order_by, tiebreakers, lit(1)
    ).withColumnRenamed("offset", "rank")


def offsets_in_groups(
    df: DataFrame,
    group_by: str,
    order_by: str,
    tiebreakers: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add ``group_size`` and ``offset``, the exclusive prefix sum of ``amount`` within each group.

    Rows are ordered by ``order_by``, which must be uniformly distributed over [0, 1), then by ``tiebreakers``. Each
    group is split into equal-width ranges according to its size, and the ranges are summed independently so that no
    task sorts an entire large group. The offsets do not depend on the range boundaries. ``df`` is read three times.
    Null keys form their own group.
    """
    group_sizes = stage(
        df.groupBy(group_by).agg(count("*").alias("group_size")),
        {"total": "sum(group_size)"},
    )
    n_slices = SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    rows_per_range = math.ceil((group_sizes.totals["total"] or 1) / n_slices)
    bucketed_df = join_lookups(
        df, Lookup((group_by,), group_sizes), spread_by=(order_by,)
    ).withColumn(
        "_range", floor(col(order_by) * ceil(col("group_size") / rows_per_range))
    )
    totals_df = bucketed_df.groupBy(group_by, "_range").agg(
        F.sum(amount).alias("total")
    )
    range_offset = F.sum("total").over(
        Window.partitionBy(group_by).orderBy("_range")
    ) - col("total")
    offset_lookup = Lookup(
        (group_by, "_range"),
        stage(totals_df.select(group_by, "_range", range_offset.alias("_before"))),
    )
    window = (
        Window.partitionBy(group_by, "_range")
        .orderBy(order_by, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("_before") + F.sum(amount).over(window) - amount
    return (
        join_lookups(bucketed_df, offset_lookup, spread_by=(order_by,))
        .withColumn("offset", offset)
        .drop("_range", "_before")
    )
