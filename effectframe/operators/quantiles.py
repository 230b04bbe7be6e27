"""Compute exact quantiles of a column of any size without sorting it.

Spark's exact ``percentile`` keeps every distinct value in one task. Instead, a histogram locates the target ranks, and
only the bins that contain them are rescanned at a finer resolution. A discrete column such as a star rating needs one
scan; for a continuous column, each further scan narrows the range by a factor of ``FINE_BINS``.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2, signum, when

from effectframe.functions.features import is_finite
from effectframe.functions.sql_text import quoted

# The first histogram is logarithmic, as the range is not known yet. Doubles span about 2,100 powers of two.
BINS_PER_DOUBLING = 64
FINE_BINS = 1024


class Bin(NamedTuple):
    lowest: float
    highest: float
    n: int


@dataclass(frozen=True)
class Quantile:
    value: float
    n_at_or_below: int


def first_histogram(df: DataFrame, column: str) -> list[Bin]:
    """Return the sorted, non-empty bins of a log-scale histogram of the finite values of ``column``."""
    return _compute_histogram(
        _select_finite_values(df, column),
        signum("value"),
        floor(log2(F.abs("value")) * BINS_PER_DOUBLING),
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[Fraction],
    bins: Sequence[Bin] | None = None,
) -> list[Quantile]:
    """Return linearly interpolated quantiles of the finite values of ``column``, or an empty list if there are none.

    :param bins: a precomputed histogram of these values, which saves the first scan.
    """
    values_df, bins = _select_finite_values(df, column), (
        first_histogram(df, column) if bins is None else bins
    )
    if not bins:
        return []
    positions = [
        probability * (sum(b.n for b in bins) - 1) for probability in probabilities
    ]
    ranks = {
        rank
        for position in positions
        for rank in (math.floor(position), math.ceil(position))
    }

    while True:
        cumulative_counts = list(accumulate(b.n for b in bins))
        bin_by_rank = {
            rank: bins[bisect_right(cumulative_counts, rank)] for rank in ranks
        }
        bins_to_split = {b for b in bin_by_rank.values() if b.lowest < b.highest}
        if not bins_to_split:
            break
        bins = sorted(
            [b for b in bins if b not in bins_to_split]
            + _subdivide_bins(values_df, sorted(bins_to_split))
        )

    quantiles = []
    for position in positions:
        lower, upper = (
            Fraction(bin_by_rank[rank].lowest)
            for rank in (math.floor(position), math.ceil(position))
        )
        value = float(lower + (upper - lower) * (position % 1))
        quantiles.append(Quantile(value, sum(b.n for b in bins if b.highest <= value)))
    return quantiles


def _select_finite_values(df: DataFrame, column: str) -> DataFrame:
    return df.filter(is_finite(column)).select(
        col(quoted(column)).cast("double").alias("value")
    )


def _compute_histogram(values_df: DataFrame, *bin_keys: Column) -> list[Bin]:
    histogram_df = values_df.groupBy(*bin_keys).agg(
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        count("*").alias("n"),
    )
    return sorted(Bin(*row) for row in histogram_df.select(*Bin._fields).collect())


def _subdivide_bins(values_df: DataFrame, bins: Sequence[Bin]) -> list[Bin]:
    """Split each bin into equal-width sub-bins. Its min and max always separate, so this converges to single values."""
    value = col("value")
    in_any_bin, bin_id = lit(False), lit(None)
    for index, b in enumerate(bins):
        in_bin = value.between(b.lowest, b.highest)
        offset = floor((value - b.lowest) / (b.highest - b.lowest) * (FINE_BINS - 1))
        in_any_bin = in_any_bin | in_bin
        bin_id = when(in_bin, offset + index * FINE_BINS).otherwise(bin_id)
    return _compute_histogram(values_df.filter(in_any_bin), bin_id)
