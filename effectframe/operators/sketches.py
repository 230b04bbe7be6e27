"""Approximate profiling of large tables using fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
)

from effectframe.functions.features import is_finite
from effectframe.storage.scratch import create_local_df

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
DISTINCT_PRECISION = 13


def approx_quantiles(column: Column | str, probabilities: Sequence[float]) -> Column:
    return percentile_approx(column, list(probabilities), QUANTILE_ACCURACY)


def approx_distinct(column: str) -> Column:
    """Estimate the number of distinct non-null values. Small counts are exact in practice."""
    return hll_sketch_estimate(hll_sketch_agg(column, DISTINCT_PRECISION))


def approx_quantile_bins(df: DataFrame, column: str, n_bins: int = 4) -> DataFrame:
    """Split a column's finite values into bins of approximately equal frequency.

    Returns ``band`` (the 1-based bin number), ``upper_break`` and ``n_rows`` (the exact row count).
    """
    values_df = df.filter(is_finite(column)).select(
        col(column).cast("double").alias("value")
    )
    probabilities = [i / n_bins for i in range(1, n_bins)]
    inner_breaks, max_value = values_df.agg(
        approx_quantiles("value", probabilities), F.max("value")
    ).first()
    breaks = [] if max_value is None else [*inner_breaks, max_value]
    cumulative_counts = values_df.agg(
        lit(0), *(count_if(col("value") <= bound) for bound in breaks)
    ).first()
    bins = [
        (i, bound, cumulative_counts[i] - cumulative_counts[i - 1])
        for i, bound in enumerate(breaks, start=1)
    ]
    return create_local_df(
        df.sparkSession, bins, "band int, upper_break double, n_rows long"
    )
