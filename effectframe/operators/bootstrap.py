"""Bootstrap a mean using exact n-out-of-n resampling, without materializing the resamples.

Rows are hash-partitioned into blocks by ID. Each resample's n draws are allocated to the blocks by recursively
bisecting the block list, with one seeded binomial draw per split. Each task deterministically recomputes the splits
leading to its own block, so the counts sum to exactly n with no coordination between tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from effectframe.operators.sampling import DEFAULT_SEED
from effectframe.shipping import register_pickle_by_value
from effectframe.storage.scratch import stage

register_pickle_by_value(__name__)

DEFAULT_RESAMPLES = 1000
BLOCK_ROWS = 16_384


def bootstrap_means(
    df: DataFrame,
    value_column: str,
    id_column: str,
    n_resamples: int = DEFAULT_RESAMPLES,
    seed: int = DEFAULT_SEED,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``resample, n, mean`` for the non-null values, if there are any. Resample 0 is the original data.

    Requires one shuffle of the rows and no global sort. There are at most sqrt(n) blocks, and their sizes are sent to
    every task.
    """
    non_null = stage(
        df.select(
            col(id_column).alias("id"), col(value_column).cast("double").alias("value")
        ).dropna()
    )
    n_blocks = max(min(non_null.n_rows // block_rows, math.isqrt(non_null.n_rows)), 1)
    blocks = non_null.frame.withColumn(
        "block", pmod(xxhash64("id"), lit(n_blocks))
    ).groupBy("block")
    block_sizes = dict(blocks.count().collect())
    block_offsets = np.cumsum(
        [0, *(block_sizes.get(block, 0) for block in range(n_blocks))]
    )

    def resample_block(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        block_index = key[0].as_py()
        values = np.sort(block["value"].to_numpy())
        counts = _block_draw_counts(block_index, block_offsets, n_resamples, seed)
        rng = np.random.default_rng([seed, block_index, block_index + 1])
        totals = [
            values[rng.integers(len(values), size=count)].sum() for count in counts
        ]
        sums = {"n": [len(values), *counts], "total": [values.sum(), *totals]}
        return pa.table({"resample": np.arange(n_resamples + 1), **sums})

    block_sums_df = blocks.applyInArrow(
        resample_block, "resample long, n long, total double"
    )
    return block_sums_df.groupBy("resample").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean")
    )


def _block_draw_counts(
    block_index: int, block_offsets: np.ndarray, n_resamples: int, seed: int
) -> np.ndarray:
    counts = np.full(n_resamples, block_offsets[-1])
    start, end = 0, len(block_offsets) - 1
    while end - start > 1:
        middle = (start + end) // 2
        left_fraction = (block_offsets[middle] - block_offsets[start]) / (
            block_offsets[end] - block_offsets[start]
        )
        left_counts = np.random.default_rng([seed, start, end]).binomial(
            counts, left_fraction
        )
        if block_index < middle:
            counts, end = left_counts, middle
        else:
            counts, start = counts - left_counts, middle
    return counts
