"""Task-level helpers that allocate exact block counts to shards, as if all blocks had been globally shuffled.

Each tree node covers a range of shards and holds a range of draws per source. Its left child receives a multivariate
hypergeometric sample of those draws, sized to the capacity of its shards, and its right child receives the remainder.
Each node has its own random stream, so the result does not depend on which task splits it or how often it is recomputed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from effectframe.llm.arrays import GOLDEN, counts_to_offsets, mix64
from effectframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Each group of sources owns the global draw indices in [start, end).
NODES_SCHEMA = "start long, end long, low long, high long, ordinal long, first_draw long, n_draws long, first_seat long"

FEISTEL_ROUNDS = 6


def shard_range_capacity(n_draws: int, n_shards: int, low: int, high: int) -> int:
    """Return how many of ``n_draws`` go to the shards in ``[low, high)`` under round-robin assignment."""
    draws_per_shard, remainder = divmod(n_draws, n_shards)
    return draws_per_shard * (high - low) + min(max(remainder - low, 0), high - low)


def sample_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the per-category counts of a uniform sample of ``sample_size`` items. Exact even for billions of items.

    Bernoulli sampling gives a uniform sample of approximately the requested size. Correcting the small difference by
    adding or removing items uniformly at random keeps the sample uniform.
    """
    sampled = rng.binomial(counts, sample_size / max(counts.sum(), 1))
    excess = int(sampled.sum()) - sample_size
    pool = sampled if excess > 0 else counts - sampled
    adjusted_categories = np.searchsorted(
        np.cumsum(pool),
        rng.choice(int(pool.sum()), abs(excess), replace=False),
        "right",
    )
    return sampled - np.sign(excess) * np.bincount(
        adjusted_categories, minlength=len(counts)
    )


def split_node(node: pa.Table, n_shards: int, n_levels: int, seed: int) -> pa.Table:
    """Return the descendants ``n_levels`` below a node, stopping early at single shards.

    Sources with no draws are omitted. For a single shard, ``first_seat`` is the offset of the row's first draw among
    all draws of that shard.
    """
    node = node.sort_by("ordinal")
    start, end, root_low, root_high = (
        node[name][0].as_py() for name in ("start", "end", "low", "high")
    )

    def split_range(
        low: int, high: int, draw_ranges: np.ndarray, remaining_levels: int
    ) -> Iterator[np.ndarray]:
        ordinals, first_draws, counts = draw_ranges = draw_ranges[:, draw_ranges[2] > 0]
        if not (remaining_levels and high - low > 1 and len(counts)):
            shard_offsets = (
                shard_range_capacity(start, n_shards, low, high)
                + counts_to_offsets(counts)[:-1]
            )
            yield np.vstack(
                [
                    np.repeat([[start], [end], [low], [high]], len(counts), axis=1),
                    draw_ranges,
                    shard_offsets,
                ]
            )
            return
        mid = (low + high) // 2
        capacity = shard_range_capacity(end, n_shards, low, mid) - shard_range_capacity(
            start, n_shards, low, mid
        )
        left_counts = sample_hypergeometric(
            counts, capacity, np.random.default_rng([seed % 2**64, start, low, high])
        )
        yield from split_range(
            low,
            mid,
            np.array([ordinals, first_draws, left_counts]),
            remaining_levels - 1,
        )
        yield from split_range(
            mid,
            high,
            np.array([ordinals, first_draws + left_counts, counts - left_counts]),
            remaining_levels - 1,
        )

    sources = np.array(
        [node[name].to_numpy() for name in ("ordinal", "first_draw", "n_draws")]
    )
    return pa.table(
        list(np.hstack(list(split_range(root_low, root_high, sources, n_levels)))),
        node.column_names,
    )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``. Out-of-range indices are unchanged.

    Uses a Feistel network over the next even power of two, with cycle walking until the result is in range (Black and
    Rogaway, 2002). No lookup table is needed, so any task can shuffle any part of a source.
    """
    half_bits = ((np.frexp(np.maximum(sizes - 1, 1))[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    keys = keys.astype(np.uint64)
    pending = np.flatnonzero(values < sizes)
    while len(pending):
        shift, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << shift) - np.uint64(1)
        left = values[pending] >> shift
        right = values[pending] & mask
        for _ in range(FEISTEL_ROUNDS):
            key = mix64(key + GOLDEN)
            left, right = right, left ^ (mix64(right + key) & mask)
        values[pending] = left << shift | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
