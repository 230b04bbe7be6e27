"""Partition the comparisons between clusters of sets into tiles, and prune tiles that cannot contain a match.

The ``n_own`` shingles unique to a set appear in none of its intersections and in all of its unions. This gives an upper
bound on the Jaccard similarity of two sets, or two blocks of sets, without reading them. Pages that share a template
look similar to the index, but are never compared if each has too much unique content. Pruning never drops a true match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from effectframe.llm.numbering import deterministic_uniform
from effectframe.operators.joins import Lookup, join_lookups
from effectframe.storage.scratch import SizedDataFrame, stage

# Target size of a block of texts. Short texts count as MIN_TEXT_BYTES, which also bounds the rows per block.
BLOCK_BYTES = 2 << 20
MIN_TEXT_BYTES = 2 << 10

# Statistics used by the upper bound: for a single set, and the best case over a group of sets.
PROFILE_EXPR = "struct(n_shingles - n_own AS shared, n_own AS own, n_shingles AS size)"
BEST_PROFILE_EXPR = "struct(max(profile.shared) AS shared, min(profile.own) AS own, min(profile.size) AS size) AS profile"

# Blocks are filled by fraction of unique shingles and then by set size, so the sets in a block have similar profiles.
_STRATUM_EXPR = "(100 * n_own div n_shingles) * 1000 + floor(8 * log2(n_shingles))"

_BLOCK_KEY = ("cluster", "block")


class Tiling:
    """The comparisons between pairs of ``left`` and ``right`` clusters, split into tiles of one block per side.

    :param members: One row per set, with ``cluster``, ``doc_id``, ``weight``, ``n_shingles`` and ``n_own``.
    """

    def __init__(self, members: DataFrame, pairs: DataFrame, percent: int):
        self._percent = percent
        self._placed = _assign_blocks(members)
        self._blocks = stage(
            self._placed.frame.groupBy(*_BLOCK_KEY).agg(expr(BEST_PROFILE_EXPR))
        )
        cluster_aggs = (
            F.min("block").alias("first"),
            F.max("block").alias("last"),
            expr(BEST_PROFILE_EXPR),
        )
        clusters = self._blocks.as_frame(
            self._blocks.frame.groupBy("cluster").agg(*cluster_aggs)
        )
        cluster_lookups = (
            Lookup(
                (side,),
                clusters.project(
                    f"cluster AS `{side}`", f"struct(first, last, profile) AS {alias}"
                ),
            )
            for side, alias in (("left", "a"), ("right", "b"))
        )
        candidate_pairs = join_lookups(
            pairs, *cluster_lookups, spread_by=("left", "right")
        ).filter(self._may_link("a.profile", "b.profile"))
        self.pairs = stage(
            candidate_pairs,
            {"is_crowded": "bool_or(a.last > a.first AND b.last > b.first)"},
        )
        self.is_crowded = self.pairs.totals["is_crowded"]

    def seats(self, every_tile: bool = True) -> DataFrame:
        """Return the tile and side assignments of each set, omitting those with no possible match on the other side.

        If ``every_tile`` is false, each block is paired only with the first block of the other cluster, whose sets have
        the lowest fraction of unique shingles. This covers all tiles unless ``is_crowded`` is true.
        """
        left_blocks = self.pairs.frame.withColumn(
            "i", expr("explode(sequence(a.first, a.last))")
        )
        right_blocks_expr = "sequence(if(`left` = `right`, i, b.first), b.last)"
        if not every_tile:
            right_blocks_expr = f"CASE WHEN i = a.first THEN {right_blocks_expr} WHEN `left` != `right` THEN array(b.first) END"
        tiles = left_blocks.repartition("left", "right", "i").selectExpr(
            "`left`", "`right`", "i", f"explode({right_blocks_expr}) AS j"
        )
        profile_lookups = (
            Lookup(
                (side, block_column),
                self._blocks.project(
                    f"cluster AS `{side}`",
                    f"block AS {block_column}",
                    f"profile AS {alias}",
                ),
            )
            for side, block_column, alias in (("left", "i", "a"), ("right", "j", "b"))
        )
        candidate_tiles = join_lookups(
            tiles, *profile_lookups, spread_by=tuple(tiles.columns)
        ).filter(self._may_link("a", "b"))
        tile_sides = candidate_tiles.selectExpr(
            "xxhash64(`left`, i, `right`, j) AS tile",
            "stack(2, `left`, i, true, b, `right`, j, false, a) AS (cluster, block, on_left, opposite)",
        )
        assignments = join_lookups(
            tile_sides, Lookup(_BLOCK_KEY, self._placed), spread_by=("tile",)
        )
        return stage(
            assignments.filter(self._may_link("profile", "opposite")).select(
                "tile", "on_left", "doc_id"
            )
        ).frame

    def _may_link(self, one: str, other: str) -> Column:
        return may_reach_threshold(one, other, self._percent)


def may_reach_threshold(one: str, other: str, percent: int) -> Column:
    """Return a predicate for whether sets with these two profiles could reach the Jaccard threshold."""
    max_intersection = f"least({one}.shared, {other}.shared)"
    min_differences = (
        f"greatest({side}.own, {side}.size - {max_intersection})"
        for side in (one, other)
    )
    return expr(
        f"100 * {max_intersection} >= {percent} * ({' + '.join([max_intersection, *min_differences])})"
    )


def _assign_blocks(members: DataFrame) -> SizedDataFrame:
    """Assign each set to a block, using its stratum's cumulative offset in the cluster plus a random offset within it."""
    stratified = members.selectExpr(
        "cluster",
        "doc_id",
        "weight",
        f"{PROFILE_EXPR} AS profile",
        f"{_STRATUM_EXPR} AS grade",
    )
    strata = stratified.groupBy("cluster", "grade").agg(F.sum("weight").alias("width"))
    stratum_offset = F.sum("width").over(
        Window.partitionBy("cluster").orderBy("grade")
    ) - col("width")
    offset_lookup = Lookup(
        ("cluster", "grade"), stage(strata.withColumn("before", stratum_offset))
    )
    block = floor(
        (col("before") + deterministic_uniform(0, "doc_id") * col("width"))
        / BLOCK_BYTES
    ).alias("block")
    return stage(
        join_lookups(stratified, offset_lookup, spread_by=("doc_id",)).select(
            "cluster", block, "doc_id", "profile"
        )
    )
