"""Cluster-level posting lists for the Jaccard join, and the candidate cluster pairs they generate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, expr, greatest, least

from effectframe.llm.tiling import BEST_PROFILE_EXPR, PROFILE_EXPR, may_reach_threshold
from effectframe.operators.joins import Lookup, join_lookups
from effectframe.storage.scratch import SizedDataFrame, stage

# A probed posting list with more clusters or unconnected sets than these limits triggers extra pruning passes.
# The limits affect only the execution strategy, never which links are found.
FEW_CLUSTERS = 48
MAX_FEW_UNCLUSTERED_SETS = 384


class ClusterPostingLists:
    """The clusters indexed in each posting list and the clusters that probe it. Lists are never expanded into set pairs.

    :param clusters: ``doc_id``, ``cluster``, and whether that cluster's sets are known to be ``connected``.
    """

    def __init__(self, index: DataFrame, clusters: SizedDataFrame):
        clustered_index = join_lookups(
            index, Lookup(("doc_id",), clusters), spread_by=("signature",)
        )
        agg_exprs = bool_or("probed").alias("probed"), count_if(
            ~col("connected")
        ).alias("n_loose")
        entries = stage(
            clustered_index.groupBy("signature", "side", "cluster", "connected").agg(
                *agg_exprs
            )
        )
        self._inside = entries.project("signature + side AS list", "cluster", "n_loose")
        self._looking = entries.frame.filter("probed").selectExpr(
            "signature - side AS list", "cluster", "connected"
        )

    def is_crowded(self) -> bool:
        """Return whether a long posting list is probed. Probe allocation avoids this unless sets are mostly boilerplate."""
        long_lists = self._lengths().filter(
            f"n_clusters > {FEW_CLUSTERS} OR n_loose > {MAX_FEW_UNCLUSTERED_SETS}"
        )
        return (
            long_lists.join(self._looking.select("list").distinct(), "list").count() > 0
        )

    def searching(self) -> DataFrame:
        """Return each ``cluster`` whose probes match a set it is not connected to, including all clusters in ``pairs``."""
        probe_stats = join_lookups(
            self._looking,
            Lookup(("list",), stage(self._lengths())),
            spread_by=("cluster",),
        )
        return probe_stats.filter(
            "n_clusters > 1 OR lowest != cluster OR NOT connected"
        ).select("cluster")

    def drop_hopeless_probes(self, members: DataFrame, percent: int) -> None:
        """Prune probes where the best-case profiles of the cluster and the list cannot reach the similarity threshold.

        :param members: ``cluster``, ``n_shingles`` and ``n_own`` of every set that may still need a link.
        """
        profiles = members.selectExpr("cluster", f"{PROFILE_EXPR} AS profile")
        cluster_lookup = Lookup(
            ("cluster",),
            stage(profiles.groupBy("cluster").agg(expr(BEST_PROFILE_EXPR))),
        )
        list_profiles = (
            join_lookups(self._inside.frame, cluster_lookup, spread_by=("list",))
            .groupBy("list")
            .agg(expr(BEST_PROFILE_EXPR))
        )
        list_lookup = Lookup(
            ("list",), stage(list_profiles.withColumnRenamed("profile", "best"))
        )
        probes = join_lookups(
            self._looking, cluster_lookup, list_lookup, spread_by=("cluster", "list")
        )
        self._looking = stage(
            probes.filter(may_reach_threshold("profile", "best", percent)).drop(
                "profile", "best"
            )
        ).frame

    def pairs(self) -> SizedDataFrame:
        """Return the candidate ``left`` and ``right`` cluster pairs that may contain a link that is still needed.

        True matches are found in both directions, so pairs found by only one side are dropped. Probes of a long list
        are spread across many tasks to avoid skew.
        """
        postings_lookup = Lookup(
            ("list",), self._inside.project("list", "cluster AS found")
        )
        matches = join_lookups(
            self._looking, postings_lookup, spread_by=("cluster",)
        ).dropna()
        pair_cols = least("cluster", "found").alias("left"), greatest(
            "cluster", "found"
        ).alias("right")
        is_mutual = expr(
            "bool_or(cluster <= found) AND bool_or(cluster >= found) AS mutual"
        )
        pairs = (
            matches.filter("cluster != found OR NOT connected")
            .groupBy(*pair_cols)
            .agg(is_mutual)
        )
        return stage(pairs.filter("mutual").drop("mutual"))

    def _lengths(self) -> DataFrame:
        agg_exprs = (
            "count(*) AS n_clusters",
            "sum(n_loose) AS n_loose",
            "min(cluster) AS lowest",
        )
        return self._inside.frame.groupBy("list").agg(*map(expr, agg_exprs))
