"""An exact Jaccard self-join of word shingles by universe partitioning (Deng, Li, Wen and Feng, VLDB 2015).

Two similar sets differ in at most ``reach`` shingles. A one-step probe of a segment finds the sets with an identical
subset in that segment; a two-step probe also finds those that differ by one shingle. By the pigeonhole principle, any
``reach + 1`` steps find every match, so each set chooses the steps with the shortest posting lists.

1. Prefilter. A set with more than ``reach`` unique subsets cannot match and is skipped. Identical sets are
   deduplicated.
2. Index the subsets and one-deletion neighbourhoods of the remaining sets, and allocate their probes by cost.
3. Verify. Each set with a candidate is compared with its anchor, the most central set in its posting lists, which
   connects a group of near-duplicates in linear time. The other candidates are compared block by block, unless they
   are already connected or have too many unique shingles.
4. If a large many-to-many comparison remains, run linear pruning passes first. Each set is compared with the set that
   shares its rarest subsets. Shingles exclusive to a resulting component then count as unique to its members, and
   probes that cannot produce a link are pruned. Next, each block is compared with just one other block. Only the
   remaining candidates are compared exhaustively.

Posting lists are never truncated or expanded into document pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from effectframe.llm.cluster_lists import ClusterPostingLists
from effectframe.llm.columns import PassthroughColumns, select_id_and_text, named
from effectframe.llm.numbering import deterministic_uniform
from effectframe.llm.parcels import PARCELS_SCHEMA, RECORDS_AT_ONCE
from effectframe.llm.segment_index import (
    INDEX_SCHEMA,
    SINGLETON_COUNTS_SCHEMA,
    allocate_probes,
    family_shingles,
    count_posting_list_entries,
    list_lengths,
    count_singleton_subsets,
    lone_totals,
    segment_subsets,
    single_shingles,
    pack_subsets,
)
from effectframe.llm.shingles import (
    LINKS_SCHEMA,
    SETS_SCHEMA,
    SimilarityConfig,
    summarize_shingle_sets,
    verified_links,
)
from effectframe.llm.tiling import MIN_TEXT_BYTES, Tiling
from effectframe.operators.components import find_component_roots
from effectframe.operators.joins import (
    Lookup,
    join_lookups,
    semi_join,
    anti_join,
    shuffle_partitions,
)
from effectframe.operators.ranking import latest_per_key
from effectframe.storage.scratch import SizedDataFrame, stage, stage_result

# Bucketed shuffles use more partitions than the session default if a task would otherwise get more buckets than this.
BUCKETS_PER_TASK = 4

_DOC_KEY = ("doc_id",)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative_id`` for each document.

    ``component_id`` is the smallest ID in the document's connected component, and ``representative_id`` is the smallest
    ID with an identical shingle set. Either may be the document's own ID.

    Null or empty text has no shingles and forms a singleton group; all other text is compared in full. Each ID must
    identify a single text. Rows with a null ID are dropped, and duplicate rows each produce an output row. Other
    columns are ignored, and an empty input returns an empty DataFrame.
    """

    def compute_groups() -> DataFrame:
        self_join = _SimilaritySelfJoin(
            select_id_and_text(docs, id_column, text_column), similarity
        )
        roots = self_join.roots()
        component_ids = stage(
            roots.frame.groupBy("root").agg(F.min("node").alias("component_id"))
        )
        labelled_nodes = join_lookups(
            roots.frame, Lookup(("root",), component_ids), spread_by=("node",)
        )
        component_lookup = Lookup(
            ("representative_id",),
            stage(
                labelled_nodes.selectExpr("node AS representative_id", "component_id")
            ),
        )
        component_col = coalesce("component_id", "representative_id").alias(
            "component_id"
        )
        members = join_lookups(
            self_join.membership(), component_lookup, spread_by=_DOC_KEY
        )
        return members.select(
            "doc_id", "n_shingles", component_col, "representative_id"
        )

    return stage_result(docs.sparkSession, compute_groups).frame


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return all similar pairs of ``near_duplicate_groups`` representatives: IDs ``a < b``, ``n_common`` and ``n_union``.

    The output is quadratic in the size of a near-duplicate group. Edge cases are handled as in ``near_duplicate_groups``.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    return stage_result(
        docs.sparkSession, lambda: _SimilaritySelfJoin(texts, similarity).every_link()
    ).frame


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row for the smallest ID in each group, plus all rows with a null ID, preserving the input columns.

    If several rows share that ID, one is chosen deterministically, regardless of order. Only those rows are shuffled.
    """
    groups = near_duplicate_groups(docs, similarity, id_column, text_column)
    id_stats = groups.groupBy("doc_id").agg(
        count("*").alias("n_rows"), F.min("component_id").alias("component_id")
    )
    keep_condition = "doc_id = component_id"
    duplicate_ids = stage(
        id_stats.filter(f"n_rows > 1 OR NOT {keep_condition}"),
        {"any_repeated": f"bool_or({keep_condition})"},
    )
    passthrough = PassthroughColumns(docs, doc_id=named(id_column).cast("long"))
    deduplicated_df = anti_join(passthrough.frame, duplicate_ids, _DOC_KEY)
    if duplicate_ids.totals["any_repeated"]:
        repeated_rows = semi_join(
            passthrough.frame,
            duplicate_ids.as_frame(duplicate_ids.frame.filter(keep_condition)),
            _DOC_KEY,
        )
        deduplicated_df = deduplicated_df.union(
            latest_per_key(repeated_rows, _DOC_KEY, [to_json(struct("*"))])
        )
    return passthrough.restore(deduplicated_df)


class _SimilaritySelfJoin:
    """Prefilters, indexes and self-joins the shingle sets of a DataFrame with ``doc_id`` and ``text`` columns."""

    def __init__(self, texts: DataFrame, similarity: SimilarityConfig):
        self._similarity = similarity
        set_summaries = texts.mapInArrow(
            lambda batches: summarize_shingle_sets(batches, similarity), SETS_SCHEMA
        )
        self._sets = stage(set_summaries, {"n_subsets": "coalesce(sum(n_segments), 0)"})
        self._classes = self._screen(texts)
        self._texts = stage(
            semi_join(
                texts, self._classes.project("representative_id AS doc_id"), _DOC_KEY
            )
        )
        if self._texts.n_rows > self._classes.n_rows:
            self._texts = stage(self._texts.frame.distinct())
        self._index = self._allocate()
        self._anchored = self._choose_anchors()

    def membership(self) -> DataFrame:
        sets = join_lookups(
            self._sets.frame, Lookup(("digest",), self._classes), spread_by=_DOC_KEY
        )
        return sets.select(
            "doc_id",
            "n_shingles",
            coalesce("representative_id", "doc_id").alias("representative_id"),
        )

    def roots(self) -> SizedDataFrame:
        """Return ``node`` and ``root`` for each linked representative. Nodes in the same component share a root."""
        # Stage the links so two Python operators do not run in one task, which would double the workers per executor.
        roots = find_component_roots(
            stage(self._links_to_anchors(self._anchored)).frame
        )
        profiles = None
        for include_all_tiles in (False, True):
            clusters = self._clusters(roots)
            posting_lists = ClusterPostingLists(self._index, clusters)
            if posting_lists.is_crowded():
                profiles = profiles or self._profiles(
                    clusters, posting_lists.searching()
                )
                roots = _connected(
                    roots,
                    self._links_to_anchors(self._choose_relatives(profiles), profiles),
                )
                profiles = self._family_profiles(profiles, roots)
                posting_lists.drop_hopeless_probes(
                    clusters.frame.join(profiles.frame, "doc_id"),
                    self._similarity.percent,
                )
            if not (pairs := posting_lists.pairs()).n_rows:
                break
            profiles = profiles or self._profiles(
                clusters, _explode_pair_clusters(pairs)
            )
            tiling = self._tiling(clusters, profiles, pairs)
            if tiling.pairs.n_rows:
                roots = _connected(roots, self._verify(tiling.seats(include_all_tiles)))
            if not tiling.is_crowded:
                break
        return roots

    def every_link(self) -> DataFrame:
        cluster_cols = {
            "cluster": _cluster_id("around", "anchor"),
            "connected": lit(False),
        }
        clusters = stage(self._anchored.withColumns(cluster_cols).drop("anchor"))
        pairs = ClusterPostingLists(self._index, clusters).pairs()
        tiling = self._tiling(
            clusters, self._profiles(clusters, _explode_pair_clusters(pairs)), pairs
        )
        return self._verify(tiling.seats(), every_link=True).distinct()

    def _tiling(
        self, clusters: SizedDataFrame, profiles: SizedDataFrame, pairs: SizedDataFrame
    ) -> Tiling:
        return Tiling(
            clusters.frame.join(profiles.frame, "doc_id"),
            pairs.frame,
            self._similarity.percent,
        )

    def _screen(self, texts: DataFrame) -> SizedDataFrame:
        """Return the digest, size and smallest ID of each distinct set that may have a match."""
        singleton_counts = self._count_lone(
            texts, segment_subsets, self._sets.totals["n_subsets"]
        )
        set_bands = self._sets.frame.select(
            "*", inline(arrays_zip("bands", "reaches")).alias("band", "reach")
        )
        candidates = set_bands.join(
            singleton_counts, ["doc_id", "band"], "left"
        ).filter("coalesce(n_lone, 0) <= reach")
        size_exprs = (
            "max(n_shingles) AS set_size",
            "max(n_segments + size(bands) * n_shingles) AS n_entries",
        )
        distinct_sets = candidates.groupBy("digest").agg(
            F.min("doc_id").alias("representative_id"), *map(expr, size_exprs)
        )
        return stage(distinct_sets, {"n_entries": "coalesce(sum(n_entries), 0)"})

    def _count_lone(
        self, texts: DataFrame, subset_fn: Callable, n_subsets: int
    ) -> DataFrame:
        """Count, per ID and band, the subsets from ``subset_fn`` that occur under no other ID. Zero counts are omitted."""
        similarity = self._similarity
        n_buckets = n_subsets // RECORDS_AT_ONCE + 1
        subsets = texts.mapInArrow(
            lambda batches: pack_subsets(batches, subset_fn, similarity, n_buckets),
            PARCELS_SCHEMA,
        )
        partial_counts = _group_by_bucket(subsets, n_buckets).applyInArrow(
            lambda bucket: count_singleton_subsets(bucket, n_buckets), PARCELS_SCHEMA
        )
        return _group_by_bucket(partial_counts, n_buckets).applyInArrow(
            lone_totals, SINGLETON_COUNTS_SCHEMA
        )

    def _profiles(
        self, clusters: SizedDataFrame, candidate_clusters: DataFrame
    ) -> SizedDataFrame:
        """Return the size of each set in ``candidate_clusters`` and how many of its shingles are unique among those sets."""
        sizes = self._classes.frame.selectExpr(
            "representative_id AS doc_id", "set_size AS n_shingles"
        )
        candidate_ids = semi_join(
            clusters.frame, stage(candidate_clusters.distinct()), ["cluster"]
        )
        sets = stage(
            sizes.join(candidate_ids, "doc_id", "left_semi"),
            {"n_shingles": "coalesce(sum(n_shingles), 0)"},
        )
        singleton_counts = self._count_lone(
            semi_join(self._texts.frame, sets, _DOC_KEY),
            single_shingles,
            sets.totals["n_shingles"],
        )
        sets_with_counts = sets.frame.join(singleton_counts, "doc_id", "left")
        return stage(
            sets_with_counts.selectExpr(
                "doc_id", "n_shingles", "coalesce(n_lone, 0) AS n_own"
            )
        )

    def _family_profiles(
        self, profiles: SizedDataFrame, roots: SizedDataFrame
    ) -> SizedDataFrame:
        """Tighten profiles for cross-component links: a set's overlap with other components is at most its component's."""
        profiles_with_roots = join_lookups(
            profiles.frame,
            Lookup(_DOC_KEY, roots.project("node AS doc_id", "root")),
            unique_by=_DOC_KEY,
        )
        members = stage(
            profiles_with_roots.withColumn("root", coalesce("root", "doc_id")),
            {"all": "sum(n_shingles)"},
        )
        texts = join_lookups(
            self._texts.frame, Lookup(_DOC_KEY, members), unique_by=_DOC_KEY
        ).dropna(subset="root")
        n_subsets = 2 * (members.totals["all"] or 0)
        singleton_counts = self._count_lone(
            texts.selectExpr("root AS doc_id", "text"), family_shingles, n_subsets
        )
        n_shared = expr("sum(if(band = 1, n_lone, -n_lone)) AS n_shared")
        overlap_lookup = Lookup(
            ("root",),
            stage(singleton_counts.groupBy(col("doc_id").alias("root")).agg(n_shared)),
        )
        members_with_overlap = join_lookups(
            members.frame, overlap_lookup, spread_by=_DOC_KEY
        )
        return stage(
            members_with_overlap.selectExpr(
                "doc_id",
                "n_shingles",
                "greatest(n_own, n_shingles - n_shared) AS n_own",
            )
        )

    def _allocate(self) -> DataFrame:
        """Build the index: emit entries per block of texts, compute posting list lengths, and choose probes by cost."""
        similarity = self._similarity
        n_buckets = self._classes.totals["n_entries"] // RECORDS_AT_ONCE + 1
        block_id = pmod(xxhash64("doc_id"), lit(n_buckets))
        blocks = _group_by_bucket(
            self._texts.frame.withColumn("block", block_id), n_buckets, "block"
        )
        entries = blocks.applyInArrow(
            lambda texts: count_posting_list_entries(texts, similarity, n_buckets),
            PARCELS_SCHEMA,
        )
        lengths = _group_by_bucket(entries, n_buckets).applyInArrow(
            list_lengths, PARCELS_SCHEMA
        )
        index = blocks.cogroup(_group_by_bucket(lengths, n_buckets)).applyInArrow(
            lambda texts, packed_lengths: allocate_probes(
                texts, packed_lengths, similarity
            ),
            INDEX_SCHEMA,
        )
        return stage(index).frame

    def _choose_anchors(self) -> DataFrame:
        """Return each set's ``weight`` and ``anchor``, the set that is most often the centre of its posting lists."""
        postings = self._index.filter("standing > 0")
        ranked_postings = postings.withColumn(
            "standing", col("standing") + deterministic_uniform(0, "doc_id")
        )
        centres = stage(
            ranked_postings.groupBy("signature").agg(
                max_by("doc_id", "standing").alias("anchor")
            )
        )
        vote_counts = (
            join_lookups(postings, Lookup(("signature",), centres), spread_by=_DOC_KEY)
            .groupBy("doc_id", "anchor")
            .count()
        )
        top_anchors = vote_counts.groupBy("doc_id").agg(
            max_by("anchor", col("count") + deterministic_uniform(0, "anchor")).alias(
                "anchor"
            )
        )
        anchors = top_anchors.join(
            self._index.filter("probed").select("doc_id").distinct(), "doc_id"
        )
        weights = self._texts.frame.selectExpr(
            "doc_id", f"greatest(octet_length(text), {MIN_TEXT_BYTES}) AS weight"
        )
        anchored_sets = weights.distinct().join(anchors, "doc_id", "left")
        return stage(
            anchored_sets.withColumn("anchor", coalesce("anchor", "doc_id"))
        ).frame

    def _choose_relatives(self, sets: SizedDataFrame) -> DataFrame:
        """Choose alternative anchors for ``sets``, weighting votes by inverse list length so rare text outweighs boilerplate."""
        postings = semi_join(self._index.filter("side = 0"), sets, _DOC_KEY)
        list_stats = postings.groupBy("signature").agg(
            F.min("doc_id").alias("anchor"), count("*").alias("length")
        )
        votes = join_lookups(
            postings,
            Lookup(("signature",), stage(list_stats.filter("length > 1"))),
            spread_by=_DOC_KEY,
        ).dropna()
        vote_totals = votes.groupBy("doc_id", "anchor").agg(
            expr("sum(1 / length) AS votes")
        )
        anchors = vote_totals.groupBy("doc_id").agg(
            max_by("anchor", struct("votes", "anchor")).alias("anchor")
        )
        return stage(self._anchored.drop("anchor").join(anchors, "doc_id")).frame

    def _links_to_anchors(
        self, anchored_sets: DataFrame, profiles: SizedDataFrame | None = None
    ) -> DataFrame:
        non_anchors = anchored_sets.filter("doc_id != anchor")
        anchors = non_anchors.select("anchor").distinct()
        member_cluster = _cluster_id("around", "anchor")
        anchor_cluster = _cluster_id("alone", "anchor")
        members = non_anchors.select(
            member_cluster.alias("cluster"), "doc_id", "weight"
        )
        members = members.union(anchors.select(anchor_cluster, "anchor", lit(1)))
        if profiles:
            members = members.join(profiles.frame, "doc_id")
        else:
            # Counting a set's unique shingles costs more than its single comparison, so use a profile that always passes.
            members = members.selectExpr("*", "1L AS n_shingles", "0L AS n_own")
        pairs = anchors.select(
            member_cluster.alias("left"), anchor_cluster.alias("right")
        )
        return self._verify(Tiling(members, pairs, self._similarity.percent).seats())

    def _clusters(self, roots: SizedDataFrame) -> SizedDataFrame:
        """Cluster sets by component if they are ``connected`` to their anchor, and by anchor otherwise."""
        doc_roots = Lookup(_DOC_KEY, roots.project("node AS doc_id", "root"))
        anchor_roots = Lookup(
            ("anchor",), roots.project("node AS anchor", "root AS anchor_root")
        )
        is_connected = (col("root") == col("anchor_root")).eqNullSafe(True)
        cluster = when(is_connected, _cluster_id("connected", "root")).otherwise(
            _cluster_id("around", "anchor")
        )
        sets_with_roots = join_lookups(
            self._anchored, doc_roots, anchor_roots, spread_by=_DOC_KEY
        )
        return stage(
            sets_with_roots.select(
                "doc_id",
                "weight",
                cluster.alias("cluster"),
                is_connected.alias("connected"),
            )
        )

    def _verify(
        self, tile_assignments: DataFrame, every_link: bool = False
    ) -> DataFrame:
        similarity = self._similarity
        tiles = join_lookups(
            tile_assignments, Lookup(_DOC_KEY, self._texts), spread_by=("tile",)
        ).groupBy("tile")
        return tiles.applyInArrow(
            lambda tile: verified_links(tile, similarity, every_link), LINKS_SCHEMA
        )


def _connected(roots: SizedDataFrame, links: DataFrame) -> SizedDataFrame:
    """Return the component roots after adding ``links``."""
    new_links = stage(links.select("a", "b"))
    return (
        find_component_roots(new_links.frame.union(roots.frame))
        if new_links.n_rows
        else roots
    )


def _explode_pair_clusters(pairs: SizedDataFrame) -> DataFrame:
    return pairs.frame.selectExpr("explode(array(`left`, `right`)) AS cluster")


def _group_by_bucket(
    df: DataFrame, n_buckets: int, address: str = "address"
) -> GroupedData:
    n_partitions = max(
        n_buckets // BUCKETS_PER_TASK,
        min(n_buckets, shuffle_partitions(df.sparkSession)),
    )
    return df.repartition(n_partitions, address).groupBy(address)


def _cluster_id(kind: str, column: str) -> Column:
    return xxhash64(lit(kind), column)
