"""Merkle tree manifest of a dataset: a root digest that commits to every row, with a short inclusion proof per row.

Each source's rows form a subtree, and a top-level tree combines the subtree roots (subroots). A node's ``route`` is its
path from the root as a digit string: the source's ordinal followed by the node's rank within that source.

Internal nodes are content-addressed, mapping a digest to its children, so identical subtrees are stored once. A proof
is built top-down: at each level the next digit selects a child and its siblings are collected, and the sibling list is
reversed at the end. Requests with a common route prefix share the traversal, so the root is expanded once rather than
once per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    expr,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    nullif,
    octet_length,
    reverse,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from effectframe.functions.features import with_columns_computed_once
from effectframe.llm.columns import PassthroughColumns, named
from effectframe.operators.joins import (
    Lookup,
    mark_no_broadcast,
    join_lookups,
    semi_join,
)
from effectframe.operators.ranking import add_global_row_number
from effectframe.storage.scratch import SizedDataFrame, measure_size, stage
from effectframe.storage.tables import Commit, VersionedFolder

FAN_OUT = 16
DIGEST_LENGTH = 64

_EMPTY_PROOF = "CAST(array() AS array<struct<left: string, right: string>>)"


@dataclass(frozen=True)
class Manifest:
    """A table's Merkle ``root`` (None if the table is empty) and the data needed to build inclusion proofs.

    :param columns: the columns hashed into each leaf, in order.
    :param source_digits: the number of leading route digits that identify the source.
    :param leaves: ``id``, ``route`` and ``digest`` of every row.
    :param nodes: internal nodes by depth, root first, with ``digest`` and ``children`` (concatenated child digests).
    """

    root: str | None
    columns: tuple[str, ...]
    id_column: str
    source_digits: int
    leaves: DataFrame
    nodes: tuple[SizedDataFrame, ...]

    def save(self, path: str) -> None:
        """Publish the manifest as the next version under ``path``."""

        def write(commit: Commit) -> dict[str, Any]:
            self.leaves.write.parquet(f"{commit.path}/leaves")
            for depth, level_nodes in enumerate(self.nodes):
                level_nodes.frame.write.parquet(f"{commit.path}/nodes-{depth}")
            header = {
                name: getattr(self, name)
                for name in ("root", "columns", "id_column", "source_digits")
            }
            return {**header, "height": len(self.nodes)}

        VersionedFolder(self.leaves.sparkSession, path).commit(write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        folder = VersionedFolder(spark, path)
        commit = folder.current()[-1]
        header = folder.manifest(commit)
        leaves = spark.read.parquet(f"{commit.path}/leaves")
        nodes = tuple(
            measure_size(spark.read.parquet(f"{commit.path}/nodes-{depth}"))
            for depth in range(header["height"])
        )
        columns = tuple(header["columns"])
        return cls(
            header["root"],
            columns,
            header["id_column"],
            header["source_digits"],
            leaves,
            nodes,
        )


def leaf_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of a row, encoding nulls as '-' and other values as '<byte length>:<text>'."""
    values = (named(column).cast("string") for column in columns)
    fields = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*fields), 256)


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> Manifest:
    """Build a manifest over ``columns`` (default: all). The table is scanned once, and only digests are shuffled.

    Leaves are sorted by id within each source. Each group of up to ``FAN_OUT`` consecutive nodes is hashed into a
    parent until one node remains. The subroots, ordered by source, are combined into the root in the same way.

    Null sources and ids sort first. Rows with the same id are ordered by digest, and duplicate rows each get a leaf.
    Texts are hashed in full, and an empty string differs from null. The root of a single-row table is its leaf, and an
    empty table has no root. The result does not depend on row order or file layout.
    """
    columns = tuple(docs.columns if columns is None else columns)
    keys = (
        named(source_column).alias("source"),
        named(id_column).alias("id"),
        leaf_digest(columns).alias("digest"),
    )
    # The serial number is only a tiebreaker, so that the sort can spread duplicate rows across tasks.
    hashed = stage(docs.select(*keys, monotonically_increasing_id().alias("serial")))
    leaves, source_digits = _assign_leaf_routes(hashed.frame)
    hashed.release()

    nodes = []
    level_df = leaves.frame.select("route", "digest").limit(0)
    for depth in range(leaves.totals["height"] or 0, -1, -1):
        level_df = level_df.union(
            leaves.frame.filter(length("route") == depth).select("route", "digest")
        )
        if depth:
            parents = stage(_build_parent_level(level_df))
            nodes.insert(
                0,
                parents.as_frame(parents.frame.select("digest", "children").distinct()),
            )
            level_df = parents.frame.select("route", "digest")
    root_row = level_df.first()
    return Manifest(
        root_row and root_row["digest"],
        columns,
        id_column,
        source_digits,
        leaves.frame,
        tuple(nodes),
    )


def build_proofs(
    manifest: Manifest, requests_df: DataFrame, route_column: str = "route"
) -> DataFrame:
    """Add the ``leaf`` digest, source ``subroot`` and inclusion ``proof`` for each route in ``requests_df``.

    A proof has one entry per level, from the leaf upwards, holding the concatenated ``left`` and ``right`` sibling
    digests. Null or unknown routes get nulls. Duplicate requests are preserved, and existing columns with the output
    names are overwritten. ``requests_df`` is read more than once.
    """
    passthrough = PassthroughColumns(requests_df, route=named(route_column))
    routes_df = passthrough.frame.withColumn("parent", _parent_route("route"))
    root_state = {
        "digest": lit(manifest.root).cast("string"),
        "path": expr(_EMPTY_PROOF),
    }
    root_state["subroot"] = root_state["digest"]
    if manifest.nodes:
        path_nodes = _expand_path_nodes(
            manifest, routes_df.select("parent").dropna().distinct(), root_state
        )
        proofs_df = _descend_to_child(
            join_lookups(routes_df, Lookup(("parent",), path_nodes)), manifest
        )
    else:
        proofs_df = routes_df.withColumns(
            {**root_state, "digest": when(col("route") == "", root_state["digest"])}
        )
    is_found = col("digest").isNotNull()
    output_columns = {
        "leaf": col("digest"),
        "subroot": col("subroot"),
        "proof": reverse("path"),
    }
    proofs_df = proofs_df.withColumns(
        {name: when(is_found, value) for name, value in output_columns.items()}
    )
    return passthrough.restore(proofs_df, *output_columns)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf digest and its proof, without access to the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, siblings: sha2(
            concat(siblings["left"], node, siblings["right"]), 256
        ),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated level by level from left to right."""
    return sha2(
        array_join(
            transform(
                proof, lambda siblings: concat(siblings["left"], siblings["right"])
            ),
            "",
        ),
        256,
    )


def verify_rows(manifest: Manifest, df: DataFrame) -> DataFrame:
    """Check that each row of ``df`` matches a manifest leaf with the same id.

    Returns the id, the manifest's ``leaf``, ``subroot`` and ``proof``, the ``folded_root`` recomputed from the input
    row, and ``verified``. If several leaves share the id, one with a matching digest is used, falling back to the
    first. Ids are matched null-safely. A row with an unknown id gets nulls and fails verification. Missing or
    duplicated rows are only detected by ``compare_manifests``.
    """
    row_digests = stage(
        df.select(
            named(manifest.id_column).alias("id"),
            leaf_digest(manifest.columns).alias("digest"),
        )
    )
    by_id = stage(
        manifest.leaves.groupBy("id").agg(
            F.min("route").alias("first"), F.count("*").alias("n_rows")
        )
    )
    duplicate_ids_df = semi_join(
        manifest.leaves, stage(by_id.frame.filter("n_rows > 1")), ["id"]
    )
    by_digest = stage(
        duplicate_ids_df.groupBy("id", "digest").agg(F.min("route").alias("equal"))
    )
    joined_df = join_lookups(
        row_digests.frame,
        Lookup(("id",), mark_no_broadcast(by_id)),
        Lookup(("id", "digest"), by_digest),
    )
    requests = stage(
        joined_df.select("id", "digest", coalesce("equal", "first").alias("route"))
    )
    for staged in (row_digests, by_id, by_digest):
        staged.release()

    roots_df = with_columns_computed_once(
        build_proofs(manifest, requests.frame),
        folded_root=compute_root_from_proof("digest", "proof"),
    )
    verified = (
        (col("folded_root") == lit(manifest.root)).eqNullSafe(True).alias("verified")
    )
    return roots_df.select(
        col("id").alias(manifest.id_column),
        "leaf",
        "subroot",
        "proof",
        "folded_root",
        verified,
    )


def compare_manifests(before: Manifest, after: Manifest) -> DataFrame:
    """Return the ids that differ between two versions of a table, using only their manifests.

    The result has the id, ``n_removed`` and ``n_added`` (counts of its rows present in only one version), and
    ``change``: removed, added, or altered if both apply. Sources with matching subroots are pruned before leaves are
    compared. Ids are matched null-safely, duplicate rows are all counted, and either table may be empty. Both manifests
    must cover the same columns, including the id column.
    """
    if (before.columns, before.id_column) != (
        after.columns,
        after.id_column,
    ) or after.id_column not in after.columns:
        raise ValueError(
            f"Both must cover the same columns with the id, unlike {before.columns} and {after.columns}."
        )

    def union_with_sign(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        return before_df.withColumn("sign", lit(-1)).union(
            after_df.withColumn("sign", lit(1))
        )

    def net_changes(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("sign").alias("gain")).filter("gain != 0")

    subroots_df = stage(
        union_with_sign(_get_source_subroots(before), _get_source_subroots(after))
    ).frame
    changed = Lookup(
        ("sign", "source_route"),
        stage(subroots_df.join(net_changes(subroots_df, "subroot"), "subroot")),
    )
    leaves_df = union_with_sign(
        *(
            version.leaves.select("*", _source_route(version))
            for version in (before, after)
        )
    )
    diff_df = net_changes(
        join_lookups(leaves_df, changed, spread_by=("route",)).dropna(subset="gain"),
        "id",
        "digest",
    )
    count_exprs = (
        "sum(greatest(-gain, 0)) AS n_removed",
        "sum(greatest(gain, 0)) AS n_added",
    )
    change = expr(
        "CASE WHEN n_added = 0 THEN 'removed' WHEN n_removed = 0 THEN 'added' ELSE 'altered' END AS change"
    )
    counts_df = diff_df.groupBy("id").agg(*map(expr, count_exprs))
    return counts_df.select(
        col("id").alias(after.id_column), "n_removed", "n_added", change
    )


def _source_route(manifest: Manifest) -> Column:
    return F.left("route", lit(manifest.source_digits)).alias("source_route")


def _get_source_subroots(manifest: Manifest) -> DataFrame:
    """Return each source's ``source_route`` and ``subroot``, traversing only the top-level tree."""
    routes_df = manifest.leaves.select(_source_route(manifest)).distinct()
    top_tree = replace(manifest, nodes=manifest.nodes[: manifest.source_digits])
    return build_proofs(top_tree, stage(routes_df).frame, "source_route").select(
        "source_route", "subroot"
    )


def _assign_leaf_routes(hashed_df: DataFrame) -> tuple[SizedDataFrame, int]:
    """Return the routed leaves and the source prefix length. One range-partitioned sort ranks sources of any size."""
    numbered_df = add_global_row_number(
        hashed_df, ["source", "id", "digest", "serial"], "number"
    ).frame
    source_ranges = stage(
        numbered_df.groupBy("source").agg(
            F.min("number").alias("first"), F.count("*").alias("n_rows")
        )
    )
    sources = add_global_row_number(source_ranges.frame, ["first"], "ordinal")
    source_route = _encode_rank(col("ordinal"), lit(sources.n_rows))
    route = concat(
        source_route, _encode_rank(col("number") - col("first"), col("n_rows"))
    )
    joined_df = join_lookups(
        numbered_df, Lookup(("source",), sources), spread_by=("number",)
    )
    leaves = stage(
        joined_df.select("id", route.alias("route"), "digest"),
        {"height": "max(length(route))"},
    )
    return leaves, next(
        digits for digits in range(64) if FAN_OUT**digits >= sources.n_rows
    )


def _encode_rank(rank: Column, count: Column) -> Column:
    """Encode ``rank`` in base ``FAN_OUT``, zero-padded to the width of ``count - 1``. Empty if ``count`` is 1."""
    n_digits = when(count > 1, length(conv(count - 1, 10, FAN_OUT))).otherwise(0)
    return lpad(conv(rank, 10, FAN_OUT), n_digits, "0")


def _parent_route(route_column: str) -> Column:
    return when(col(route_column) != "", F.left(route_column, length(route_column) - 1))


def _build_parent_level(level_df: DataFrame) -> DataFrame:
    digests = sort_array(collect_list(struct("route", "digest")))["digest"]
    parents_df = level_df.groupBy(_parent_route("route").alias("parent")).agg(
        array_join(digests, "").alias("children")
    )
    return parents_df.select(
        col("parent").alias("route"), sha2("children", 256).alias("digest"), "children"
    )


def _expand_path_nodes(
    manifest: Manifest, parents_df: DataFrame, root_state: dict[str, Column]
) -> SizedDataFrame:
    """Return every node from the root down to ``parents_df``, with its ``children`` and the sibling ``path`` so far."""
    prefixes = expr(
        "explode(transform(sequence(0, length(parent)), n -> left(parent, n))) AS route"
    )
    prefixes_df = stage(parents_df.select(prefixes).distinct()).frame
    node_columns = col("route").alias("parent"), "children", "subroot", "path"
    levels = [
        stage(
            manifest.nodes[0]
            .frame.withColumns({**root_state, "route": lit("")})
            .select(*node_columns)
        )
    ]
    for depth, level_nodes in enumerate(manifest.nodes[1:], start=1):
        routes_df = prefixes_df.filter(length("route") == depth).withColumn(
            "parent", _parent_route("route")
        )
        children_df = _descend_to_child(
            routes_df.join(levels[-1].frame, "parent"), manifest
        )
        expanded_df = join_lookups(
            children_df,
            Lookup(("digest",), mark_no_broadcast(level_nodes)),
            spread_by=("route",),
        )
        levels.append(stage(expanded_df.select(*node_columns)))
    union_df = reduce(DataFrame.union, (level.frame for level in levels))
    return SizedDataFrame(
        union_df,
        sum(level.n_rows for level in levels),
        sum(level.n_bytes for level in levels),
    )


def _descend_to_child(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Select the child indexed by the last digit of ``route`` and append its siblings to ``path``."""
    offset = conv(F.right("route", lit(1)), FAN_OUT, 10).cast("int") * DIGEST_LENGTH
    child = nullif(substr("children", offset + 1, lit(DIGEST_LENGTH)), lit(""))
    left = F.left("children", offset)
    right = substr("children", offset + DIGEST_LENGTH + 1)
    child_state = {
        "digest": child,
        "subroot": when(length("route") == manifest.source_digits, child).otherwise(
            col("subroot")
        ),
        "path": concat("path", array(struct(left.alias("left"), right.alias("right")))),
    }
    return df.withColumns(child_state).drop("parent", "children")
