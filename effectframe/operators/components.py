"""Connected components by randomized contraction (Boegeholz, Brand and Todor, ICDE 2020).

At each level, every node is merged into the node with the lowest random priority among those it is known to be
connected to. The edges between the merged nodes form the next, smaller graph. Each level removes a constant fraction
of the nodes, so even a long chain needs only a logarithmic number of levels. Before the shuffle, each task contracts
its local edges into star graphs, similar to a partial aggregation.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by

from effectframe.operators.joins import Lookup, join_lookups
from effectframe.shipping import register_pickle_by_value
from effectframe.storage.scratch import SizedDataFrame, stage

register_pickle_by_value(__name__)

# Number of edges a task buffers before contracting them.
EDGES_PER_CHUNK = 2_000_000


def bipartite_components(edges_df: DataFrame, left: str, right: str) -> DataFrame:
    """Find the connected components of a bipartite graph with integer ``left`` and ``right`` IDs, one row per node.

    ``side`` is the node's source column name and ``node_id`` is its ID. ``component`` is the smallest ``right`` ID in
    its component, and ``n_links`` is that component's number of input rows. Rows with a null ID are ignored.
    """
    edges_df = edges_df.select(
        col(left).cast("long").alias("member"), col(right).cast("long").alias("node")
    ).dropna()

    # Represent each left node by its smallest right neighbor, reducing the graph to right nodes only.
    anchors = stage(edges_df.groupBy("member").agg(F.min("node").alias("anchor")))
    right_edges_df = stage(
        join_lookups(edges_df, Lookup(("member",), anchors))
        .groupBy("node", "anchor")
        .count()
    ).frame
    root_lookup = Lookup(
        ("node",),
        find_component_roots(right_edges_df.selectExpr("node AS a", "anchor AS b")),
    )

    degrees_df = right_edges_df.groupBy("node").agg(F.sum("count").alias("degree"))
    nodes = stage(
        join_lookups(degrees_df, root_lookup, unique_by=("node",)).withColumn(
            "root", coalesce("root", "node")
        )
    )
    components_df = nodes.frame.groupBy("root").agg(
        F.min("node").alias("component"), F.sum("degree").alias("n_links")
    )
    right_nodes = stage(
        join_lookups(nodes.frame, Lookup(("root",), stage(components_df))).select(
            "node", "component", "n_links"
        )
    )
    left_nodes_df = join_lookups(
        anchors.frame.withColumnRenamed("anchor", "node"),
        Lookup(("node",), right_nodes),
    )

    def select_output(df: DataFrame, side: str, id_column: str) -> DataFrame:
        return df.select(
            lit(side).alias("side"),
            col(id_column).alias("node_id"),
            "component",
            "n_links",
        )

    return select_output(left_nodes_df, left, "member").union(
        select_output(right_nodes.frame, right, "node")
    )


def find_component_roots(edges_df: DataFrame) -> SizedDataFrame:
    """Return ``node, root`` for each endpoint of the edges ``a, b``, ignoring self-loops. Connected nodes share a root."""
    chunk_size = EDGES_PER_CHUNK
    levels: list[SizedDataFrame] = []
    for level in itertools.count():
        prioritized_df = edges_df.filter("a != b").selectExpr(
            "a", "b", f"xxhash64({level}, a) AS p", f"xxhash64({level}, b) AS q"
        )
        star_edges = stage(
            prioritized_df.mapInArrow(
                lambda batches: _contract_edges(batches, chunk_size),
                "node long, centre long, priority long",
            )
        )
        if not star_edges.n_rows:
            break
        level_roots = stage(
            star_edges.frame.groupBy("node").agg(
                min_by("centre", "priority").alias("root")
            )
        )
        levels.append(level_roots)
        endpoints_df = join_lookups(
            star_edges.frame,
            Lookup(("node",), level_roots),
            Lookup(("centre",), level_roots.project("node AS centre", "root AS other")),
        )
        edges_df = endpoints_df.selectExpr(
            "least(root, other) AS a", "greatest(root, other) AS b"
        ).distinct()

    roots = levels.pop() if levels else star_edges.project("node", "centre AS root")
    for level_roots in reversed(levels):
        final_root_lookup = Lookup(
            ("root",), roots.project("node AS root", "root AS final_root")
        )
        roots = stage(
            join_lookups(level_roots.frame, final_root_lookup).selectExpr(
                "node", "coalesce(final_root, root) AS root"
            )
        )
    return roots


def _contract_edges(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= chunk_size:
            yield _to_star_edges(pa.Table.from_batches(chunk))
            chunk, n_edges = [], 0
    if n_edges:
        yield _to_star_edges(pa.Table.from_batches(chunk))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-priority node in its connected component within ``edges``, using union-find."""
    a, b, priority_a, priority_b = (column.to_numpy() for column in edges.columns)
    nodes, first_indices, endpoint_indices = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    priorities = np.concatenate([priority_a, priority_b])[first_indices]
    priority_order = np.argsort(priorities)
    nodes = nodes[priority_order]
    priorities = priorities[priority_order]
    src, dst = np.argsort(priority_order)[endpoint_indices].reshape(2, -1)

    parent = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return pa.record_batch(
        {"node": nodes, "centre": nodes[parent], "priority": priorities[parent]}
    )
