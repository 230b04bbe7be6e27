"""Sharding that preserves the corpus's source distribution using proportional stratified interleaving.

The rows of each source are ordered by a seeded hash and spaced evenly over [0, 1). Sorting all rows by this fractional
rank interleaves the sources, so every contiguous range, including every shard and every shard prefix, contains each
source in proportion. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from effectframe.llm.columns import PassthroughColumns, named
from effectframe.llm.numbering import rank_in_groups, deterministic_uniform
from effectframe.storage.scratch import stage
from effectframe.storage.tables import publish


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add a zero-based ``shard`` column and ``slot``, the row's consecutive zero-based position within its shard.

    Shard sizes differ by at most one row. The result depends only on the seed, ids and sources. Rows are staged and
    shuffled twice, so pass a narrow DataFrame; ``write_shards`` joins the texts back afterwards.

    Null is treated as a separate source. Rows with null or duplicate ids each get a slot, in unspecified order among
    equal ids. Duplicate texts are distributed like any other rows. If there are fewer rows than shards, some shards are
    empty. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError(f"At least one shard is needed, not {n_shards}.")
    passthrough = PassthroughColumns(
        docs, id=named(id_column), source=named(source_column)
    )
    staged_random = stage(
        passthrough.frame.withColumn("draw", deterministic_uniform(seed, "id"))
    )

    # Give each source its own random offset; otherwise all single-row sources would cluster mid-way through the order.
    fraction = (col("rank") + deterministic_uniform(seed + 1, "source")) / col(
        "group_size"
    )
    ranked_df = rank_in_groups(staged_random.frame, "source", "draw", ["id"])
    staged_fractions = stage(
        ranked_df.withColumns({"fraction": fraction, "corpus": lit(0)}).drop(
            "draw", "rank", "group_size"
        )
    )
    staged_random.release()

    sharded_df = (
        rank_in_groups(staged_fractions.frame, "corpus", "fraction", ["source", "id"])
        .withColumn("shard", expr(f"int(rank * {n_shards} div group_size)"))
        .withColumn(
            "slot", expr(f"rank - (shard * group_size + {n_shards - 1}) div {n_shards}")
        )
    )
    return passthrough.restore(sharded_df, "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Publish ``docs`` partitioned by shard and sorted by slot, and return the stored DataFrame.

    If ids are unique and non-null, only the id and source columns are ranked and the other columns are joined back.
    Otherwise full rows are ranked, which gives the same assignment but shuffles more data.
    """
    passthrough = PassthroughColumns(
        docs, id=named(id_column), source=named(source_column)
    )
    keys_df = passthrough.frame.select("id", "source")
    if keys_df.groupBy("id").count().filter("count > 1 OR id IS NULL").isEmpty():
        assignments_df = assign_shards(keys_df, n_shards, seed, "id", "source").drop(
            "source"
        )
        sharded_df = passthrough.restore(
            passthrough.frame.join(assignments_df, "id"), "shard", "slot"
        )
    else:
        sharded_df = assign_shards(docs, n_shards, seed, id_column, source_column)
    return publish(sharded_df.orderBy("shard", "slot"), path, ["shard"])
