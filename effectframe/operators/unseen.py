"""Top-k unseen items per user from a global item ranking, without a user-item cross join.

Nearly all users have enough unseen items in the top 64. The ones a user has seen fit in a BIGINT bitmask, which allows
map-side aggregation before the shuffle. A user with n interactions who has seen too many of them falls back to an exact
search of the top n + k items, so the work stays proportional to the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    expr,
    getbit,
    least,
    lit,
    posexplode,
)

from effectframe.functions.metrics import SCORE_DECIMALS
from effectframe.operators.joins import Lookup, join_lookups
from effectframe.operators.ranking import (
    explode_range,
    add_global_row_number,
    top_k_per_group,
)
from effectframe.storage.scratch import create_local_df, stage

HEAD_SIZE = 64


def top_k_unseen_items(
    users: DataFrame, items: DataFrame, seen: DataFrame, user: str, item: str, k: int
) -> DataFrame:
    """Return each user's top ``k`` unseen items: the columns of ``users``, then ``place``, the item and its ``score``.

    :param users: one row per non-null user.
    :param items: one row per non-null item, with a ``score``. Ranked by descending score, then ascending id.
    :param seen: user-item interactions, which may contain duplicates.
    :param user: name of the user id column.
    :param item: name of the item id column.
    """
    order_by = [F.round("score", SCORE_DECIMALS).desc(), col(item)]
    items = items.select(item, "score")
    seen = seen.select(user, item).dropna()
    item_type = items.schema[item].dataType

    top_items = items.orderBy(*order_by).limit(HEAD_SIZE).collect()
    positions = [(row[item], position) for position, row in enumerate(top_items)]
    item_bits_df = create_local_df(
        items.sparkSession, positions, f"{item} {item_type.simpleString()}, _bit int"
    )
    seen_masks_df = (
        seen.join(broadcast(item_bits_df), item, "left")
        .groupBy(user)
        .agg(
            expr("bit_or(shiftleft(1L, _bit)) AS _seen_bits"),
            count("*").alias("_n_seen"),
        )
    )
    profiles = users.join(seen_masks_df, user, "left").fillna(
        {"_seen_bits": 0, "_n_seen": 0}
    )
    needs_fallback = (
        f"{HEAD_SIZE} - bit_count(_seen_bits) < {k}"
        if len(top_items) == HEAD_SIZE
        else "false"
    )
    staged = stage(profiles, {"n_in_need": f"count_if({needs_fallback})"})

    top_items_array = arrays_zip(
        lit([row[item] for row in top_items])
        .cast(f"array<{item_type.simpleString()}>")
        .alias(item),
        lit([row["score"] for row in top_items]).cast("array<double>").alias("score"),
    )
    unseen = F.slice(
        F.filter(top_items_array, lambda _, bit: getbit("_seen_bits", bit) == 0), 1, k
    )
    fast_path_df = (
        staged.frame.filter(f"NOT ({needs_fallback})")
        .select(*users.columns, posexplode(unseen).alias("_position", "_entry"))
        .select(*users.columns, (col("_position") + 1).alias("place"), "_entry.*")
    )
    if not staged.totals["n_in_need"]:
        return fast_path_df
    fallback_df = _search_full_ranking(
        staged.frame.filter(needs_fallback), items, seen, user, item, order_by, k
    )
    return fast_path_df.union(fallback_df.select(*fast_path_df.columns))


def _search_full_ranking(
    profiles: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    user: str,
    item: str,
    order_by: list[Column],
    k: int,
) -> DataFrame:
    ranking = stage(add_global_row_number(items, order_by, "_rank").frame)
    search_depth = least(col("_n_seen") + k, lit(ranking.n_rows))
    rank_ranges = stage(
        profiles.withColumns({"_first": lit(0).cast("long"), "_last": search_depth - 1})
    )

    history = join_lookups(
        seen, Lookup((user,), rank_ranges.project(user, "_last"))
    ).filter("_last IS NOT NULL")
    seen_ranks = (
        join_lookups(history, Lookup((item,), ranking))
        .filter("_rank <= _last")
        .select(user, "_rank")
        .distinct()
    )
    unseen = explode_range(rank_ranges.frame, "_first", "_last", "_rank").join(
        seen_ranks, [user, "_rank"], "left_anti"
    )
    return join_lookups(
        top_k_per_group(unseen, [user], ["_rank"], k), Lookup(("_rank",), ranking)
    )
