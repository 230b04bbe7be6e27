import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from effectframe.operators import components, ranking
from effectframe.operators.components import bipartite_components
from effectframe.operators.duplicates import add_group_row_number
from effectframe.operators.ranking import add_global_row_number, top_k_per_group
from effectframe.operators.unseen import top_k_unseen_items
from effectframe.plans.fitting import rating_graph_components
from effectframe.storage.scratch import create_local_df
from tests import brute_force
from tests.comparing import assert_rows_equal, get_physical_plan


def test_global_row_numbers_are_contiguous_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = add_global_row_number(
        spark.range(5000).repartition(3), [desc("id")], "position"
    )
    assert numbered.n_rows == 5000
    assert_rows_equal(numbered.frame, [(value, 4999 - value) for value in range(5000)])


def test_top_k_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_k_per_group(
            spark.range(100).withColumn("group", col("id") > 50), ["group"], ["id"], 3
        )
    )
    assert "row_number(), 3, Partial" in plan


def test_top_k_uses_salting_for_large_k(spark):
    top_df = top_k_per_group(
        spark.range(9000).withColumn("group", lit(1)), ["group"], ["id"], 1500
    )
    assert "xxhash64" in get_physical_plan(top_df)
    assert_rows_equal(top_df, [(value, 1, value + 1) for value in range(1500)])


def test_group_row_number_handles_duplicates_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "RANGE_CHUNK", 10)
    values = [1] * 10 + [2] * 95 + [3] * 11
    df = create_local_df(
        spark,
        [("a", value) for value in values] + [(None, 5)],
        "group string, value int",
    )
    expected = [("a", value, k) for k, value in enumerate(values, start=1)] + [
        (None, 5, 1)
    ]
    assert_rows_equal(add_group_row_number(df, ["group"], ["value"], "k"), expected)


@pytest.mark.parametrize(("n_items", "k"), [(5, 10), (64, 10), (300, 10), (300, 70)])
def test_top_k_unseen_is_exact_when_users_have_seen_most_items(
    spark, monkeypatch, either_join, n_items, k
):
    monkeypatch.setattr(ranking, "RANGE_CHUNK", 100)
    rng = random.Random(1)
    scores = {item: float(rng.randrange(40)) for item in range(n_items)}
    ranked_items = sorted(scores, key=lambda item: (-scores[item], item))
    histories = [ranked_items[:n] for n in (0, 54, -3, n_items)] + [
        ranked_items[:55] * 3,
        ranked_items[2:200],
    ]
    histories.append(ranked_items[::2])
    interactions = [
        (user, item) for user, history in enumerate(histories) for item in history
    ]
    interactions += [(None, 1), (0, None), (0, -1)]
    recommendations_df = top_k_unseen_items(
        spark.range(len(histories)).toDF("user"),
        create_local_df(spark, scores.items(), "item long, score double"),
        create_local_df(spark, interactions, "user long, item long"),
        "user",
        "item",
        k,
    )
    expected = [
        (user, rank, item, scores[item])
        for user, history in enumerate(histories)
        for rank, item in enumerate(
            [item for item in ranked_items if item not in history][:k], start=1
        )
    ]
    assert_rows_equal(recommendations_df, expected)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_rating_graph_components_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = [
        (row["user_id"], row["movie_id"])
        for row in brute_force.rated(data_dir, "ratings")
    ]
    expected = brute_force.components([edge for edge in edges if None not in edge])
    assert_rows_equal(rating_graph_components(spark, data_dir), expected)


def test_connected_components_handle_long_paths_across_small_chunks(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 40)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    movies = random.Random(2).sample(range(-1000, 1000), 900)
    edges = list(enumerate(movies)) + [
        (user, movies[user + 1]) for user in range(899) if user not in (9, 700)
    ]
    actual_df = bipartite_components(
        create_local_df(spark, edges, "user long, movie long"), "user", "movie"
    )
    assert_rows_equal(actual_df, brute_force.components(edges))
