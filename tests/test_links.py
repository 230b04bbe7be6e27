from collections import defaultdict

import pytest

from effectframe.operators import links
from effectframe.operators.links import TiledEdges
from effectframe.storage.scratch import create_local_df, stage
from tests.comparing import assert_rows_equal, assert_tables_equal


def test_sums_across_tiles_match_reference(spark, monkeypatch):
    monkeypatch.setattr(links, "TILE_ROWS", 100)
    rows = [
        (n % 23 or None, [None, "", "a", "b", "c"][n % 5], n / 7, n % 3 == 0)
        for n in range(400)
    ]
    rows += [(0, "a", 1.5, True)] * 300
    staged = stage(
        create_local_df(
            spark, rows, "user long, item string, stars double, liked boolean"
        )
    )
    edges = TiledEdges(
        staged.frame,
        len(rows),
        ("user", "item"),
        {"stars": "stars", "liked": "liked"},
        {"n": "true"},
    )
    assert edges.n_tiles == 7

    item_values = {None: 1.0, "": 2.0, "a": -3.0, "b": None, "unused": 9.0}
    user_values = {None: 0.5, 0: 2.0, 7: -1.0}
    for key_index, key, values, join_key_ddl in [
        (0, "user", item_values, "item string"),
        (1, "item", user_values, "user int"),
    ]:
        expected = defaultdict(lambda: (0.0, 0.0, 0.0, 0.0))
        for row in rows:
            value = values.get(row[1 - key_index]) or 0.0
            expected[row[key_index]] = tuple(
                map(
                    sum,
                    zip(
                        expected[row[key_index]],
                        (1, value, value * row[2], value * row[3]),
                    ),
                )
            )
        terms = {
            "plain": (None, "v"),
            "weighted": ("stars", "v"),
            "chosen": ("liked", "v"),
        }
        actual_df = edges.sums(
            key,
            create_local_df(spark, values.items(), f"{join_key_ddl}, v double"),
            terms,
        )
        assert_rows_equal(
            actual_df, [(value, *sums) for value, sums in expected.items()]
        )
    edges.release()


def test_duplicate_edges_are_distributed_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(links, "TILE_ROWS", 1000)
    staged = stage(
        spark.range(8000).selectExpr(
            "if(id < 6000, 3, id) AS user", "if(id < 6000, 7, id) AS item"
        )
    )
    edges = TiledEdges(staged.frame, staged.n_rows, ("user", "item"), {})
    assert edges._tiles.selectExpr("max(length(index0)) / 4").first()[0] < 2500
    edges.release()


def test_round_trip_matches_chained_sums_when_users_span_tiles(spark, monkeypatch):
    monkeypatch.setattr(links, "TILE_ROWS", 200)
    user_expr = (
        "CASE WHEN id < 300 THEN NULL WHEN id < 600 THEN 3 ELSE id % 17 END AS user"
    )
    staged = stage(
        spark.range(1000).selectExpr(user_expr, "id % 29 AS item", "id / 1000 AS stars")
    )
    edges = TiledEdges(
        staged.frame, staged.n_rows, ("user", "item"), {"stars": "stars"}
    )
    items_df = spark.range(29).selectExpr("id AS item", "sin(id) AS v")
    terms = {"v": ("stars", "v")}
    users_df = stage(
        edges.sums("user", items_df, terms).selectExpr("user", "v * v AS v")
    ).frame
    round_trip_df = edges.there_and_back(
        items_df, terms, lambda sums: {"v": sums["v"] ** 2}
    )
    assert_tables_equal(round_trip_df, edges.sums("item", users_df, terms))
    edges.release()
