"""Additive model tests on a dataset small enough to verify by hand. Expected values use exact fractions."""

import itertools
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from effectframe import (
    Design,
    Effect,
    ModelStore,
    RefreshableModel,
    fit,
    fit_many,
    score_models,
)
from effectframe.functions.metrics import rmse, strict_rmse
from effectframe.models.additive import with_attributes
from effectframe.models.evaluation import filter_covered_rows
from effectframe.models.tuning import (
    flag_best_penalties,
    sweep_hold_outs,
    tune_in_sequence,
    tuned_effects,
    winners,
)
from effectframe.operators.joins import Lookup
from effectframe.operators.splits import HoldOuts
from effectframe.storage.scratch import (
    measure_size,
    scratch_scope,
    create_local_df,
    stage,
)
from tests.comparing import assert_rows_equal, assert_tables_equal

SCHEMA = "user_id long, movie_id long, genres string, rating double"
TRAIN = [
    (1, 10, "A", 5),
    (1, 20, "A", 4),
    (1, 30, "B", 3),
    (2, 10, "A", 4),
    (2, 30, "B", 1),
    (3, 20, "A", 4),
]
TEST = [(2, 20, "A", 3), (3, 10, "A", 5), (3, 30, "B", 2)]

UNREGULARIZED_EFFECTS = MOVIE, USER, GENRES = (
    Effect("movie", "movie_id"),
    Effect("user", "user_id"),
    Effect("genres", "genres"),
)
REGULARIZED_EFFECTS = (
    Effect("movie", "movie_id", 2),
    Effect("user", "user_id", 1),
    Effect("genres", "genres", 4),
)


@pytest.fixture
def train(spark):
    return create_local_df(spark, TRAIN, SCHEMA)


@pytest.fixture
def held_back(spark):
    return create_local_df(spark, TEST, SCHEMA)


def test_effects_and_predictions(train, held_back, either_join):
    model = fit(train, "rating", REGULARIZED_EFFECTS)
    assert (model.mu, model.n) == (3.5, 6)
    assert_rows_equal(
        model["movie"].table().select("movie_id", "bias"),
        [(10, 1 / 2), (20, 1 / 4), (30, -3 / 4)],
    )
    assert_rows_equal(
        model["user"].table().select("user_id", "bias"),
        [(1, 3 / 8), (2, -7 / 12), (3, 1 / 8)],
    )
    assert_rows_equal(
        model["genres"].table().select("genres", "bias"),
        [("A", 29 / 192), ("B", -31 / 144)],
    )
    assert_rows_equal(
        model.transform(held_back).select("prediction"),
        [(637 / 192,), (821 / 192,), (383 / 144,)],
    )


def test_fit_many_preserves_effect_order_and_penalties_per_model(train, held_back):
    expected = {
        (): 1.258306,
        (MOVIE,): 0.645497,
        (USER,): 1.322876,
        (GENRES,): 0.841625,
        UNREGULARIZED_EFFECTS: 0.349851,
        REGULARIZED_EFFECTS: 0.594499,
        (
            REGULARIZED_EFFECTS[1],
            REGULARIZED_EFFECTS[0],
            REGULARIZED_EFFECTS[2],
        ): 0.573614,
    }
    models = fit_many(train, "rating", [Design(effects) for effects in expected])
    errors_df = score_models(
        held_back, "rating", models, zip(range(len(models))), "position int"
    )
    assert_rows_equal(
        errors_df.select("position", F.round("rmse", 6)), enumerate(expected.values())
    )


def test_key_from_lookup_table_matches_inline_column(train, held_back, either_join):
    catalog = Lookup(
        ("movie_id",), measure_size(train.select("movie_id", "genres").distinct())
    )
    orders = list(itertools.permutations(REGULARIZED_EFFECTS))
    labels = list(zip(range(len(orders)))), "position int"
    inline_models = fit_many(train, "rating", [Design(order) for order in orders])
    lookup_models = fit_many(
        train.drop("genres"),
        "rating",
        [Design(with_attributes(order, catalog)) for order in orders],
    )
    expected = score_models(held_back, "rating", inline_models, *labels)
    assert_tables_equal(
        score_models(held_back.drop("genres"), "rating", lookup_models, *labels),
        expected,
    )


def test_genre_only_model_covers_unseen_movie(spark, train):
    catalog = measure_size(
        create_local_df(
            spark,
            [(10, "A"), (20, "A"), (40, "A"), (50, "C")],
            "movie_id long, genres string",
        )
    )
    effects = with_attributes([GENRES], Lookup(("movie_id",), catalog))
    df = create_local_df(spark, [(40,), (50,), (60,)], "movie_id long")
    assert_rows_equal(
        filter_covered_rows(df, train.drop("genres"), effects), [(40,), (60,)]
    )


def test_model_without_effects_predicts_global_mean(train, held_back):
    assert_rows_equal(
        fit(train, "rating", []).transform(held_back).select("prediction", "n_unseen"),
        [(3.5, 0)] * 3,
    )


def test_unseen_key_predicts_null_unless_fallback_is_enabled(spark, train):
    model = fit(train, "rating", REGULARIZED_EFFECTS)
    df = create_local_df(spark, [(9, 10, None, 4), (2, 20, "A", 3)], SCHEMA)
    assert_rows_equal(
        model.transform(df, fallback=True).select("prediction", "n_unseen"),
        [(4, 2), (637 / 192, 0)],
    )
    errors_df = model.transform(df).selectExpr("rating - prediction AS error")
    assert_rows_equal(
        errors_df.agg(strict_rmse("error"), rmse("error")), [(None, 61 / 192)]
    )


def test_supports_arbitrary_column_names_and_types(spark, tmp_path, either_join):
    df = spark.sql(
        "VALUES (1, true, DATE '2020-01-01'), (4, false, DATE '2020-01-01')"
    ).toDF("net price", "a.b", "`")
    model = fit(df, "net price", [Effect("the flag", "a.b", 1), Effect("day", "`")])
    store = ModelStore(spark, str(tmp_path))
    store.save(model)
    assert_rows_equal(
        store.load().transform(df).select("prediction"), [(1.75,), (3.25,)]
    )


@pytest.mark.parametrize("penalty", [-0.25, math.nan, math.inf])
def test_rejects_negative_and_non_finite_penalties(penalty):
    with pytest.raises(ValueError, match="not negative"):
        Effect("movie", "movie_id", penalty)


def test_sweep_finds_best_penalties(train, held_back):
    df = train.withColumn("held_in", lit(0)).union(
        held_back.withColumn("held_in", lit(1))
    )
    curves_df = sweep_hold_outs(
        HoldOuts(df, n_draws=2), "rating", UNREGULARIZED_EFFECTS
    )
    penalty_10_df = curves_df.filter("rep = 1 AND penalty = 10").select(
        "effect", F.round("rmse", 6)
    )
    assert_rows_equal(
        penalty_10_df, [("movie", 1.107633), ("user", 1.240328), ("genres", 1.114415)]
    )

    best_df = winners(curves_df)
    best_rows = [
        ("movie", 1, 0, 0.645497),
        ("user", 1, 3, 1.230345),
        ("genres", 1, 0.25, 0.839157),
    ]
    empty_holdout_rows = [
        (effect.name, 2, None, None) for effect in UNREGULARIZED_EFFECTS
    ]
    assert_rows_equal(
        best_df.select("effect", "rep", "best_penalty", F.round("best_rmse", 6)),
        best_rows + empty_holdout_rows,
    )
    assert [
        effect.penalty for effect in tuned_effects(best_df, UNREGULARIZED_EFFECTS)
    ] == [0, 3, 0.25]


def test_best_penalty_ignores_floating_point_noise_and_null_rmse(spark):
    points = [("a", 0, None), ("a", 1, 0.5 + 1e-15), ("a", 2, 0.5), ("b", 0, None)]
    errors_df = create_local_df(
        spark, points, "effect string, penalty double, rmse double"
    )
    flagged_df = flag_best_penalties(errors_df, ["effect"], ["penalty"])
    assert_rows_equal(
        flagged_df.filter("is_best").select("effect", "penalty"), [("a", 1)]
    )


def test_sequential_tuning_returns_model_fitted_with_best_penalties(train, held_back):
    model, curves_df = tune_in_sequence(
        train, held_back, "rating", UNREGULARIZED_EFFECTS
    )
    best_penalties = dict(
        curves_df.filter("is_best").select("effect", "penalty").collect()
    )
    refitted = fit(
        train,
        "rating",
        [
            Effect(effect.name, effect.key, best_penalties[effect.name])
            for effect in UNREGULARIZED_EFFECTS
        ],
    )
    assert_tables_equal(model.summary(), refitted.summary())


def test_saved_model_reloads_losslessly_after_scratch_cleanup(
    spark, train, held_back, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    with scratch_scope():
        model = fit(train, "rating", REGULARIZED_EFFECTS)
        expected = model.transform(held_back).collect()
        store.save(model)
    first_version = store.newest()
    store.save(fit(train, "rating", [MOVIE]))
    assert sorted(store.load(first_version).transform(held_back).collect()) == sorted(
        expected
    )
    assert [effect.name for effect in store.load().effects] == ["movie"]


@pytest.mark.parametrize("stopped_at", ["cells", "model"])
def test_refresh_is_atomic_and_idempotent(
    spark, train, held_back, tmp_path, stop_before_commit, stopped_at
):
    model = RefreshableModel(spark, str(tmp_path), "rating", REGULARIZED_EFFECTS)
    model.start_from(train)
    batch_df = held_back.union(train)
    events_df = stage(
        batch_df.selectExpr("*", "monotonically_increasing_id() AS event_id")
    ).frame

    stop_before_commit(f"/{stopped_at}/_commits")
    with pytest.raises(RuntimeError, match="on purpose"):
        model.apply(events_df, "event_id")
    assert_tables_equal(
        model.load().summary(), fit(train, "rating", REGULARIZED_EFFECTS).summary()
    )

    model.apply(events_df, "event_id")
    model.apply(events_df, "event_id")
    assert_tables_equal(
        model.load().summary(),
        fit(train.union(batch_df), "rating", REGULARIZED_EFFECTS).summary(),
    )
