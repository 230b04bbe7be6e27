"""Jobs that fit, store, refresh and apply additive models with given penalties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from effectframe.functions.sql_text import double
from effectframe.models.additive import Effect, EffectsModel, with_penalties
from effectframe.models.backfitting import fit_jointly
from effectframe.models.store import ModelStore, RefreshableModel
from effectframe.models.training import fit, aggregate_per_effect
from effectframe.models.tuning import compute_shrinkage_paths
from effectframe.operators.components import bipartite_components
from effectframe.plans import sql_parts as sql
from effectframe.plans.inputs import (
    EFFECTS,
    KEYS,
    MOVIE,
    RatingTables,
    resolve_output_dir,
    rating_month,
)
from effectframe.sources.tables import read_table
from effectframe.storage.scratch import create_local_df
from effectframe.storage.tables import publish

# Example model of order line prices, showing that fitting is not specific to ratings.
ORDER_LINE_EFFECTS = (
    Effect("l_partkey", "l_partkey", 2.0),
    Effect("l_suppkey", "l_suppkey", 5.0),
    Effect("l_returnflag", "l_returnflag", 1.0),
    Effect("l_linestatus", "l_linestatus", 0.0),
)


def _summarize_effects(model: EffectsModel) -> DataFrame:
    return model.summary().select("effect", "key_value", "n", "bias")


def fit_single_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the movie, user and genres effects independently. With penalty p, an effect is ``residual_sum / (n + p)``."""
    tables = RatingTables(spark, data_dir)
    (mu,) = tables.rated("ratings").agg(avg("rating")).first()
    aggs = {"n": "count(*)", "residual_sum": f"sum(rating) - count(*) * {double(mu)}"}
    return aggregate_per_effect(tables.history(), tables.effects(), aggs).selectExpr(
        "*", "residual_sum / n AS bias"
    )


SINGLE_EFFECTS_SQL = sql.build_query(
    sql.HISTORY,
    "centred AS (SELECT *, rating - avg(rating) OVER () AS residual FROM history)",
    " UNION ALL ".join(
        f"""SELECT '{effect}' AS effect, {key}::VARCHAR AS key_value, count(*) AS n, sum(residual) AS residual_sum,
                   avg(residual) AS bias
            FROM centred GROUP BY {key}"""
        for effect, key in sql.NAMED_KEYS.items()
    ),
)


def trace_movie_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each movie's effect shrinks towards zero across the penalty grid."""
    return compute_shrinkage_paths(
        fit(read_table(spark, data_dir, "ratings"), "rating", [MOVIE])["movie"]
    )


MOVIE_SHRINKAGE_SQL = sql.build_query(
    sql.HISTORY,
    """SELECT movie_id, n, unnest(range(41)) * 0.25::DOUBLE AS penalty, s / (n + penalty) AS bias
       FROM (SELECT movie_id, count(*) AS n, sum(rating - (SELECT avg(rating) FROM history)) AS s
             FROM history GROUP BY movie_id)""",
)


def fit_regularized_effects(
    spark: SparkSession, data_dir: str, penalties: Sequence[float] | None = None
) -> DataFrame:
    """Fit the movie, user and genres model with one penalty per effect, and return its mean and all effect values."""
    effects = EFFECTS if penalties is None else with_penalties(EFFECTS, penalties)
    tables = RatingTables(spark, data_dir)
    return _summarize_effects(fit(tables.history(), "rating", tables.effects(effects)))


REGULARIZED_EFFECTS_SQL = sql.build_query(
    sql.HISTORY, sql.model("fitted", "history"), sql.effect_rows_sql("fitted")
)


def fit_unpenalized_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the standard model without shrinkage: each effect value is the mean residual after the preceding effects."""
    return fit_regularized_effects(spark, data_dir, penalties=[0.0] * len(EFFECTS))


UNPENALIZED_EFFECTS_SQL = sql.build_query(
    sql.HISTORY,
    sql.model("fitted", "history", [(key, 0) for key in KEYS]),
    sql.effect_rows_sql("fitted"),
)


def fit_effects_any_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    target: str = "l_extendedprice",
    effects: Sequence[Effect] = ORDER_LINE_EFFECTS,
) -> DataFrame:
    """Fit an additive effects model on any table with a numeric target and categorical keys."""
    return _summarize_effects(fit(read_table(spark, data_dir, table), target, effects))


ORDER_LINE_EFFECTS_SQL = sql.build_query(
    "priced AS (FROM lineitem WHERE isfinite(l_extendedprice))",
    sql.model(
        "fitted",
        "priced",
        [(effect.key, effect.penalty) for effect in ORDER_LINE_EFFECTS],
        "l_extendedprice",
    ),
    sql.effect_rows_sql(
        "fitted", {effect.name: effect.key for effect in ORDER_LINE_EFFECTS}
    ),
)


def fit_time_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rating drift as the mean residual after the movie, user and genres effects."""
    tables = RatingTables(spark, data_dir)
    by_month = (
        tables.standard_model()
        .transform(tables.history(rating_month()))
        .groupBy("rating_month")
    )
    return by_month.agg(
        count("*").alias("n"),
        avg("rating").alias("mean_rating"),
        avg(col("rating") - col("prediction")).alias("bias"),
    )


MONTHLY_DRIFT_SQL = sql.build_query(
    sql.HISTORY,
    sql.fit_and_score("scored", "history", "history"),
    f"""SELECT {sql.VALID_MONTH} AS rating_month, count(*) AS n, avg(rating) AS mean_rating,
               avg(rating - prediction) AS bias
        FROM scored GROUP BY 1""",
)


def get_or_create_model_store(tables: RatingTables, folder: str) -> ModelStore:
    """Return the model store at ``<folder>/model``, first fitting and saving the standard model if it is empty."""
    store = ModelStore(tables.spark, f"{folder}/model")
    if store.newest() is None:
        store.save(tables.standard_model())
    return store


def score_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all requests with the saved ``model`` and publish ``predictions``. Unseen keys yield a null prediction."""
    tables = RatingTables(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    requests_df = tables.read("score_requests").select(
        "request_id", "user_id", "movie_id"
    )
    scored_df = (
        get_or_create_model_store(tables, folder)
        .load()
        .with_attributes(tables.genres)
        .transform(requests_df)
    )
    return publish(scored_df.drop("genres", "n_unseen"), f"{folder}/predictions")


SCORED_REQUESTS = (
    f"{sql.HISTORY}, {sql.with_genres('requests', 'score_requests', 'true')},"
    f" {sql.fit_and_score('scored', 'history', 'requests')}"
)

REQUEST_PREDICTIONS_SQL = sql.build_query(
    SCORED_REQUESTS,
    """SELECT request_id, user_id, movie_id, movie_id_bias AS movie_bias, user_id_bias AS user_bias, genres_bias,
              prediction
       FROM scored""",
)


def refresh_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored model of the rating history with unprocessed feed events."""
    tables = RatingTables(spark, data_dir)
    stored_model = RefreshableModel(
        spark, resolve_output_dir(spark, output_dir), "rating", tables.effects()
    )
    stored_model.start_from(tables.history())
    stored_model.apply(tables.read("rating_feed"), "event_id")
    return _summarize_effects(stored_model.load())


REFRESHED_EFFECTS_SQL = sql.build_query(
    sql.HISTORY,
    sql.FEED,
    "loads AS (FROM history UNION ALL BY NAME FROM feed)",
    sql.model("fitted", "loads"),
    sql.effect_rows_sql("fitted"),
)


def solve_joint_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the three effects jointly, and publish the iteration count and remaining gap to ``convergence``."""
    tables = RatingTables(spark, data_dir)
    joint_fit = fit_jointly(tables.history(), "rating", tables.effects())
    convergence_df = create_local_df(
        spark, [(joint_fit.n_sweeps, joint_fit.gap)], "n_sweeps int, gap double"
    )
    publish(convergence_df, f"{resolve_output_dir(spark, output_dir)}/convergence")
    return _summarize_effects(joint_fit.model).filter("effect != 'mu'")


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie rating graph. Effects are only comparable within a component."""
    nodes_df = bipartite_components(
        RatingTables(spark, data_dir).rated("ratings"), "user_id", "movie_id"
    )
    kind_sql = "if(side = 'user_id', 'user', 'movie') AS kind"
    return nodes_df.selectExpr(kind_sql, "node_id", "component", "n_links AS n_ratings")
