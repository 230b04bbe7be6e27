"""Streaming jobs that update effects and error metrics. Each message is counted once, however late it arrives.

Spark's state store holds the counts and sums per key, and each micro-batch upserts the keys that it changed.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt
from pyspark.sql.types import StructType

from effectframe.functions.features import is_finite, utc_day
from effectframe.functions.sql_text import double
from effectframe.models.additive import EffectsModel, get_effect_lookups
from effectframe.models.store import ModelStore
from effectframe.models.training import fit
from effectframe.operators.joins import join_lookups, join_stream_lookups
from effectframe.plans import sql_parts as sql
from effectframe.plans.fitting import get_or_create_model_store
from effectframe.plans.inputs import MOVIE, USER, RatingTables, resolve_output_dir
from effectframe.storage.upserts import create_upsert_table, read_upserted, upsert
from effectframe.streaming.runner import (
    Pace,
    read_deduplicated_messages,
    run_stream,
    upsert_stream_to_table,
)


def _read_rated_messages(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return read_deduplicated_messages(spark, data_dir, pace).filter(is_finite("rating"))


def _join_messages_with_effects(
    tables: RatingTables, model: EffectsModel, pace: Pace, exit_stack: ExitStack
) -> DataFrame:
    """Join rated messages to the model's lookup tables. Large lookups are retained until ``exit_stack`` closes."""
    messages = _read_rated_messages(tables.spark, tables.data_dir, pace)
    static_feed = tables.read("rating_feed")
    return join_stream_lookups(
        messages,
        static_feed,
        get_effect_lookups(model.effects, messages),
        ("event_id",),
        exit_stack,
    )


def read_current_movie_effects(
    spark: SparkSession, folder: str, penalty: float = MOVIE.penalty
) -> DataFrame:
    """Return the effects as of the last completed micro-batch of ``stream_movie_effects``. Safe to call while it runs.

    The global mean changes with every message, so it is applied at read time. Storing the effects would rewrite
    every movie in every micro-batch.
    """
    movie_sums = read_upserted(spark, f"{folder}/movie_sums")
    (mu,) = movie_sums.selectExpr("sum(total) / sum(n)").first()
    bias_sql = f"(total - n * {double(mu)}) / (n + {double(penalty)}) AS bias"
    return movie_sums.selectExpr("movie_id", "n", "total / n AS mean_rating", bias_sql)


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the feed's global mean and each movie's regularized effect as ratings arrive."""
    folder = resolve_output_dir(spark, output_dir)
    by_movie = _read_rated_messages(spark, data_dir, pace).groupBy("movie_id")
    updates = by_movie.agg(count("*").alias("n"), F.sum("rating").alias("total"))
    upsert_stream_to_table(updates, folder, "movie_sums", ["movie_id"], pace)
    return read_current_movie_effects(spark, folder)


LIVE_MOVIE_EFFECTS_SQL = sql.build_query(
    sql.FEED,
    """SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating,
              sum(rating - (SELECT avg(rating) FROM feed)) / (count(*) + 2) AS bias
       FROM feed GROUP BY movie_id""",
)


def stream_user_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Fold live ratings into ``user_effects``, for known and new users, under a frozen mean and frozen movie effects.

    The model of the history is saved as ``frozen`` on the first run, so a restart carries on with the same one.
    """
    tables = RatingTables(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    store = ModelStore(spark, f"{folder}/frozen")
    if store.newest() is None:
        store.save(fit(tables.read("ratings"), "rating", [MOVIE, USER]))
    history_model = store.load()
    frozen_model = EffectsModel(
        history_model.mu, history_model.n, (history_model["movie"],)
    )
    user_effect = history_model["user"]
    n_history_sql = f"coalesce({user_effect.count_sql}, 0)"
    history_sum_sql = f"coalesce({user_effect.residual_sum_sql}, 0)"
    bias_sql = f"({history_sum_sql} + live_sum) / ({n_history_sql} + n_live + {double(user_effect.penalty)}) AS bias"
    residual = col("rating") - frozen_model.prediction(fallback=True)
    user_effects_path = f"{folder}/user_effects"

    def write_batch(live_sums: DataFrame, label: str) -> None:
        joined = join_lookups(
            live_sums, user_effect.source, unique_by=("user_id",), listed_once=True
        )
        updates = joined.selectExpr(
            "user_id", f"{n_history_sql} AS n_history", "n_live", bias_sql
        )
        upsert(updates, user_effects_path, ["user_id"], label=label)

    create_upsert_table(
        spark,
        user_effects_path,
        StructType.fromDDL("user_id long, n_history long, n_live long, bias double"),
    )
    with ExitStack() as exit_stack:
        by_user = _join_messages_with_effects(
            tables, frozen_model, pace, exit_stack
        ).groupBy("user_id")
        run_stream(
            by_user.agg(count("*").alias("n_live"), F.sum(residual).alias("live_sum")),
            folder,
            write_batch,
            pace,
        )
    return read_upserted(spark, user_effects_path)


LIVE_USER_EFFECTS_SQL = sql.build_query(
    sql.HISTORY,
    sql.FEED,
    "everything AS (FROM history UNION ALL BY NAME FROM feed)",
    sql.fit_and_score("scored", "history", "everything", [("movie_id", 2)]),
    """SELECT user_id, count(rating_id) AS n_history, count(event_id) AS n_live,
              sum(rating - fallback) / (count(*) + 5) AS bias
       FROM scored GROUP BY user_id HAVING n_live > 0""",
)


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track the saved ``model``'s daily coverage and error in ``daily_errors``. Late ratings update their event date."""
    tables = RatingTables(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    model = (
        get_or_create_model_store(tables, folder).load().with_attributes(tables.genres)
    )
    error = col("rating") - model.prediction()
    metrics = (
        count("*").alias("n"),
        count(error).alias("n_covered"),
        avg(error).alias("mean_error"),
        sqrt(avg(F.pow(error, 2))).alias("rmse"),
    )
    with ExitStack() as exit_stack:
        by_day = _join_messages_with_effects(tables, model, pace, exit_stack).groupBy(
            utc_day("ts").alias("rating_day")
        )
        return upsert_stream_to_table(
            by_day.agg(*metrics),
            folder,
            "daily_errors",
            ["rating_day"],
            pace,
            n_partitions=1,
        )


DAILY_ERRORS_SQL = sql.build_query(
    sql.HISTORY,
    sql.FEED,
    sql.fit_and_score("scored", "history", "feed"),
    f"""SELECT {sql.VALID_DAY} AS rating_day, count(*) AS n, count(prediction) AS n_covered,
               avg(rating - prediction) AS mean_error, {sql.rmse()} AS rmse
        FROM scored GROUP BY 1""",
)
