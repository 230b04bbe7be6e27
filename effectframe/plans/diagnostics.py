"""Jobs that evaluate the standard model on the probe export, with overall and per-segment error metrics.

Unless stated otherwise, jobs use only the covered probe rows, whose movie, user and genres all occur in the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    lit,
)

from effectframe.functions.features import (
    RATING_STEP,
    clip_to_scale,
    floor_power_of_ten,
)
from effectframe.functions.metrics import SCORE_DECIMALS, rmse, strict_rmse
from effectframe.models.additive import attach, unpenalized
from effectframe.models.training import Design, fit_many
from effectframe.operators.bootstrap import bootstrap_means
from effectframe.operators.ranking import global_top_k, top_k_per_group
from effectframe.operators.sketches import approx_quantiles
from effectframe.plans import sql_parts as sql
from effectframe.plans.inputs import RatingTables
from effectframe.storage.scratch import stage

N_LARGEST_ERRORS = 100
RANKING_DEPTH = 10
ERROR_PERCENTILES = (50, 80, 95, 99)
CONFIDENCE = 0.95


def probe_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated probe row with its three effects, prediction and residual. Unseen keys have null effects."""
    scored_df = RatingTables(spark, data_dir).scored_probe("probe_id")
    bias_columns = ["movie_bias", "user_bias", "genres_bias"]
    return scored_df.selectExpr(
        "probe_id", "rating", *bias_columns, "prediction", "error AS residual"
    )


PROBE_RESIDUALS_SQL = sql.build_query(
    sql.SCORED_PROBE,
    """SELECT probe_id, rating, movie_id_bias AS movie_bias, user_id_bias AS user_bias, genres_bias, prediction,
              rating - prediction AS residual
       FROM scored""",
)


def evaluate_probe_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probe RMSE in three ways.

    ``rmse_strict`` is null unless all rows are covered, ``rmse_covered`` uses only the covered rows, and
    ``rmse_fallback`` treats the effect of an unseen key as 0.
    """
    tables = RatingTables(spark, data_dir)
    model = tables.standard_model()
    error = col("rating") - model.prediction()
    return attach(tables.probe(), model).agg(
        count("*").alias("n_rows"),
        count(error).alias("n_covered"),
        strict_rmse(error).alias("rmse_strict"),
        rmse(error).alias("rmse_covered"),
        rmse(col("rating") - model.prediction(fallback=True)).alias("rmse_fallback"),
    )


PROBE_ERROR_SQL = sql.build_query(
    sql.SCORED_PROBE,
    f"""SELECT count(*) AS n_rows, count(prediction) AS n_covered,
               CASE WHEN n_rows = n_covered THEN {sql.rmse()} END AS rmse_strict, {sql.rmse()} AS rmse_covered,
               {sql.rmse("fallback")} AS rmse_fallback
        FROM scored""",
)


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE with and without penalties by movie and user rating count, to show where shrinkage helps."""
    tables = RatingTables(spark, data_dir)
    effects = tables.effects()
    model, unpenalized_model = fit_many(
        tables.history(), "rating", [Design(effects), Design(unpenalized(effects))]
    )
    support_bins = [
        floor_power_of_ten(model[name].count).alias(f"{name}_band")
        for name in ("movie", "user")
    ]
    return (
        attach(tables.probe(), model, unpenalized_model)
        .filter(model.covered_sql)
        .groupBy(*support_bins)
        .agg(
            count("*").alias("n"),
            rmse(col("rating") - model.prediction()).alias("rmse"),
            rmse(col("rating") - unpenalized_model.prediction()).alias(
                "rmse_unpenalized"
            ),
        )
    )


ERROR_BY_SUPPORT_SQL = sql.build_query(
    sql.COVERED_PROBE,
    sql.fit_and_score(
        "plain", "history", "probe", [(key, 0) for key in sql.NAMED_KEYS.values()]
    ),
    f"""SELECT (10 ^ floor(log10(movie_id_n + 0.5)))::BIGINT AS movie_band,
               (10 ^ floor(log10(user_id_n + 0.5)))::BIGINT AS user_band,
               count(*) AS n, {sql.rmse()} AS rmse, {sql.rmse("unpenalized")} AS rmse_unpenalized
        FROM covered JOIN (SELECT probe_id, prediction AS unpenalized FROM plain) USING (probe_id) GROUP BY ALL""",
)


def error_by_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean error, MAE and RMSE per genres value, to show where the model is inaccurate or biased."""
    by_genres = RatingTables(spark, data_dir).covered_probe().groupBy("genres")
    return by_genres.agg(
        count("*").alias("n"),
        avg("error").alias("mean_error"),
        avg(F.abs("error")).alias("mae"),
        rmse("error").alias("rmse"),
    )


ERROR_BY_GENRES_SQL = sql.build_query(
    sql.COVERED_PROBE,
    f"""SELECT genres, count(*) AS n, avg(rating - prediction) AS mean_error, avg(abs(rating - prediction)) AS mae,
               {sql.rmse()} AS rmse
        FROM covered GROUP BY genres""",
)


def largest_errors(
    spark: SparkSession, data_dir: str, k: int = N_LARGEST_ERRORS
) -> DataFrame:
    """Return the ``k`` ratings with the largest absolute error, for manual review. Only their titles are joined."""
    tables = RatingTables(spark, data_dir)
    df = tables.covered_probe("probe_id").select(
        "probe_id", "user_id", "movie_id", "rating", "prediction", "error"
    )
    top_errors_df = stage(
        global_top_k(
            df, [F.round(F.abs("error"), SCORE_DECIMALS).desc(), "probe_id"], k
        )
    ).frame
    matched_movies_df = tables.read("movies").join(
        broadcast(top_errors_df), "movie_id", "left_semi"
    )
    return top_errors_df.join(
        broadcast(matched_movies_df), "movie_id", "left"
    ).selectExpr(
        "place",
        "probe_id",
        "user_id",
        "movie_id",
        "title",
        "rating",
        "prediction",
        "error AS residual",
    )


LARGEST_ERRORS_SQL = sql.build_query(
    sql.COVERED_PROBE,
    """SELECT row_number() OVER (ORDER BY round(abs(rating - prediction), 9) DESC, probe_id)::INTEGER AS place,
              probe_id, user_id, movie_id, title, rating, prediction, rating - prediction AS residual
       FROM covered QUALIFY place <= 100""",
)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings per half-star bin, with RMSE before and after clipping to the scale."""
    prediction_bin = (
        floor(F.round("prediction", SCORE_DECIMALS) / RATING_STEP) * RATING_STEP
    )
    by_bin = (
        RatingTables(spark, data_dir)
        .covered_probe()
        .groupBy(prediction_bin.alias("band"))
    )
    return by_bin.agg(
        count("*").alias("n"),
        avg("prediction").alias("mean_prediction"),
        avg("rating").alias("mean_rating"),
        rmse("error").alias("rmse"),
        rmse(col("rating") - clip_to_scale("prediction")).alias("rmse_clipped"),
    )


CALIBRATION_SQL = sql.build_query(
    sql.COVERED_PROBE,
    f"""SELECT floor(round(prediction, 9) * 2) / 2 AS band, count(*) AS n, avg(prediction) AS mean_prediction,
               avg(rating) AS mean_rating, {sql.rmse()} AS rmse,
               {sql.rmse("least(greatest(prediction, 0.5), 5)")} AS rmse_clipped
        FROM covered GROUP BY band""",
)


def evaluate_user_ranking(
    spark: SparkSession, data_dir: str, depth: int = RANKING_DEPTH
) -> DataFrame:
    """Compute the NDCG (0 to 1) of the predicted movie ranking for each user with at least two covered rows."""
    covered_df = (
        RatingTables(spark, data_dir).covered_probe("probe_id").dropna(subset="user_id")
    )
    score = F.round("prediction", SCORE_DECIMALS).alias("score")
    scored_df = stage(covered_df.select("user_id", "probe_id", "rating", score)).frame

    def compute_discounted_gains(alias: str, *order_by: Column | str) -> DataFrame:
        top_k_df = top_k_per_group(scored_df, ["user_id"], order_by, depth)
        return top_k_df.selectExpr(
            "user_id", f"greatest(rating, 0) / log2(place + 1) AS {alias}"
        )

    return (
        scored_df.select("user_id", "probe_id")
        .unionByName(
            compute_discounted_gains("gain", desc("score"), "probe_id"),
            allowMissingColumns=True,
        )
        .unionByName(
            compute_discounted_gains("ideal_gain", desc("rating")),
            allowMissingColumns=True,
        )
        .groupBy("user_id")
        .agg(
            count("probe_id").alias("n"),
            # Cap NDCG at 1: floating-point error could push a perfect ranking's DCG just above the ideal DCG.
            expr("try_divide(sum(gain), greatest(sum(ideal_gain), sum(gain))) AS ndcg"),
        )
        .filter("n >= 2")
    )


USER_NDCG_SQL = sql.build_query(
    sql.COVERED_PROBE,
    """SELECT user_id, count(*) AS n,
              sum(greatest(rating, 0) / log2(predicted + 1)) FILTER (predicted <= 10)
                  / nullif(sum(greatest(rating, 0) / log2(ideal + 1)) FILTER (ideal <= 10), 0) AS ndcg
       FROM (SELECT *,
                    row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, probe_id) AS predicted,
                    row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal
             FROM covered WHERE user_id IS NOT NULL)
       GROUP BY user_id HAVING n >= 2""",
)


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = ERROR_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of the absolute error, for use as prediction interval margins."""
    margins = approx_quantiles(
        F.abs("error"), [percentile / 100 for percentile in percentiles]
    )
    quantiles_df = (
        RatingTables(spark, data_dir)
        .covered_probe()
        .agg(count("*").alias("n"), margins.alias("margin"))
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("percentile"), "margin")
    return quantiles_df.select("n", inline(pairs)).select("percentile", "n", "margin")


def bootstrap_rmse_interval(
    spark: SparkSession, data_dir: str, confidence: float = CONFIDENCE
) -> DataFrame:
    """Compute a bootstrap confidence interval for the probe RMSE, to distinguish real gains from sampling noise."""
    errors_df = (
        RatingTables(spark, data_dir)
        .covered_probe("probe_id")
        .selectExpr("probe_id", "error * error AS squared")
    )
    tail_probability = (1 - confidence) / 2
    return bootstrap_means(stage(errors_df).frame, "squared", "probe_id").selectExpr(
        "coalesce(max(n), 0) AS n",
        "max(if(resample = 0, sqrt(mean), NULL)) AS rmse",
        f"percentile(if(resample > 0, sqrt(mean), NULL), {tail_probability}) AS ci_low",
        f"percentile(if(resample > 0, sqrt(mean), NULL), {1 - tail_probability}) AS ci_high",
    )
