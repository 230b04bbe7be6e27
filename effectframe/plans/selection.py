"""Model selection jobs: tune penalties and compare effects and training set sizes."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from effectframe.functions.features import utc_day
from effectframe.models.additive import Effect
from effectframe.models.backfitting import backfit_errors
from effectframe.models.evaluation import filter_covered_rows, score_models
from effectframe.models.training import Design, fit_many
from effectframe.models.tuning import (
    refine_each_penalty,
    search_joint_grid,
    tune_in_sequence,
)
from effectframe.models.variance import estimate_penalties
from effectframe.operators.sampling import assign_folds, assign_nested_samples
from effectframe.plans import sql_parts as sql
from effectframe.plans.inputs import (
    EFFECTS,
    GENRE_COUNT,
    MONTH,
    RatingTables,
    rating_month,
)
from effectframe.storage.scratch import create_local_df, stage

N_FOLDS = 5
N_BACKFIT_SWEEPS = 10
JOINT_GRID = (0.0, 2.5, 5.0, 7.5, 10.0)
TRAIN_PERCENTS = (10, 25, 50, 100)

_COVERED_CTES = f"{sql.HISTORY}, {sql.PROBE}, covered AS MATERIALIZED (FROM probe p WHERE {sql.all_keys_in('history', 'p')})"


def cross_validate_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Run stratified k-fold cross-validation of the standard model and return the RMSE per fold."""
    tables = RatingTables(spark, data_dir)
    folds_df = stage(
        assign_folds(tables.history("rating_id"), "rating", "rating_id", n_folds).drop(
            "rating_id"
        )
    ).frame
    folds = range(1, n_folds + 1)
    models = fit_many(
        folds_df,
        "rating",
        [Design(tables.effects(), f"fold != {fold}") for fold in folds],
    )
    metrics_df = score_models(
        folds_df, "rating", models, zip(folds), "fold int", own_model=col("fold") - 1
    )
    return metrics_df.withColumnRenamed("n_covered", "n_scored")


FOLD_ERRORS_SQL = sql.build_query(
    sql.HISTORY,
    sql.ordered_strata_cte("ordered", "history", "fold"),
    "folded AS (SELECT *, (5 * draw_position + stratum_size - 1) // stratum_size AS fold FROM ordered)",
    *(
        sql.fit_and_score(
            f"fold{fold}",
            f"(FROM folded WHERE fold != {fold})",
            f"(FROM folded WHERE fold = {fold})",
        )
        for fold in range(1, 6)
    ),
    " UNION ALL ".join(
        f"""SELECT {fold} AS fold, count(*) AS n_rows, count(prediction) AS n_scored, {sql.rmse()} AS rmse
            FROM fold{fold}"""
        for fold in range(1, 6)
    ),
)


def learning_curve(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = TRAIN_PERCENTS
) -> DataFrame:
    """Compute the probe RMSE of models trained on nested samples of the history of increasing size."""
    tables = RatingTables(spark, data_dir)
    sampled_df = assign_nested_samples(
        tables.history("rating_id"),
        "rating",
        "rating_id",
        [Fraction(p, 100) for p in percents],
    )
    designs = [
        Design(tables.effects(), f"first_sample <= {index}")
        for index in range(len(percents))
    ]
    models = fit_many(stage(sampled_df.drop("rating_id")).frame, "rating", designs)
    labels = zip(percents, (model.n for model in models))
    metrics_df = score_models(
        tables.probe(),
        "rating",
        models,
        labels,
        "train_percent int, n_train long",
        fallback=True,
    )
    return metrics_df.drop("n_rows")


LEARNING_CURVE_SQL = sql.build_query(
    sql.HISTORY,
    sql.PROBE,
    sql.ordered_strata_cte("ordered", "history", "curve"),
    *(
        sql.fit_and_score(
            f"at{p}",
            f"(FROM ordered WHERE draw_position <= (stratum_size * {p} + 99) // 100)",
            "probe",
        )
        for p in TRAIN_PERCENTS
    ),
    " UNION ALL ".join(
        f"""SELECT {p} AS train_percent, (SELECT n FROM at{p}_fit_mean) AS n_train, count(prediction) AS n_covered,
                   {sql.rmse("fallback")} AS rmse
            FROM at{p}"""
        for p in TRAIN_PERCENTS
    ),
)


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, scoring each year with a model trained on all earlier years.

    Valid timestamps span 130 years, which bounds the number of models.
    """
    tables = RatingTables(spark, data_dir)
    year_col = F.year(utc_day("ts")).alias("year")
    test_years = sorted(
        row.year
        for row in tables.rated("ratings")
        .select(year_col)
        .dropna()
        .distinct()
        .collect()
    )[1:]
    if not test_years:
        return create_local_df(
            spark,
            [],
            "test_year int, n_train long, n_test long, n_covered long, rmse double",
        )
    history_df = tables.history(year_col)
    models = fit_many(
        history_df,
        "rating",
        [Design(tables.effects(), f"year < {year}") for year in test_years],
    )
    metrics_df = score_models(
        history_df.filter(col("year") >= test_years[0]),
        "rating",
        models,
        zip(test_years, (model.n for model in models)),
        "test_year int, n_train long",
        own_model=array_position(lit(test_years), col("year")) - 1,
        fallback=True,
    )
    return metrics_df.withColumnRenamed("n_rows", "n_test")


def _variant_effects_sql(group_cols: str, penalties: Sequence[float | str]) -> str:
    """Build CTEs that fit the standard effects on ``training`` per ``group_cols`` group and score ``tested``."""
    ctes = [
        f"left0 AS (SELECT *, rating - avg(rating) OVER (PARTITION BY {group_cols}) AS residual FROM training)",
        f"means AS (SELECT {group_cols}, count(*) AS n_train, avg(rating) AS mu FROM training GROUP BY ALL)",
    ]
    joins = []
    for position, (key, penalty) in enumerate(zip(sql.NAMED_KEYS.values(), penalties)):
        ctes += [
            f"""step{position} AS (
                SELECT *, sum(residual) OVER same / (count(*) OVER same + {penalty}) AS bias
                FROM left{position} WINDOW same AS (PARTITION BY {group_cols}, {key}))""",
            f"""left{position + 1} AS (
                SELECT * EXCLUDE (bias) REPLACE (residual - bias AS residual) FROM step{position})""",
            f"by_{key} AS (SELECT {group_cols}, {key}, max(bias) AS {key}_bias FROM step{position} GROUP BY ALL)",
        ]
        join_condition = " AND ".join(
            f"j.{name} IS NOT DISTINCT FROM by_{key}.{name}"
            for name in [*group_cols.split(", "), key]
        )
        joins.append(f"LEFT JOIN by_{key} ON {join_condition}")
    return f"""{", ".join(ctes)},
        scored AS (SELECT j.*, n_train, mu + movie_id_bias + user_id_bias + genres_bias AS prediction,
                          mu + coalesce(movie_id_bias, 0) + coalesce(user_id_bias, 0) + coalesce(genres_bias, 0)
                              AS fallback
                   FROM tested j JOIN means USING ({group_cols}) {" ".join(joins)})"""


YEARLY_BACKTEST_SQL = sql.build_query(
    sql.HISTORY,
    f"dated AS (SELECT *, year({sql.VALID_DAY})::INTEGER AS rating_year FROM history)",
    "tested AS (SELECT *, rating_year AS test_year FROM dated)",
    "training AS (FROM dated JOIN (SELECT DISTINCT test_year FROM tested) ON rating_year < test_year)",
    _variant_effects_sql("test_year", [2, 5, 1]),
    f"""SELECT test_year, n_train, count(*) AS n_test, count(prediction) AS n_covered, {sql.rmse("fallback")} AS rmse
        FROM scored GROUP BY ALL""",
)


def tune_joint_grid(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = JOINT_GRID
) -> DataFrame:
    """Grid search the three penalties jointly, returning the probe RMSE per combination and flagging the best."""
    tables = RatingTables(spark, data_dir)
    return search_joint_grid(
        tables.history(), tables.probe(), "rating", tables.effects(), grid
    )


_PENALTY_COLUMNS = "movie_penalty, user_penalty, genres_penalty"
_PENALTY_COMBINATIONS_SQL = """unnest([{'movie_penalty': i // 25 * 2.5::DOUBLE, 'user_penalty': i // 5 % 5 * 2.5::DOUBLE,
                                'genres_penalty': i % 5 * 2.5::DOUBLE} FOR i IN range(125)], recursive := true)"""

JOINT_GRID_SQL = sql.build_query(
    _COVERED_CTES,
    f"training AS (SELECT movie_id, user_id, genres, rating, {_PENALTY_COMBINATIONS_SQL} FROM history)",
    f"tested AS (SELECT movie_id, user_id, genres, rating, {_PENALTY_COMBINATIONS_SQL} FROM covered)",
    _variant_effects_sql(_PENALTY_COLUMNS, _PENALTY_COLUMNS.split(", ")),
    f"errors AS (SELECT {_PENALTY_COLUMNS}, {sql.rmse()} AS rmse FROM scored GROUP BY ALL)",
    f"""SELECT *, {sql.is_best("NULL", _PENALTY_COLUMNS)}
        FROM (SELECT {_PENALTY_COMBINATIONS_SQL}) LEFT JOIN errors USING ({_PENALTY_COLUMNS})""",
)


def tune_penalties_in_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probe RMSE per penalty for each effect in turn, with earlier effects fixed at their best penalty."""
    tables = RatingTables(spark, data_dir)
    return tune_in_sequence(
        tables.history(), tables.probe(), "rating", tables.effects()
    )[1]


def _sequential_curve_sql(position: int) -> str:
    effect_keys = list(sql.NAMED_KEYS.items())
    effect, key = effect_keys[position]
    tuned_effects = [
        (k, f"coalesce((SELECT penalty FROM {name}_curve WHERE is_best), 0)")
        for name, k in effect_keys[:position]
    ]
    return f"""{sql.fit_and_score(f"before_{effect}", "history", "covered", tuned_effects)},
    {effect}_sums AS (
        SELECT {key}, sum(residual) AS s, count(*) AS n FROM before_{effect}_fit_left{position} GROUP BY {key}),
    {effect}_curve AS MATERIALIZED (
        SELECT *, {sql.is_best("effect", "penalty")}
        FROM (SELECT '{effect}' AS effect, penalty,
                     (SELECT {sql.rmse("prediction - s / (n + penalty)")}
                      FROM before_{effect} p JOIN {effect}_sums f ON p.{key} IS NOT DISTINCT FROM f.{key}) AS rmse
              FROM grid))"""


SEQUENTIAL_CURVES_SQL = sql.build_query(
    _COVERED_CTES,
    sql.GRID,
    *map(_sequential_curve_sql, range(len(sql.NAMED_KEYS))),
    " UNION ALL ".join(f"FROM {effect}_curve" for effect in sql.NAMED_KEYS),
)


def refine_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimize each effect's penalty independently on the probe set, searching between and beyond the grid points."""
    tables = RatingTables(spark, data_dir)
    return refine_each_penalty(
        tables.history(), tables.probe(), "rating", tables.effects()
    )


def estimate_penalties_by_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each effect's penalty as the ratio of noise variance to effect variance. Requires no holdout set."""
    tables = RatingTables(spark, data_dir)
    return estimate_penalties(tables.history(), "rating", tables.effects())


def _effect_orderings(effects: Sequence[Effect]) -> dict[str, tuple[Effect, ...]]:
    orderings = (
        order
        for size in range(1, len(effects) + 1)
        for order in itertools.permutations(effects, size)
    )
    return {">".join(effect.name for effect in order): order for order in orderings}


def compare_effect_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of every ordered subset of effects on the probe rows covered by the full model."""
    tables = RatingTables(spark, data_dir)
    orderings = _effect_orderings(EFFECTS)
    models = fit_many(
        tables.history(),
        "rating",
        [Design(tables.effects(order)) for order in orderings.values()],
    )
    covered_df = stage(
        filter_covered_rows(tables.probe(), tables.history(), tables.effects())
    ).frame
    metrics_df = score_models(
        covered_df, "rating", models, zip(orderings), "effect_order string"
    )
    return metrics_df.selectExpr("effect_order", "n_covered AS n_scored", "rmse")


EFFECT_ORDER_ERRORS_SQL = sql.build_query(
    _COVERED_CTES,
    *(
        sql.fit_and_score(
            f"order{index}",
            "history",
            "covered",
            [(effect.key, effect.penalty) for effect in order],
        )
        for index, order in enumerate(_effect_orderings(EFFECTS).values())
    ),
    " UNION ALL ".join(
        f"SELECT '{name}' AS effect_order, count(*) AS n_scored, {sql.rmse()} AS rmse FROM order{index}"
        for index, name in enumerate(_effect_orderings(EFFECTS))
    ),
)

_VARIANTS = {
    "base": EFFECTS,
    "month": (*EFFECTS, MONTH),
    "genre_count": (GENRE_COUNT, *EFFECTS),
    "both": (GENRE_COUNT, *EFFECTS, MONTH),
}


def compare_added_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the standard model's probe RMSE with variants that add the rating month, the genre count, or both."""
    tables = RatingTables(spark, data_dir)
    history_df = tables.history(rating_month())
    probe_df = tables.probe(rating_month())
    models = fit_many(
        history_df,
        "rating",
        [Design(tables.effects(effects)) for effects in _VARIANTS.values()],
    )
    metrics_df = score_models(
        probe_df, "rating", models, zip(_VARIANTS), "variant string", fallback=True
    )
    return metrics_df.selectExpr("variant", "n_rows AS n_scored", "rmse")


ADDED_EFFECT_ERRORS_SQL = sql.build_query(
    sql.HISTORY,
    sql.PROBE,
    *(
        f"wide_{name} AS (SELECT *, {sql.VALID_MONTH} AS rating_month, {sql.GENRE_COUNT} AS genre_count FROM {name})"
        for name in ("history", "probe")
    ),
    *(
        sql.fit_and_score(
            f"with_{name}",
            "wide_history",
            "wide_probe",
            [(effect.key, effect.penalty) for effect in effects],
        )
        for name, effects in _VARIANTS.items()
    ),
    " UNION ALL ".join(
        f"SELECT '{name}' AS variant, count(*) AS n_scored, {sql.rmse('fallback')} AS rmse FROM with_{name}"
        for name in _VARIANTS
    ),
)


def backfit_error_by_sweep(
    spark: SparkSession, data_dir: str, n_sweeps: int = N_BACKFIT_SWEEPS
) -> DataFrame:
    """Report train RMSE, probe RMSE and the objective per backfitting sweep, to show the gain over a single pass."""
    tables = RatingTables(spark, data_dir)
    metrics_df = backfit_errors(
        tables.history(), tables.probe(), "rating", tables.effects(), n_sweeps
    )
    return metrics_df.toDF("round_no", "train_rmse", "probe_rmse", "objective")
