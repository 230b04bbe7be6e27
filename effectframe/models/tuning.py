"""Tune regularization penalties by holdout error.

For a given effect, let ``e`` be a holdout row's residual under the rest of the model, and let ``s`` and ``n`` be the
training sum and count for that row's key. The sum of squared errors under a penalty ``p`` is::

    sum(e^2)  -  2 * sum(e * s) / (n + p)  +  sum(s^2) / (n + p)^2

Keys with the same ``n`` can be pre-aggregated, and N rows have at most sqrt(2N) distinct counts. The rows are therefore
scanned once regardless of the grid size, and the penalties are evaluated on that small table of *error terms*.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    row_number,
    struct,
)

from effectframe.functions.features import is_finite
from effectframe.functions.metrics import ERROR_DECIMALS
from effectframe.functions.sql_text import double, quoted
from effectframe.models.additive import (
    Effect,
    EffectsModel,
    FittedEffect,
    attach,
    key_columns,
    with_penalties,
)
from effectframe.models.evaluation import filter_covered_rows, score_models
from effectframe.models.training import Design, fit, fit_many, aggregate_per_effect
from effectframe.operators.splits import HoldOuts
from effectframe.storage.scratch import create_local_df, stage

# Default penalty grid: 0 to 10 in steps of 0.25.
DEFAULT_GRID = tuple(step * 0.25 for step in range(41))

_ERROR_TERMS_SCHEMA = (
    "n long, n_scored long, sum_ee double, sum_es double, sum_ss double"
)


def _grid_sql(grid: Sequence[float]) -> str:
    if not grid or not all(0 <= penalty < math.inf for penalty in grid):
        raise ValueError(
            "A grid holds at least one penalty, and all are finite and not negative."
        )
    return f"array({', '.join(map(double, sorted(set(grid))))})"


def compute_shrinkage_paths(
    effect: FittedEffect, grid: Sequence[float] = DEFAULT_GRID
) -> DataFrame:
    """Compute a fitted effect's bias per key and penalty, returning the key, ``n``, ``penalty`` and ``bias``."""
    exploded_df = effect.table().withColumn("penalty", explode(expr(_grid_sql(grid))))
    return exploded_df.selectExpr(
        quoted(effect.key), "n", "penalty", "residual_sum / (n + penalty) AS bias"
    )


def flag_best_penalties(
    errors_df: DataFrame, group_cols: Sequence[str], penalty_cols: Sequence[str]
) -> DataFrame:
    """Flag each group's lowest non-null ``rmse`` as ``is_best``, breaking ties by the smallest penalties."""
    window = Window.partitionBy(*group_cols).orderBy(
        F.round("rmse", ERROR_DECIMALS).asc_nulls_last(), *penalty_cols
    )
    return errors_df.withColumn(
        "is_best", (row_number().over(window) == 1) & isnotnull("rmse")
    )


def _curves_from_error_terms(
    terms_df: DataFrame, group_cols: Sequence[str], grid: Column
) -> DataFrame:
    """Compute the RMSE of each group of error terms at each penalty in the array column ``grid``."""
    squared_error = (
        "sum(sum_ee - 2 * sum_es / (n + penalty) + sum_ss / pow(n + penalty, 2))"
    )
    rmse = expr(
        f"sqrt(try_divide(greatest({squared_error}, 0), sum(n_scored))) AS rmse"
    )
    # Each curve has few terms, so keep them in one partition; flagging the best then needs no additional shuffle.
    errors_df = (
        terms_df.repartition(group_cols[0])
        .withColumn("penalty", explode(grid))
        .groupBy(*group_cols, "penalty")
        .agg(rmse)
    )
    return flag_best_penalties(errors_df, group_cols, ["penalty"])


def sweep_hold_outs(
    hold_outs: HoldOuts,
    target: str,
    effects: Sequence[Effect],
    grid: Sequence[float] = DEFAULT_GRID,
) -> DataFrame:
    """Evaluate each effect independently per holdout and penalty, returning ``effect, rep, penalty, rmse, is_best``.

    A key's training and holdout rows are summed in the same aggregation, so no row-level join is needed.
    """
    # Center the target so the sums of squares stay numerically stable when its mean is far from zero.
    centered_sql = f"double({quoted(target)}) - {double(hold_outs.centre)} AS _value"
    df = hold_outs.rows.selectExpr(
        *map(quoted, key_columns(effects)), "held_in", centered_sql
    )
    if len(effects) > 1:
        # Materialize once; otherwise each effect would recompute the holdout sampling and its joins.
        df = stage(df).frame
    sums = {"n_all": "count(*)", "total": "sum(_value)"}
    holdout_structs = []
    for rep in range(1, hold_outs.n_draws + 1):
        for name, term in {"m": "1L", "h": "_value", "hh": "_value * _value"}.items():
            sums[f"{name}{rep}"] = f"sum(getbit(held_in, {rep - 1}) * {term})"
        holdout_structs.append(
            f"struct({rep} AS rep, n_all - m{rep} AS n, total - h{rep} AS t, m{rep} AS m, h{rep} AS h, hh{rep} AS hh)"
        )

    # Per key, t is the sum of its n training rows; h and hh are the sum and sum of squares of its m holdout rows.
    products = {
        "n_fit": "n",
        "t": "t",
        "m": "m",
        "h": "h",
        "hh": "hh",
        "ht": "h * t",
        "mt": "m * t",
        "mtt": "m * t * t",
    }
    by_count_df = (
        aggregate_per_effect(df, effects, sums)
        .selectExpr("effect", f"inline(array({', '.join(holdout_structs)}))")
        .groupBy("effect", "rep", "n")
        .agg(*(expr(f"sum({product}) AS {name}") for name, product in products.items()))
    )

    # Derive the training mean from the same small table and subtract it after aggregation.
    curve_window = "OVER (PARTITION BY effect, rep)"
    terms_df = (
        by_count_df.withColumn(
            "mu", expr(f"try_divide(sum(t) {curve_window}, sum(n_fit) {curve_window})")
        )
        .filter("m > 0")
        .selectExpr(
            "effect",
            "rep",
            "n",
            "m AS n_scored",
            "hh - 2 * mu * h + mu * mu * m AS sum_ee",
            "ht - mu * (n * h + mt) + mu * mu * n * m AS sum_es",
            "mtt - 2 * mu * n * mt + pow(mu * n, 2) * m AS sum_ss",
        )
    )

    # Add placeholder rows so every curve appears in the output even if its holdout is empty.
    placeholder_rows = [
        (effect.name, rep + 1, 1, 0, 0.0, 0.0, 0.0)
        for effect in effects
        for rep in range(hold_outs.n_draws)
    ]
    placeholder_df = create_local_df(
        df.sparkSession,
        placeholder_rows,
        f"effect string, rep int, {_ERROR_TERMS_SCHEMA}",
    )
    return _curves_from_error_terms(
        placeholder_df.union(terms_df), ["effect", "rep"], expr(_grid_sql(grid))
    )


def winners(curves_df: DataFrame) -> DataFrame:
    """Return ``best_penalty`` and ``best_rmse`` per effect and holdout, and each effect's mean as ``tuned_penalty``.

    An empty holdout has no best penalty. If an effect has none in any holdout, its tuned penalty defaults to 0.
    """
    best_df = curves_df.groupBy("effect", "rep").agg(
        expr("max(if(is_best, penalty, NULL)) AS best_penalty"),
        expr("max(if(is_best, rmse, NULL)) AS best_rmse"),
    )
    mean_penalty = avg("best_penalty").over(Window.partitionBy("effect"))
    return best_df.withColumn("tuned_penalty", coalesce(mean_penalty, lit(0.0)))


def tuned_effects(
    best_penalties_df: DataFrame, effects: Sequence[Effect]
) -> tuple[Effect, ...]:
    """Return the effects with the tuned penalties from the output of ``winners`` applied."""
    penalties = dict(best_penalties_df.select("effect", "tuned_penalty").collect())
    return with_penalties(effects, [penalties[effect.name] for effect in effects])


def _last_effect_error_terms(
    holdout_df: DataFrame, target: str, models: Sequence[EffectsModel]
) -> DataFrame:
    """Compute the error terms for each model's last effect, over the holdout rows covered by all the models."""

    def build_row_terms(model: EffectsModel) -> Column:
        last_effect: FittedEffect = model.effects[-1]
        residual = (
            col(quoted(target))
            - replace(model, effects=model.effects[:-1]).prediction()
        )
        return struct(
            lit(last_effect.name).alias("effect"),
            last_effect.count.alias("n"),
            last_effect.residual_sum.alias("s"),
            residual.alias("e"),
        )

    terms_df = (
        attach(holdout_df.filter(is_finite(target)), *models)
        .filter(" AND ".join(model.covered_sql for model in models))
        .select(inline(array(*map(build_row_terms, models))))
        .groupBy("effect", "n")
        .agg(*map(expr, ["count(*)", "sum(e * e)", "sum(e * s)", "sum(s * s)"]))
    )
    placeholder_rows = [
        (model.effects[-1].name, 1, 0, 0.0, 0.0, 0.0) for model in models
    ]
    return create_local_df(
        holdout_df.sparkSession,
        placeholder_rows,
        f"effect string, {_ERROR_TERMS_SCHEMA}",
    ).union(terms_df)


def tune_in_sequence(
    train_df: DataFrame,
    holdout_df: DataFrame,
    target: str,
    effects: Sequence[Effect],
    grid: Sequence[float] = DEFAULT_GRID,
) -> tuple[EffectsModel, DataFrame]:
    """Tune each penalty in order, on the residuals of the previously tuned effects.

    Returns the tuned model and the curves ``effect, penalty, rmse, is_best``, all measured on the same covered rows.
    """
    penalties = expr(_grid_sql(grid))
    train_df = train_df.filter(is_finite(target))
    covered = stage(
        filter_covered_rows(
            holdout_df.select(*map(quoted, [*key_columns(effects), target])),
            train_df,
            effects,
        )
    )
    model, points = EffectsModel(None, 0, ()), []
    for effect in effects:
        model = fit(train_df, target, [*model.effects, effect])
        curve = _curves_from_error_terms(
            _last_effect_error_terms(covered.frame, target, [model]),
            ["effect"],
            penalties,
        ).collect()
        best_penalty = next((point.penalty for point in curve if point.is_best), 0.0)
        model = replace(
            model,
            effects=(
                *model.effects[:-1],
                replace(model.effects[-1], penalty=best_penalty),
            ),
        )
        points += curve
    schema = "effect string, penalty double, rmse double, is_best boolean"
    return model, create_local_df(train_df.sparkSession, points, schema)


def search_joint_grid(
    train_df: DataFrame,
    holdout_df: DataFrame,
    target: str,
    effects: Sequence[Effect],
    grid: Sequence[float],
) -> DataFrame:
    """Score every penalty combination on covered rows, returning ``{name}_penalty`` columns and ``rmse, is_best``."""
    combinations = list(itertools.product(map(float, grid), repeat=len(effects)))
    models = fit_many(
        train_df,
        target,
        [Design(with_penalties(effects, penalties)) for penalties in combinations],
    )
    penalty_cols = [quoted(f"{effect.name}_penalty") for effect in effects]
    errors_df = score_models(
        holdout_df,
        target,
        models,
        combinations,
        ", ".join(f"{name} double" for name in penalty_cols),
    )
    return flag_best_penalties(
        errors_df.select(*penalty_cols, "rmse"), [], penalty_cols
    )


def refine_each_penalty(
    train_df: DataFrame,
    holdout_df: DataFrame,
    target: str,
    effects: Sequence[Effect],
    max_penalty: float = 1000.0,
    n_steps: int = 256,
    n_rounds: int = 2,
) -> DataFrame:
    """Find each effect's best real-valued penalty up to ``max_penalty`` independently: ``effect, penalty, rmse``.

    The error curve may have several local minima, so the full range is searched before refining around the best point.
    """
    spark = train_df.sparkSession
    models = fit_many(train_df, target, [Design([effect]) for effect in effects])
    terms_df = stage(_last_effect_error_terms(holdout_df, target, models)).frame
    ranges = {effect.name: (0.0, max_penalty) for effect in effects}
    best_by_effect = {}
    for _ in range(n_rounds):
        grids = {
            name: _geometric_grid(low, high, n_steps)
            for name, (low, high) in ranges.items()
        }
        grid_map = map_from_arrays(
            lit(list(grids)), array(*(expr(_grid_sql(g)) for g in grids.values()))
        )
        best_df = _curves_from_error_terms(
            terms_df, ["effect"], grid_map[col("effect")]
        ).filter("is_best")
        best_by_effect = {
            point.effect: (point.penalty, point.rmse) for point in best_df.collect()
        }
        for name, (penalty, _) in best_by_effect.items():
            index = grids[name].index(penalty)
            ranges[name] = (
                grids[name][max(index - 1, 0)],
                grids[name][min(index + 1, n_steps)],
            )
    results = [
        (effect.name, *best_by_effect.get(effect.name, (None, None)))
        for effect in effects
    ]
    return create_local_df(spark, results, "effect string, penalty double, rmse double")


def _geometric_grid(low: float, high: float, n_steps: int) -> list[float]:
    """Return points from ``low`` to ``high``, evenly spaced in log(1 + penalty), the natural scale for shrinkage."""
    ratio = (1 + high) / (1 + low)
    return [
        low,
        *((1 + low) * ratio ** (step / n_steps) - 1 for step in range(1, n_steps)),
        high,
    ]
