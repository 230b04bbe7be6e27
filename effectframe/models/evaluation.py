"""Evaluation of multiple models on holdout data in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, explode, expr, lit, sequence

from effectframe.functions.features import is_finite
from effectframe.functions.metrics import rmse
from effectframe.functions.sql_text import double, quoted
from effectframe.models.additive import (
    Effect,
    EffectsModel,
    FittedEffect,
    unique_column_name,
    get_effect_lookups,
)
from effectframe.operators.coverage import flag_covered
from effectframe.operators.joins import Lookup, join_lookups
from effectframe.storage.scratch import create_local_df


def filter_covered_rows(
    df: DataFrame, train_df: DataFrame, effects: Sequence[Effect]
) -> DataFrame:
    """Return the rows of ``df`` that a model with these effects could score if fitted on ``train_df``."""
    # An attribute of a covered key is also covered, so it needs no separate check.
    direct_grains = {effect.grain for effect in effects if not effect.via}
    effects_to_check = [
        effect
        for effect in effects
        if not effect.via or effect.grain not in direct_grains
    ]
    attribute_lookups = [effect.via for effect in effects_to_check if effect.via]
    joined_dfs = (
        join_lookups(split_df, *attribute_lookups, reused=True)
        for split_df in (df, train_df)
    )
    flagged_df = flag_covered(
        *joined_dfs, [effect.key for effect in effects_to_check], "_covered"
    )
    return flagged_df.filter("_covered").select(*map(quoted, df.columns))


class EffectSelector:
    """Selects each row's effects from one of several models, using the model index expression ``position``.

    The candidate biases are computed once per key value and joined as an array. This keeps the per-row work and the
    size of Spark's generated code independent of the number of models.

    :param settled: whether ``position`` can be evaluated before ``attach``. If so, each row keeps only its selected
        array element instead of carrying the whole array through subsequent joins.
    """

    def __init__(self, position: str, settled: bool = True):
        self.position, self.settled = position, settled
        self._picks: dict[Lookup, dict[str, str]] = {}
        self._arrays: dict[Lookup, tuple[FittedEffect, str, dict[str, int]]] = {}

    def mean_sql(self, models: Sequence[EffectsModel]) -> str:
        return self._pick(double(model.mu) for model in models)

    def bias_sql(self, candidates: Sequence[FittedEffect | None]) -> str:
        """Return SQL for the bias under the row's selected model.

        :param candidates: one effect per model, all from the same table. Use None for a model without the effect.
        """
        first_effect = next(filter(None, candidates))
        _, array_col, indices = self._arrays.setdefault(
            first_effect.source, (first_effect, unique_column_name(), {})
        )
        index = self._pick(
            str(indices.setdefault(e.bias_sql, len(indices)) if e else -1)
            for e in candidates
        )
        sql = (
            f"{array_col}[{index}]"
            if all(candidates)
            else f"if({index} < 0, 0D, {array_col}[{index}])"
        )
        return (
            self._picks.setdefault(first_effect.source, {}).setdefault(
                sql, unique_column_name()
            )
            if self.settled
            else sql
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the lookups required by all expressions generated so far."""
        array_effects = []
        for source, (effect, array_col, indices) in self._arrays.items():
            arrays_df = source.table.frame.selectExpr(
                quoted(effect.key), f"array({', '.join(indices)}) AS {array_col}"
            )
            projections = tuple(
                f"{sql} AS {column}"
                for sql, column in self._picks.get(source, {}).items()
            )
            array_effects.append(
                replace(
                    effect,
                    source=Lookup(
                        source.keys,
                        source.table.as_frame(arrays_df, len(indices)),
                        projections,
                    ),
                )
            )
        return join_lookups(
            df, *get_effect_lookups(array_effects, df), listed_once=True
        )

    def _pick(self, exprs: Iterable[str]) -> str:
        return f"array({', '.join(exprs)})[{self.position}]"


def score_models(
    df: DataFrame,
    target: str,
    models: Sequence[EffectsModel],
    labels: Iterable[Sequence[Any]],
    label_schema: str,
    own_model: Column | None = None,
    fallback: bool = False,
) -> DataFrame:
    """Return each model's labels, ``n_rows``, ``n_covered`` and ``rmse``, computed over rows with a finite target.

    :param labels: one tuple per model, matching ``label_schema``.
    :param own_model: index of the single model that scores each row. By default every model scores every row.
    :param fallback: treat the effect of an unseen key value as 0. Otherwise ``rmse`` includes only covered rows.
    """
    selector = EffectSelector("_model", settled=own_model is not None)
    effects_by_source = [
        {effect.source: effect for effect in model.effects} for model in models
    ]
    sources = dict.fromkeys(
        source for effects in effects_by_source for source in effects
    )
    biases = [
        selector.bias_sql([effects.get(source) for effects in effects_by_source])
        for source in sources
    ]
    strict_sql = " + ".join([selector.mean_sql(models), *biases])
    fallback_sql = " + ".join(
        [selector.mean_sql(models), *(f"coalesce({bias}, 0D)" for bias in biases)]
    )

    valid_df = df.filter(is_finite(target))
    if own_model is None:
        joined_df = selector.attach(valid_df).withColumn(
            "_model", explode(sequence(lit(0), lit(len(models) - 1)))
        )
    else:
        joined_df = selector.attach(
            valid_df.withColumn("_model", own_model.cast("int"))
        )
    metrics_df = joined_df.groupBy("_model").agg(
        count("*").alias("n_rows"),
        expr(f"count({strict_sql}) AS n_covered"),
        rmse(
            expr(f"{quoted(target)} - ({fallback_sql if fallback else strict_sql})")
        ).alias("rmse"),
    )
    indexed_labels = (
        (index, *label) for index, label in zip(range(len(models)), labels, strict=True)
    )
    labels_df = create_local_df(
        df.sparkSession, indexed_labels, f"_model int, {label_schema}"
    ).coalesce(1)
    return (
        labels_df.join(broadcast(metrics_df), "_model", "left")
        .drop("_model")
        .fillna(0, ["n_rows", "n_covered"])
    )
