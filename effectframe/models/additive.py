"""Additive-effects model: a global mean plus one regularized effect per categorical key.

Effects are fitted sequentially in a single pass. For each key value, the effect is ``sum(residual) / (n + penalty)``,
where the residual is the target minus the mean and all earlier effects. Null is treated as a regular key value. This
is the decoupled baseline predictor of Koren, "Factor in the Neighbors" (ACM TKDD, 2010), for any number of keys.

This module defines the model and its scoring logic. See ``training`` for fitting.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from effectframe.functions.sql_text import double, quoted
from effectframe.operators.joins import Keys, Lookup, join_lookups, row_id_columns
from effectframe.storage.scratch import create_local_df

SUMMARY_SCHEMA = "effect string, key_value string, n long, residual_sum double, penalty double, bias double"

_column_counter = itertools.count()


def unique_column_name() -> str:
    """Return a column name unique across effect tables, so multiple models can be joined to the same DataFrame."""
    return f"_effect_{next(_column_counter)}"


@dataclass(frozen=True)
class Effect:
    """An effect specification: display name, key column, and the penalty that shrinks rare key values toward zero.

    If the key is an attribute of another key (e.g. a movie's genres), ``via`` can reference a dimension table with one
    row per parent key value. The input then does not need the column, and fitting joins that table only to aggregates.
    """

    name: str
    key: str
    penalty: float = 0.0
    via: Lookup | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if not 0 <= self.penalty < math.inf:
            raise ValueError(
                f"The penalty of {self.name} must be finite and not negative, not {self.penalty}."
            )

    @property
    def grain(self) -> Keys:
        """The input columns that determine the effect."""
        return self.via.keys if self.via else (self.key,)

    def fitted(
        self, source: Lookup, count_sql: str, residual_sum_sql: str
    ) -> FittedEffect:
        fitted_fields = {
            "source": source,
            "count_sql": count_sql,
            "residual_sum_sql": residual_sum_sql,
        }
        return FittedEffect(
            self.name, self.key, self.penalty, self.via, **fitted_fields
        )


def with_penalties(
    effects: Sequence[Effect], penalties: Iterable[float]
) -> tuple[Effect, ...]:
    return tuple(
        replace(effect, penalty=float(penalty))
        for effect, penalty in zip(effects, penalties, strict=True)
    )


def unpenalized(effects: Sequence[Effect]) -> tuple[Effect, ...]:
    return with_penalties(effects, [0] * len(effects))


def with_attributes(
    effects: Sequence[Effect], attributes: Lookup
) -> tuple[Effect, ...]:
    """Return the effects with ``via`` set to ``attributes`` for those keyed by one of its non-key columns."""
    attribute_cols = set(attributes.table.frame.columns) - set(attributes.keys)
    return tuple(
        replace(effect, via=attributes) if effect.key in attribute_cols else effect
        for effect in effects
    )


def key_columns(effects: Iterable[Effect]) -> list[str]:
    """Return the input columns required by these effects."""
    return list(dict.fromkeys(name for effect in effects for name in effect.grain))


def model_columns(df: DataFrame, target: str, effects: Iterable[Effect]) -> list[str]:
    """Return the quoted columns needed for fitting and scoring: the target, the keys, and a row ID for salted joins."""
    return [
        quoted(name)
        for name in dict.fromkeys([target, *key_columns(effects), *row_id_columns(df)])
    ]


@dataclass(frozen=True, kw_only=True)
class FittedEffect(Effect):
    """An effect with its table of per-key statistics. Its expressions are valid only once that table is joined.

    They evaluate to null for key values unseen in training. The statistics do not depend on the effect's own penalty.
    """

    source: Lookup = field(repr=False)
    count_sql: str
    residual_sum_sql: str

    @property
    def bias_sql(self) -> str:
        return (
            f"({self.residual_sum_sql} / ({self.count_sql} + {double(self.penalty)}))"
        )

    @property
    def bias(self) -> Column:
        return expr(self.bias_sql)

    @property
    def count(self) -> Column:
        return expr(self.count_sql)

    @property
    def residual_sum(self) -> Column:
        return expr(self.residual_sum_sql)

    def bias_only(self) -> FittedEffect:
        """Return an effect that scores identically but stores only the bias per key value. Counts are discarded."""
        bias_col = unique_column_name()
        source = Lookup(
            (self.key,),
            self.source.table.project(
                quoted(self.key), f"{self.bias_sql} AS {bias_col}"
            ),
        )
        return replace(self, penalty=0.0).fitted(
            source, f"if({bias_col} IS NULL, NULL, 1)", bias_col
        )

    def table(self) -> DataFrame:
        """Return one row per key value, with the key, ``n``, ``residual_sum`` and ``bias``."""
        seen_df = self.source.table.frame.filter(f"{self.count_sql} IS NOT NULL")
        exprs = [
            f"{self.count_sql} AS n",
            f"{self.residual_sum_sql} AS residual_sum",
            f"{self.bias_sql} AS bias",
        ]
        return seen_df.selectExpr(quoted(self.key), *exprs)


@dataclass(frozen=True)
class EffectsModel:
    """A fitted additive-effects model. ``mu`` is None if the training data was empty."""

    mu: float | None
    n: int
    effects: tuple[FittedEffect, ...]

    def __getitem__(self, name: str) -> FittedEffect:
        return {effect.name: effect for effect in self.effects}[name]

    def with_attributes(self, attributes: Lookup) -> EffectsModel:
        """Return a copy of the model that looks up keys in ``attributes`` when the input lacks them."""
        return replace(self, effects=with_attributes(self.effects, attributes))

    def prediction_sql(self, fallback: bool = False) -> str:
        """Return SQL for the unclipped mean plus all effects. Unseen keys make it null, or add 0 with ``fallback``."""
        terms = [
            f"coalesce({effect.bias_sql}, 0D)" if fallback else effect.bias_sql
            for effect in self.effects
        ]
        return f"({' + '.join([double(self.mu), *terms])})"

    def prediction(self, fallback: bool = False) -> Column:
        return expr(self.prediction_sql(fallback))

    @property
    def n_unseen_sql(self) -> str:
        """SQL for the number of a row's key values that were unseen in training."""
        return f"({' + '.join(f'int({effect.count_sql} IS NULL)' for effect in self.effects) or '0'})"

    @property
    def covered_sql(self) -> str:
        return f"({self.n_unseen_sql} = 0)"

    def transform(self, df: DataFrame, fallback: bool = False) -> DataFrame:
        """Add ``{name}_bias`` for each effect, ``prediction``, ``n_unseen``, and any keys from dimension tables."""
        bias_model = replace(
            self, effects=tuple(effect.bias_only() for effect in self.effects)
        )
        return attach(df, bias_model).selectExpr(
            *map(
                quoted,
                dict.fromkeys([*df.columns, *(effect.key for effect in self.effects)]),
            ),
            *(
                f"{effect.bias_sql} AS {quoted(effect.name + '_bias')}"
                for effect in bias_model.effects
            ),
            f"{bias_model.prediction_sql(fallback)} AS prediction",
            f"{bias_model.n_unseen_sql} AS n_unseen",
        )

    def summary(self) -> DataFrame:
        """Return the model in long format: one row per effect and key value, plus a 'mu' row for the mean.

        Requires at least one effect.
        """
        dfs = [
            effect.source.table.frame.filter(effect.count.isNotNull()).select(
                lit(effect.name),
                col(quoted(effect.key)).cast("string"),
                effect.count,
                effect.residual_sum,
                lit(float(effect.penalty)),
                effect.bias,
            )
            for effect in self.effects
        ]
        mean_df = create_local_df(
            dfs[0].sparkSession,
            [("mu", None, self.n, None, None, self.mu)],
            SUMMARY_SCHEMA,
        )
        return reduce(DataFrame.union, dfs, mean_df)


def get_effect_lookups(effects: Iterable[FittedEffect], df: DataFrame) -> list[Lookup]:
    """Return the lookups that must be joined to ``df`` to evaluate these effects' expressions."""
    lookups = []
    for effect in effects:
        lookups += (
            [effect.via, effect.source]
            if effect.via and effect.key not in df.columns
            else [effect.source]
        )
    return lookups


def attach(df: DataFrame, *models: EffectsModel) -> DataFrame:
    """Join the models' effect tables to ``df`` so their expressions can be evaluated. Shared tables are joined once."""
    return join_lookups(
        df,
        *get_effect_lookups(
            (effect for model in models for effect in model.effects), df
        ),
        listed_once=True,
    )
