"""Fit additive models, individually or in batches.

Each effect takes one scan: the rows are joined to the previously fitted effects and aggregated by key. Partial
aggregation before the shuffle makes this robust to key skew. An effect whose key comes from a lookup table is
aggregated in two steps, first by *grain* (e.g. movie) and then by key (e.g. its genres), so the lookup table is never
joined to the raw rows.

Previous effects that are too large to broadcast are not joined to the rows either, provided they share one grain. The
rows are partitioned into tiles once (see ``operators.links``), and all later aggregations between the two grains run
on those tiles.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DateType, IntegralType, StringType

from effectframe.functions.features import is_finite
from effectframe.functions.sql_text import double, quoted
from effectframe.models.additive import (
    Effect,
    EffectsModel,
    FittedEffect,
    unique_column_name,
    model_columns,
    get_effect_lookups,
)
from effectframe.operators.joins import Keys, Lookup, broadcast_limit, join_lookups
from effectframe.operators.links import TiledEdges, Term
from effectframe.storage.scratch import stage

# Maximum number of sums per key for a scan to be considered narrow.
MAX_NARROW_AGGREGATES = 2


def aggregate_per_effect(
    df: DataFrame, effects: Sequence[Effect], sums: Mapping[str, str]
) -> DataFrame:
    """Aggregate by each effect's key, returning ``effect``, a string ``key_value`` and the named SQL counts or sums."""
    aggregates = [expr(f"{sql} AS {name}") for name, sql in sums.items()]
    agg_by_grain, effect_dfs = {}, []
    for grain, n_effects in Counter(effect.grain for effect in effects).items():
        agg_df = df.groupBy(*map(quoted, grain)).agg(*aggregates)
        agg_by_grain[grain] = stage(agg_df).frame if n_effects > 1 else agg_df
    for effect in effects:
        agg_df = agg_by_grain[effect.grain]
        if effect.via:
            enriched_df = join_lookups(
                agg_df, effect.via, unique_by=effect.grain, listed_once=True
            )
            agg_df = enriched_df.groupBy(quoted(effect.key)).agg(
                *(expr(f"sum({name}) AS {name}") for name in sums)
            )
        key_value = expr(f"string({quoted(effect.key)}) AS key_value")
        effect_dfs.append(
            agg_df.select(lit(effect.name).alias("effect"), key_value, *sums)
        )
    return reduce(DataFrame.union, effect_dfs)


@dataclass(frozen=True)
class Design:
    """A model specification: the effects in fitting order and a SQL predicate that selects the training rows.

    Leading effects that are already fitted on the same rows are reused without refitting.
    """

    effects: Sequence[Effect]
    where: str = "true"


def fit(
    df: DataFrame,
    target: str,
    effects: Sequence[Effect],
    count_column: str | None = None,
) -> EffectsModel:
    """Fit one model on the rows with a finite ``target``.

    :param count_column: for pre-aggregated input, the number of observations per row; the row's target is their mean.
    """
    required_cols = [
        *model_columns(df, target, effects),
        *([quoted(count_column)] if count_column else []),
    ]
    return fit_many(df.select(*required_cols), target, [Design(effects)], count_column)[
        0
    ]


def fit_many(
    df: DataFrame,
    target: str,
    designs: Sequence[Design],
    count_column: str | None = None,
) -> list[EffectsModel]:
    """Fit multiple models in one batch, as additional columns of the same aggregations.

    Models with the same key order share one scan per key, even if their penalties and training rows differ. Aggregates
    common to several models are computed once.
    """
    fitter = _BatchFitter(
        df.filter(is_finite(target)),
        target,
        count_column,
        [_FitState(design) for design in designs],
    )
    try:
        while pending := [state for state in fitter.fits if state.remaining]:
            fitter.fit_next(
                max(pending, key=lambda state: len(state.remaining)).remaining[0]
            )
    finally:
        for tiled_edges in fitter.links.values():
            tiled_edges.release()
    return fitter.models()


class _FitState:
    """Tracks the fitted and remaining effects of one design."""

    def __init__(self, design: Design):
        self.design = design
        self.fitted = tuple(
            itertools.takewhile(
                lambda effect: isinstance(effect, FittedEffect), design.effects
            )
        )

    @property
    def remaining(self) -> Sequence[Effect]:
        return self.design.effects[len(self.fitted) :]

    def varying_within(self, grain: Keys) -> list[FittedEffect]:
        """Return the fitted effects to subtract per row. The rest can be subtracted after aggregating by ``grain``."""
        return [effect for effect in self.fitted if effect.grain != grain]

    def constant_within(self, grain: Keys) -> list[FittedEffect]:
        return [effect for effect in self.fitted if effect.grain == grain]


class _AggregateRegistry:
    """Collects the expressions of one aggregation, deduplicating identical SQL into a single column."""

    def __init__(self) -> None:
        self.names: dict[str, str] = {}

    def add(self, *expressions: str) -> tuple[str, ...]:
        return tuple(
            self.names.setdefault(sql, unique_column_name()) for sql in expressions
        )

    def over(self, df: DataFrame, keys: Keys) -> DataFrame:
        return df.groupBy(*map(quoted, keys)).agg(
            *(expr(f"{sql} AS {name}") for sql, name in self.names.items())
        )

    def beside(self, sums: DataFrame, key: str) -> DataFrame:
        """Select the registered expressions from a DataFrame that already has one row per key."""
        return sums.selectExpr(
            quoted(key), *(f"{sql} AS {name}" for sql, name in self.names.items())
        )


class _TiledAggregator:
    """Computes one scan's counts and sums over tiles that store one weight and two totals per filter condition."""

    def __init__(self, tiled_edges: TiledEdges, conditions: Sequence[str]):
        self.links = tiled_edges
        self.conditions = conditions
        self.values = _AggregateRegistry()
        self.terms: dict[Term, str] = {}

    def statements(
        self, condition: str, prior_effects: Sequence[FittedEffect]
    ) -> tuple[str, str]:
        """Return SQL for the count and the residual sum after ``prior_effects``. Both are null if no rows match."""
        index = self.conditions.index(condition)
        residual_sql = f"_total{index}"
        if prior_effects:
            (bias_col,) = self.values.add(
                " + ".join(effect.bias_sql for effect in prior_effects)
            )
            residual_sql += " - " + self.terms.setdefault(
                (f"_n{index}", bias_col), unique_column_name()
            )
        return (
            f"if(_n{index} > 0, bigint(_n{index}), NULL)",
            f"if(_n{index} > 0, {residual_sql}, NULL)",
        )

    def per(
        self,
        key: str,
        prior_effects: Sequence[FittedEffect],
        columns: _AggregateRegistry,
    ) -> DataFrame:
        """Evaluate ``columns``, built from ``statements``, for each value of ``key``."""
        (other_key,) = prior_effects[0].grain
        other_keys_df = self.links.totals(other_key).select(quoted(other_key))
        lookups = list(dict.fromkeys(get_effect_lookups(prior_effects, other_keys_df)))
        effects_df = lookups[0].table.frame
        if len(lookups) > 1:
            effects_df = join_lookups(
                other_keys_df, *lookups, unique_by=(other_key,), listed_once=True
            )
        terms = {name: term for term, name in self.terms.items()}
        return columns.beside(
            self.links.sums(key, self.values.beside(effects_df, other_key), terms), key
        )


class _GrainAggregator:
    """Computes one scan's counts and sums, subtracting the previous effects of each grain separately.

    Chained joins would carry one grain's effect columns through the shuffle for the next grain. Here each row is
    shuffled with little more than two keys, and each join is aggregated immediately.
    """

    def __init__(self, df: DataFrame, value_sql: str, weight_sql: str):
        self.rows = df
        self.value = value_sql
        self.weight = weight_sql
        self.parts: dict[Keys, _AggregateRegistry] = {}

    def statements(
        self, condition: str, prior_effects: Sequence[FittedEffect]
    ) -> tuple[str, str]:
        """Return SQL for the count and the residual sum after ``prior_effects``. Both are null if no rows match."""

        def register_sum(grain: Keys, value_sql: str) -> str:
            registry = self.parts.setdefault(grain, _AggregateRegistry())
            (name,) = registry.add(
                f"sum(if({condition}, {self.weight} * ({value_sql}), NULL))"
            )
            return f"sum({name})"

        residual_terms = [register_sum((), self.value)]
        for grain in dict.fromkeys(effect.grain for effect in prior_effects):
            residual_terms.append(
                register_sum(
                    grain,
                    " + ".join(
                        effect.bias_sql
                        for effect in prior_effects
                        if effect.grain == grain
                    ),
                )
            )
        return register_sum((), "1"), " - ".join(residual_terms)

    def per(
        self,
        key: str,
        prior_effects: Sequence[FittedEffect],
        columns: _AggregateRegistry,
    ) -> DataFrame:
        """Evaluate ``columns``, built from ``statements``, for each value of ``key``."""
        partial_dfs = []
        for grain, registry in self.parts.items():
            lookups = get_effect_lookups(
                (effect for effect in prior_effects if effect.grain == grain), self.rows
            )
            partial_dfs.append(
                registry.over(
                    join_lookups(self.rows, *lookups, listed_once=True), (key,)
                )
            )
        return columns.over(
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), partial_dfs
            ),
            (key,),
        )


class _BatchFitter:
    """Fits multiple designs effect by effect, sharing one scan among those whose next effect has the same key.

    The mean is subtracted after aggregation, so it can be computed in the first scan too.
    """

    def __init__(
        self,
        df: DataFrame,
        target: str,
        count_column: str | None,
        states: Sequence[_FitState],
    ):
        self.rows, self.fits = df, states
        self.value = f"double({quoted(target)})"
        self.weight = quoted(count_column) if count_column else "1L"
        self.conditions = list(dict.fromkeys(state.design.where for state in states))
        self.count_and_total: dict[str, Sequence] = {}
        self.joined, self.attached = df, set()
        self.is_weighted = count_column is not None
        self.links: dict[frozenset[str], TiledEdges] = {}

    def fit_next(self, effect: Effect) -> None:
        """Advance every design whose next effect has the same key as ``effect``."""
        grain = effect.grain
        pending = [state for state in self.fits if state.remaining]
        batch = [
            state
            for state in pending
            if (state.remaining[0].key, state.remaining[0].via)
            == (effect.key, effect.via)
        ]
        constant_effects = [
            prior for state in batch for prior in state.constant_within(grain)
        ]
        is_two_step = bool(effect.via or constant_effects)
        grain_aggs = _AggregateRegistry()
        key_aggs = _AggregateRegistry()
        varying_effects = [
            prior for state in batch for prior in state.varying_within(grain)
        ]
        aggregator = self._tiled_sums(
            batch, grain, varying_effects
        ) or self._sums_by_grain(grain, varying_effects)
        build_sql = aggregator.statements if aggregator else self._sums

        def register_aggs(
            condition: str,
            varying: Sequence[FittedEffect],
            constants: Sequence[FittedEffect],
        ) -> tuple[str, ...]:
            n, total = grain_aggs.add(*build_sql(condition, varying))
            residual_sql = " - ".join(
                [total, *(f"{n} * {prior.bias_sql}" for prior in constants)]
            )
            return (
                key_aggs.add(f"sum({n})", f"sum({residual_sql})")
                if is_two_step
                else (n, total)
            )

        global_cols = {
            condition: register_aggs(condition, [], [])
            for condition in self.conditions
            if condition not in self.count_and_total
        }
        design_cols = [
            register_aggs(
                state.design.where,
                state.varying_within(grain),
                state.constant_within(grain),
            )
            for state in batch
        ]

        sums_df = (
            aggregator.per(*grain, varying_effects, grain_aggs)
            if aggregator
            else grain_aggs.over(self._rows_for(batch, grain), grain)
        )
        if is_two_step:
            lookups = get_effect_lookups(constant_effects, sums_df) + (
                [effect.via] if effect.via else []
            )
            sums_df = key_aggs.over(
                join_lookups(sums_df, *lookups, unique_by=grain, listed_once=True),
                (effect.key,),
            )
        staged = stage(
            sums_df,
            {name: f"sum({name})" for names in global_cols.values() for name in names},
        )

        self.count_and_total.update(
            {
                condition: [staged.totals[name] for name in names]
                for condition, names in global_cols.items()
            }
        )
        source = Lookup((effect.key,), staged)
        for state, (n, total) in zip(batch, design_cols):
            state.fitted += (
                state.remaining[0].fitted(
                    source, n, f"({total} - {n} * {double(self._model(state).mu)})"
                ),
            )

    def models(self) -> list[EffectsModel]:
        if self.conditions and not self.count_and_total:
            struct_exprs = (
                f"struct({', '.join(self._sums(condition, []))})"
                for condition in self.conditions
            )
            self.count_and_total.update(
                zip(self.conditions, self.rows.selectExpr(*struct_exprs).first())
            )
        return [self._model(state) for state in self.fits]

    def _model(self, state: _FitState) -> EffectsModel:
        n, total = self.count_and_total[state.design.where]
        return EffectsModel(total / n if n else None, n or 0, state.fitted)

    def _sums(
        self, condition: str, prior_effects: Sequence[FittedEffect]
    ) -> tuple[str, str]:
        residual_sql = " - ".join(
            [self.value, *(effect.bias_sql for effect in prior_effects)]
        )
        return (
            f"sum(if({condition}, {self.weight}, NULL))",
            f"sum(if({condition}, {self.weight} * ({residual_sql}), NULL))",
        )

    def _tiled_sums(
        self, batch: list[_FitState], grain: Keys, prior_effects: list[FittedEffect]
    ) -> _TiledAggregator | None:
        """Return a tiled aggregator if ``prior_effects`` share a single key and joining them would shuffle."""
        keys = frozenset(
            name
            for key_cols in (grain, *(effect.grain for effect in prior_effects))
            for name in key_cols
        )
        is_key_pair = len(keys) == 2 and all(
            len(key_cols) == 1
            for key_cols in (grain, *(effect.grain for effect in prior_effects))
        )
        threshold = broadcast_limit(self.rows.sparkSession)
        if (
            self.is_weighted
            or not is_key_pair
            or all(
                lookup.table.n_bytes <= threshold
                for lookup in get_effect_lookups(prior_effects, self.rows)
            )
        ):
            return None
        # Arrow's equality semantics match Spark's only for these types.
        key_types = [
            self.rows.schema[key].dataType for key in keys if key in self.rows.columns
        ]
        if (
            sum(
                isinstance(dtype, (IntegralType, DateType)) or dtype == StringType()
                for dtype in key_types
            )
            < 2
        ):
            return None
        if keys not in self.links:
            # For a single narrow scan, a join is cheaper than building the tiles.
            n_sums = sum(bool(state.varying_within(grain)) for state in batch)
            if n_sums <= MAX_NARROW_AGGREGATES and all(
                len(state.remaining) <= (state in batch) for state in self.fits
            ):
                return None
            self.links[keys] = self._lay_out(sorted(keys))
        return _TiledAggregator(self.links[keys], self.conditions)

    def _sums_by_grain(
        self, grain: Keys, prior_effects: list[FittedEffect]
    ) -> _GrainAggregator | None:
        """Return a per-grain aggregator if joining all ``prior_effects`` would shuffle the rows more than once."""
        threshold = broadcast_limit(self.rows.sparkSession)
        missing = (
            lookup
            for lookup in get_effect_lookups(prior_effects, self.rows)
            if lookup not in self.attached
        )
        shuffle_keys = {
            lookup.keys for lookup in missing if lookup.table.n_bytes > threshold
        }
        return (
            _GrainAggregator(self.rows, self.value, self.weight)
            if len(grain) == 1 and len(shuffle_keys) > 1
            else None
        )

    def _lay_out(self, keys: Sequence[str]) -> TiledEdges:
        cardinality_exprs = (
            f"approx_count_distinct({quoted(key)}, 0.1)" for key in keys
        )
        n_rows, n_first, n_second = self.rows.selectExpr(
            "count(*)", *cardinality_exprs
        ).first()
        counts = {
            f"_n{index}": f"({condition}) <=> true"
            for index, condition in enumerate(self.conditions)
        }
        totals = {
            f"_total{index}": f"if({condition}, {self.value}, 0D)"
            for index, condition in enumerate(self.conditions)
        }
        return TiledEdges(
            self.rows,
            n_rows,
            tuple(keys if n_first >= n_second else keys[::-1]),
            counts,
            counts | totals,
        )

    def _rows_for(self, batch: Sequence[_FitState], grain: Keys) -> DataFrame:
        """Join the rows to the lookups this scan requires. Joins that a later scan also requires are reused."""
        required = get_effect_lookups(
            (prior for state in batch for prior in state.varying_within(grain)),
            self.rows,
        )
        if self.attached.isdisjoint(required):
            self.joined, self.attached = self.rows, set()
        missing = [lookup for lookup in required if lookup not in self.attached]
        required_later = (
            prior.source
            for state in self.fits
            for later_effect in state.remaining[1 if state in batch else 0 :]
            for prior in state.varying_within(later_effect.grain)
        )
        is_reused = not set(missing).isdisjoint(required_later)
        self.joined = join_lookups(
            self.joined, *missing, reused=is_reused, listed_once=True
        )
        self.attached.update(missing)
        return self.joined
