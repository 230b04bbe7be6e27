"""Backfitting of item, rater and item-group effects, where each item belongs to exactly one group.

Minimizes the sum of squared errors plus each effect's L2 penalty, with the global mean held fixed. Each sweep scans
the data twice: once to refit the rater effects, and once to sum them per item. Item and group effects are then
refitted from the per-item table alone. Sweeps never shuffle the input rows, which stay in the tiles built by
``operators.links``.

Computing the errors requires no extra scan. Let ``error`` be a row's target minus the mean, ``b`` its rater effect,
``rest`` the error minus ``b``, and ``a`` the sum of its item and group effects. With counts and sums taken per key::

    sum((error - b - a)^2) = sum(error^2)
                             + the sum over raters of b * (n * b - 2 * sum(error))
                             + the sum over items  of a * (n * a - 2 * sum(rest))

The last two terms are each table's ``change_*`` totals, which are aggregated while the table is written.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from effectframe.functions.features import is_finite
from effectframe.functions.sql_text import double, quoted
from effectframe.models.additive import (
    Effect,
    EffectsModel,
    FittedEffect,
    unique_column_name,
)
from effectframe.operators.coverage import flag_covered
from effectframe.operators.joins import Lookup, join_lookups
from effectframe.operators.links import TiledEdges
from effectframe.storage.scratch import (
    SizedDataFrame,
    measure_size,
    scratch_scope,
    create_local_df,
    stage,
)

DEFAULT_TOLERANCE = 0.005
MAX_SWEEPS = 200

# Effects are trained on the "fit" split. The "held" (holdout) split is only scored.
_SPLIT_FILTERS = {"fit": "NOT held", "held": "held"}


@dataclass(frozen=True)
class _SweepState:
    """The rater and item tables after one sweep.

    Rater effects were refitted against ``item_bias`` and ``group_bias`` in ``items``. ``new_group_bias`` was refitted
    after the rater effects.
    """

    raters: SizedDataFrame
    items: SizedDataFrame

    def total(self, name: str) -> float:
        return (self.raters.totals[name] or 0.0) + (self.items.totals[name] or 0.0)


class _BackfitProblem:
    """Input data for one backfitting run, pruned to the required columns and partitioned into tiles."""

    def __init__(
        self,
        train_df: DataFrame,
        holdout_df: DataFrame | None,
        target: str,
        effects: Sequence[Effect],
    ):
        self.item, self.rater, self.group = effects
        if not self.group.via or self.group.grain != self.item.grain:
            raise ValueError(
                f"Backfitting needs {self.group.key} to come from a table keyed by {self.item.key}."
            )
        keys = {"item": self.item.key, "rater": self.rater.key}
        columns = [
            *(f"{quoted(key)} AS {name}" for name, key in keys.items()),
            f"double({quoted(target)}) AS value",
        ]
        df = train_df.filter(is_finite(target)).selectExpr(*columns, "false AS held")
        if holdout_df is not None:
            eval_df = holdout_df.filter(is_finite(target)).selectExpr(
                *columns, "true AS held"
            )
            df = df.union(
                flag_covered(eval_df, df, list(keys))
                .filter("covered")
                .select(*df.columns)
            )

        self.sides = {"fit": "true"} if holdout_df is None else _SPLIT_FILTERS
        moments = {
            f"{name}_{split}": f"{agg_func}(if({condition}, value, NULL))"
            for split, condition in self.sides.items()
            for name, agg_func in {
                "n": "count",
                "mean": "avg",
                "variance": "var_pop",
            }.items()
        }
        staged = stage(df, moments, without=["held"] if holdout_df is None else [])
        self.moments = staged.totals
        self.mu = staged.totals["mean_fit"]
        counts = {f"n_{split}": cond for split, cond in self.sides.items()}
        errors = {
            f"error_{split}": f"if({cond}, value - {double(self.mu)}, 0D)"
            for split, cond in self.sides.items()
        }
        self.links = TiledEdges(
            staged.frame, staged.n_rows, ("rater", "item"), self.sides, counts | errors
        )
        staged.release()

    def squared_error(self, split: str, sweep: _SweepState) -> float:
        n, mean, variance = (
            self.moments[f"{name}_{split}"] for name in ("n", "mean", "variance")
        )
        return (
            max(
                n * (variance + (mean - self.mu) ** 2) + sweep.total(f"change_{split}"),
                0.0,
            )
            if n
            else 0.0
        )

    def rmse(self, split: str, sweep: _SweepState) -> float | None:
        n = self.moments[f"n_{split}"]
        return (self.squared_error(split, sweep) / n) ** 0.5 if n else None

    def sweeps(self, jointly: bool) -> Iterator[_SweepState]:
        """Yield the state after each sweep indefinitely, starting from the single-pass model.

        A sweep's tables are released when the next sweep completes.

        :param jointly: solve for item and group effects together and exactly instead of alternating. This avoids the
            slow convergence caused by a shared offset shifting between a group and its items.
        """
        key_exprs = [
            f"{quoted(self.item.key)} AS item",
            f"{quoted(self.group.key)} AS item_group",
        ]
        group_map = self.group.via.table.project(*key_exprs)
        sums = join_lookups(
            self.links.totals("item"),
            Lookup(("item",), group_map),
            unique_by=("item",),
            listed_once=True,
        )
        initial_bias_sql = (
            f"error_fit / (n_fit + {double(self.item.penalty)}) AS next_item_bias"
        )
        items = stage(
            sums.selectExpr(
                "item", "item_group", initial_bias_sql, "0D AS next_group_bias"
            )
        )

        stale_tables, group_size = [], None
        while True:
            biases = items.project(
                "item",
                "item_group",
                *(f"next_{level}_bias AS {level}_bias" for level in ("item", "group")),
            )
            raters = self._refit_raters(biases)
            item_stats = self._add_rater_sums(biases, raters)
            groups_df = self._refit_groups(item_stats.frame)
            # The set of groups is the same in every sweep, so measure the table size only once.
            group_size = group_size or measure_size(groups_df)
            group_lookup = Lookup(
                ("item_group",),
                SizedDataFrame(groups_df, group_size.n_rows, group_size.n_bytes),
            )
            stale_tables += [items, item_stats]
            items = self._refit_items(
                join_lookups(item_stats.frame, group_lookup, listed_once=True), jointly
            )
            for table in stale_tables:
                table.release()
            stale_tables = [raters]
            yield _SweepState(raters, items)

    def _refit_raters(self, items: SizedDataFrame) -> SizedDataFrame:
        offsets_df = items.frame.selectExpr(
            "item", "item_bias + group_bias AS item_offset"
        )
        penalty = double(self.rater.penalty)
        raters_df = self.links.sums(
            "rater", offsets_df, {"offsets": ("fit", "item_offset")}
        )
        totals = {
            f"change_{split}": f"sum(rater_bias * (n_{split} * rater_bias - 2 * error_{split}))"
            for split in self.sides
        }
        return stage(
            raters_df.withColumn(
                "rater_bias", expr(f"(error_fit - offsets) / (n_fit + {penalty})")
            ),
            {**totals, "penalty": f"{penalty} * sum(rater_bias * rater_bias)"},
            without=[
                name for name in raters_df.columns if name not in ("rater", "n_fit")
            ],
        )

    def _add_rater_sums(
        self, items: SizedDataFrame, raters: SizedDataFrame
    ) -> SizedDataFrame:
        """Add each item's residual sum per split (``rest_*``), after subtracting the mean and the rater effects."""
        rater_sums = self.links.sums(
            "item",
            raters.frame,
            {f"raters_{split}": (split, "rater_bias") for split in self.sides},
        )
        residual_exprs = (
            f"error_{split} - raters_{split} AS rest_{split}" for split in self.sides
        )
        sums = rater_sums.selectExpr(
            "item", *(f"n_{split}" for split in self.sides), *residual_exprs
        )
        return stage(
            join_lookups(
                sums, Lookup(("item",), items), unique_by=("item",), listed_once=True
            )
        )

    def _refit_groups(self, items_df: DataFrame) -> DataFrame:
        """Compute each group's optimal effect with its item effects fixed (``new``) and refitted (``joint``)."""
        penalty = double(self.group.penalty)
        item_penalty = double(self.item.penalty)
        shrinkage = f"{item_penalty} / (n_fit + {item_penalty})"
        joint_bias_sql = f"try_divide(sum(rest_fit * {shrinkage}), sum(n_fit * {shrinkage}) + {penalty})"
        return items_df.groupBy("item_group").agg(
            count("*").alias("n_items"),
            expr(
                f"sum(rest_fit - n_fit * item_bias) / (sum(n_fit) + {penalty}) AS new_group_bias"
            ),
            expr(f"coalesce({joint_bias_sql}, 0D) AS joint_group_bias"),
        )

    def _refit_items(self, items_df: DataFrame, jointly: bool) -> SizedDataFrame:
        """Add the starting effects for the next sweep and compute the metrics of the completed sweep."""
        item_penalty = double(self.item.penalty)
        group_penalty = double(self.group.penalty)

        def item_bias_sql(group_bias_col: str) -> str:
            return f"(rest_fit - n_fit * {group_bias_col}) / (n_fit + {item_penalty})"

        offset = "(item_bias + new_group_bias)"
        totals = {
            f"change_{split}": f"sum({offset} * (n_{split} * {offset} - 2 * rest_{split}))"
            for split in self.sides
        }
        group_penalty_per_item = f"{group_penalty} * pow(new_group_bias, 2) / n_items"
        totals["penalty"] = (
            f"sum({item_penalty} * pow(item_bias, 2) + {group_penalty_per_item})"
        )
        totals["gap"] = (
            f"max(greatest(abs({item_bias_sql('group_bias')} - item_bias), abs(new_group_bias - group_bias)))"
        )
        next_group_col = "joint_group_bias" if jointly else "new_group_bias"
        next_exprs = [
            f"{next_group_col} AS next_group_bias",
            f"{item_bias_sql(next_group_col)} AS next_item_bias",
        ]
        return stage(items_df.selectExpr("*", *next_exprs), totals)


def backfit_errors(
    train_df: DataFrame,
    holdout_df: DataFrame,
    target: str,
    effects: Sequence[Effect],
    n_sweeps: int,
) -> DataFrame:
    """Backfit the item, rater and group ``effects`` and return the error metrics after each sweep.

    The output columns are ``sweep, train_rmse, held_back_rmse, objective``. Sweep 1 is the single-pass model. Only
    holdout rows whose keys all occur in ``train_df`` are scored.
    """
    with scratch_scope():
        problem = _BackfitProblem(train_df, holdout_df, target, effects)
        history = [
            (
                sweep_number,
                problem.rmse("fit", sweep),
                problem.rmse("held", sweep),
                problem.squared_error("fit", sweep) + sweep.total("penalty"),
            )
            for sweep_number, sweep in enumerate(
                itertools.islice(problem.sweeps(jointly=False), n_sweeps), start=1
            )
        ]
        problem.links.release()
    schema = "sweep int, train_rmse double, held_back_rmse double, objective double"
    return create_local_df(train_df.sparkSession, history, schema)


@dataclass(frozen=True)
class JointFit:
    """The result of a joint fit. ``gap`` is the largest change that refitting any single effect value would make."""

    model: EffectsModel
    n_sweeps: int
    gap: float


def fit_jointly(
    train_df: DataFrame,
    target: str,
    effects: Sequence[Effect],
    tolerance: float = DEFAULT_TOLERANCE,
    max_sweeps: int = MAX_SWEEPS,
) -> JointFit:
    """Fit the item, rater and group ``effects`` jointly, iterating until the gap is within ``tolerance``."""
    problem = _BackfitProblem(train_df, None, target, effects)
    for sweep_number, sweep in enumerate(problem.sweeps(jointly=True), start=1):
        gap = sweep.items.totals["gap"] or 0.0
        # The first sweep has no group effects yet, so it takes two to guarantee a fit as good as the single-pass model.
        if sweep_number > 1 and gap <= tolerance:
            break
        if sweep_number >= max_sweeps:
            problem.links.release()
            raise RuntimeError(
                f"The effects still move by {gap} after {sweep_number} sweeps."
            )
    problem.links.release()

    by_group = sweep.items.frame.groupBy("item_group")
    groups = stage(
        by_group.agg(
            F.sum("n_fit").alias("n_fit"), F.max("group_bias").alias("group_bias")
        )
    )
    fitted_effects = (
        _to_fitted_effect(problem.item, sweep.items, "item", "item_bias"),
        _to_fitted_effect(problem.rater, sweep.raters, "rater", "rater_bias"),
        _to_fitted_effect(problem.group, groups, "item_group", "group_bias"),
    )
    return JointFit(
        EffectsModel(problem.mu, problem.moments["n_fit"], fitted_effects),
        sweep_number,
        gap,
    )


def _to_fitted_effect(
    effect: Effect, table: SizedDataFrame, key_col: str, bias_col: str
) -> FittedEffect:
    count_col = unique_column_name()
    residual_sum_col = unique_column_name()
    statistics = table.project(
        f"{key_col} AS {quoted(effect.key)}",
        f"bigint(n_fit) AS {count_col}",
        f"{bias_col} * (n_fit + {double(effect.penalty)}) AS {residual_sum_col}",
    )
    return effect.fitted(Lookup((effect.key,), statistics), count_col, residual_sum_col)
