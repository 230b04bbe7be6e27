"""End-to-end modeling pipeline for any table: split, tune penalties, compare models, refit, and validate once.

Penalties are tuned on holdout samples of the training set and models are compared on the test set. The validation set
is used only for the final evaluation.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from effectframe.functions.features import is_finite
from effectframe.functions.metrics import strict_rmse
from effectframe.functions.sql_text import quoted
from effectframe.models.additive import (
    Effect,
    EffectsModel,
    key_columns,
    model_columns,
    unpenalized,
)
from effectframe.models.evaluation import score_models
from effectframe.models.store import ModelStore
from effectframe.models.training import Design, fit, fit_many
from effectframe.models.tuning import (
    DEFAULT_GRID,
    sweep_hold_outs,
    tuned_effects,
    winners,
)
from effectframe.operators.joins import mark_row_id
from effectframe.operators.quantiles import Bin, first_histogram
from effectframe.operators.sampling import (
    DEFAULT_FRACTION,
    DEFAULT_SEED,
    drop_hash_prefixes,
)
from effectframe.operators.splits import (
    DEFAULT_REPEATS,
    SplitRule,
    ThreeWaySplit,
    repeated_hold_outs,
    split_three_ways,
    stage_for_splits,
)
from effectframe.storage.scratch import scratch_scope, create_local_df, stage
from effectframe.storage.tables import Table

REPORT_SCHEMA = "step int, method string, n_scored long, rmse double"


@dataclass(frozen=True)
class StudySettings:
    """Study configuration: the holdout seed and fraction, the penalty grid, and the number of holdouts for tuning."""

    seed: int = DEFAULT_SEED
    fraction: float = DEFAULT_FRACTION
    grid: Sequence[float] = DEFAULT_GRID
    repeats: int = DEFAULT_REPEATS

    def rule(self, target: str, id_column: str, effects: Sequence[Effect]) -> SplitRule:
        return SplitRule(
            target, id_column, tuple(key_columns(effects)), self.fraction, self.seed
        )


@dataclass(frozen=True)
class StudyResult:
    """The tuned effects and the report, which has one row per compared model plus a final validation row."""

    report: DataFrame
    effects: tuple[Effect, ...]


@dataclass(frozen=True)
class PreparedStudyData:
    """Seed-independent inputs: excluded rows (``set_aside``), valid rows with IDs (``taken``), and target histogram."""

    set_aside: DataFrame
    taken: DataFrame
    histogram: Sequence[Bin] | None = None

    @classmethod
    def of(
        cls, df: DataFrame, target: str, identify: Callable[[DataFrame], DataFrame]
    ) -> PreparedStudyData:
        return cls(
            df.filter(~is_finite(target).eqNullSafe(True)),
            identify(df.filter(is_finite(target))),
        )

    def staged_for(self, rules: Sequence[SplitRule]) -> PreparedStudyData:
        """Materialize the data once for reuse across studies with the same target."""
        valid_df = stage_for_splits(self.taken, rules)
        return PreparedStudyData(
            stage(self.set_aside).frame,
            valid_df,
            first_histogram(valid_df, rules[0].target),
        )


def method_names(effects: Sequence[Effect]) -> tuple[str, ...]:
    return (
        "mean",
        *(effect.name for effect in effects),
        "combined",
        "regularized",
        "validation",
    )


def compute_error_curves(
    split: ThreeWaySplit,
    rule: SplitRule,
    effects: Sequence[Effect],
    settings: StudySettings,
) -> DataFrame:
    """Compute each effect's error per training-set holdout and penalty. All effects use the same holdouts."""
    required_cols = {
        name.lower()
        for name in (rule.target, rule.id_column, *rule.keys, *key_columns(effects))
    }
    train_df = split.train.drop(
        *(
            name
            for name in drop_hash_prefixes(split.train).columns
            if name.lower() not in required_cols
        )
    )
    hold_outs = repeated_hold_outs(
        train_df, rule, settings.repeats, split.train_histogram
    )
    return sweep_hold_outs(hold_outs, rule.target, effects, settings.grid)


def _comparison_effect_sets(
    effects: Sequence[Effect], with_regularized: bool = True
) -> list[Sequence[Effect]]:
    unregularized = unpenalized(effects)
    return [
        (),
        *((effect,) for effect in unregularized),
        unregularized,
        *([effects] if with_regularized else []),
    ]


def fit_comparison_and_final_models(
    split: ThreeWaySplit, target: str, effects: Sequence[Effect]
) -> list[EffectsModel]:
    """Fit the ``compare_models`` models on the training set and the final model (last) on ``dev``, sharing scans."""
    dev_df = split.dev.selectExpr(
        *model_columns(split.rows, target, effects), "split = 'train' AS _in_train"
    )
    return fit_many(
        dev_df,
        target,
        [
            *(
                Design(effect_set, "_in_train")
                for effect_set in _comparison_effect_sets(effects)
            ),
            Design(effects),
        ],
    )


def compare_models(
    split: ThreeWaySplit,
    target: str,
    effects: Sequence[Effect],
    methods: Sequence[str] | None = None,
    with_regularized: bool = True,
    models: Sequence[EffectsModel] = (),
) -> DataFrame:
    """Compute test RMSE for the mean baseline, each effect alone, and all effects without and with regularization.

    :param models: the comparison models, if already fitted.
    """
    effect_sets = _comparison_effect_sets(effects, with_regularized)
    columns = model_columns(split.rows, target, effects)
    models = models or fit_many(
        split.train.select(*columns),
        target,
        [Design(effect_set) for effect_set in effect_sets],
    )
    labels = enumerate((methods or method_names(effects))[: len(models)], start=1)
    scores_df = score_models(
        split.test.select(*columns), target, models, labels, "step int, method string"
    )
    return scores_df.selectExpr(
        "step",
        "method",
        "n_rows AS n_scored",
        "if(n_covered = n_rows, rmse, NULL) AS rmse",
    )


def compute_validation_error(
    predictions_df: DataFrame, target: str
) -> tuple[int, float | None]:
    """Return the validation row count and RMSE. Raises if a prediction is missing, which a valid split prevents."""
    n_rows, rmse = predictions_df.agg(
        count("*"), strict_rmse(col(quoted(target)) - col("prediction"))
    ).first()
    if n_rows and rmse is None:
        raise ValueError("The model cannot score every validation row.")
    return n_rows, rmse


def run_label(*inputs: object) -> str:
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]


def study_label(
    source: str | None,
    rule: SplitRule,
    effects: Sequence[Effect],
    settings: StudySettings,
    methods: Sequence[str],
) -> str:
    """Return the run label for a study's outputs. Without a ``source`` it is unique, so no earlier output is reused."""
    return run_label(
        source or uuid.uuid4(),
        rule,
        [effect.name for effect in effects],
        settings,
        methods,
    )


def study_table(
    df: DataFrame,
    target: str,
    id_column: str,
    effects: Sequence[Effect],
    output_dir: str,
    settings: StudySettings = StudySettings(),
    methods: Sequence[str] | None = None,
    source: str | None = None,
    identify: Callable[[DataFrame], DataFrame] = lambda df: df,
    shared: PreparedStudyData | None = None,
) -> StudyResult:
    """Run the full study. Rows with a finite target must have unique, non-null IDs.

    The stages write ``set_aside`` (rows without a finite target), ``splits``, ``curves``, ``penalties``,
    ``comparison``, ``model``, ``predictions`` and ``report`` under ``output_dir``.

    :param source: an identifier for the contents of ``df``. A rerun with the same source and settings skips completed
        stages and runs the rest. Otherwise every stage is recomputed.
    :param identify: adds the ID column to the rows with a finite target, if it is missing.
    :param shared: the data prepared from ``df`` and ``identify``, if already materialized for multiple studies.
    """
    spark, methods = df.sparkSession, methods or method_names(effects)
    rule = settings.rule(target, id_column, effects)
    run_id = study_label(source, rule, effects, settings, methods)

    def load_or_build(
        name: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        table = Table(spark, f"{output_dir}/{name}")
        if not table.has(run_id):
            with scratch_scope():
                table.replace(build(), run_id, partition_by)
        return table.read()

    get_inputs = cache(lambda: shared or PreparedStudyData.of(df, target, identify))
    load_or_build("set_aside", lambda: get_inputs().set_aside)
    splits_df = load_or_build(
        "splits",
        lambda: split_three_ways(
            get_inputs().taken, rule, histogram=get_inputs().histogram
        ),
        ["split"],
    )
    split = ThreeWaySplit(mark_row_id(splits_df, id_column))
    curves_df = load_or_build(
        "curves", lambda: compute_error_curves(split, rule, effects, settings)
    )
    tuned = tuned_effects(
        load_or_build("penalties", lambda: winners(curves_df)), effects
    )

    store = ModelStore(spark, f"{output_dir}/model")
    with scratch_scope():
        comparison_models, final_effects = [], tuned
        if not (
            Table(spark, f"{output_dir}/comparison").has(run_id) or store.has(run_id)
        ):
            *comparison_models, final_model = fit_comparison_and_final_models(
                split, target, tuned
            )
            final_effects = final_model.effects
        comparison_df = load_or_build(
            "comparison",
            lambda: compare_models(
                split, target, tuned, methods, models=comparison_models
            ),
        )
        if not store.has(run_id):
            # Effects already fitted alongside the comparison models are reused without refitting.
            store.save(fit(split.dev, target, final_effects), run_id)

    def predict() -> DataFrame:
        model = store.load()
        for attributes in {effect.via for effect in effects if effect.via}:
            model = model.with_attributes(attributes)
        return model.transform(split.validation)

    def build_report() -> DataFrame:
        validation_row = (
            len(methods),
            methods[-1],
            *compute_validation_error(predictions_df, target),
        )
        return comparison_df.union(
            create_local_df(spark, [validation_row], REPORT_SCHEMA)
        )

    predictions_df = load_or_build("predictions", predict)
    return StudyResult(load_or_build("report", build_report), tuned)
