"""Second-stage model that corrects an additive model using its own effects and additional categorical keys.

In-sample residuals are too small and have the wrong sign for rare keys. The correction is therefore trained on
out-of-fold residuals, which resemble the residuals on unseen data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from effectframe.functions.sql_text import quoted
from effectframe.models.additive import (
    Effect,
    EffectsModel,
    FittedEffect,
    attach,
    key_columns,
)
from effectframe.models.evaluation import EffectSelector
from effectframe.models.regression import LinearModel, fit_least_squares
from effectframe.models.store import ModelStore
from effectframe.models.training import Design, fit, fit_many
from effectframe.operators.sampling import assign_folds
from effectframe.storage.scratch import stage
from effectframe.storage.tables import Commit, VersionedFolder

DEFAULT_FOLDS = 5

# Ridge penalty that keeps the reweighting coefficients near zero when there are few training rows.
REWEIGHTING_PENALTY = 10.0


@dataclass(frozen=True)
class CorrectedModel:
    """A base model, a linear reweighting of its effects, and extra effects fitted on the remaining residuals."""

    base: EffectsModel
    reweighting: LinearModel
    extras: EffectsModel

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the base model's ``baseline`` and the corrected ``prediction``. Unseen key values add 0 to both."""
        features = [
            f"coalesce({effect.bias_sql}, 0D) AS {quoted(name)}"
            for name, effect in _build_correction_features(self.base).items()
        ]
        baseline_sql = f"{self.base.prediction_sql(fallback=True)} AS baseline"
        features_df = attach(df, self.base, self.extras).selectExpr(
            "*", baseline_sql, *features
        )
        extras_prediction = coalesce(self.extras.prediction(fallback=True), lit(0.0))
        corrected = col("baseline") + self.reweighting.prediction + extras_prediction
        return features_df.select(
            *map(quoted, df.columns), "baseline", corrected.alias("prediction")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        def write_models(commit: Commit) -> dict[str, Any]:
            ModelStore(spark, f"{commit.path}/base").save(self.base)
            ModelStore(spark, f"{commit.path}/extras").save(self.extras)
            return asdict(self.reweighting)

        VersionedFolder(spark, path).commit(write_models)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CorrectedModel:
        folder = VersionedFolder(spark, path)
        commit = folder.current()[-1]
        base, extras = (
            ModelStore(spark, f"{commit.path}/{subdir}").load()
            for subdir in ("base", "extras")
        )
        return cls(base, LinearModel(**folder.manifest(commit)), extras)


def _build_correction_features(model: EffectsModel) -> dict[str, FittedEffect]:
    """Return two features per effect: its bias, and its bias scaled by ``1 / sqrt(n)``.

    The scaled feature emphasizes rare key values, which lets the reweighting correct over- or under-shrinkage.
    """
    features = {}
    for effect in model.effects:
        scaled_sum_sql = f"({effect.residual_sum_sql} / sqrt({effect.count_sql}))"
        features[f"{effect.name}_bias"] = effect
        features[f"{effect.name}_rare_bias"] = replace(
            effect, residual_sum_sql=scaled_sum_sql
        )
    return features


def fit_corrected_model(
    df: DataFrame,
    target: str,
    id_column: str,
    effects: Sequence[Effect],
    extra_effects: Sequence[Effect],
    n_folds: int = DEFAULT_FOLDS,
) -> CorrectedModel:
    """Fit the base ``effects`` on all rows, then their reweighting and ``extra_effects`` on out-of-fold residuals."""
    folds = range(1, n_folds + 1)
    folds_df = stage(assign_folds(df, target, id_column, n_folds).drop(id_column)).frame
    fold_designs = [Design(effects, f"fold != {fold}") for fold in folds]
    base, *fold_models = fit_many(folds_df, target, [Design(effects), *fold_designs])

    selector = EffectSelector("fold - 1")
    fold_features = [_build_correction_features(model) for model in fold_models]
    features = {
        name: f"coalesce({selector.bias_sql([by_name[name] for by_name in fold_features])}, 0D)"
        for name in _build_correction_features(base)
    }
    residual = " - ".join(
        [
            quoted(target),
            selector.mean_sql(fold_models),
            *(features[f"{e.name}_bias"] for e in effects),
        ]
    )
    columns = [
        f"{sql} AS {quoted(name)}"
        for name, sql in {**features, "_residual": residual}.items()
    ]
    out_of_fold_df = stage(
        selector.attach(folds_df).selectExpr(
            *map(quoted, key_columns(extra_effects)), *columns
        )
    ).frame

    reweighting = fit_least_squares(
        out_of_fold_df, "_residual", list(features), REWEIGHTING_PENALTY
    )
    residuals_df = out_of_fold_df.withColumn(
        "_residual", col("_residual") - reweighting.prediction
    )
    return CorrectedModel(
        base, reweighting, fit(residuals_df, "_residual", extra_effects)
    )
