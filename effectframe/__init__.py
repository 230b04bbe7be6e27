"""Additive-effects models on Spark: load, split, fit, tune, score and compare, for any numeric target and keys."""

from effectframe.models.additive import Effect, EffectsModel
from effectframe.models.evaluation import score_models
from effectframe.models.store import ModelStore, RefreshableModel
from effectframe.models.study import StudySettings, compare_models, study_table
from effectframe.models.training import Design, fit, fit_many
from effectframe.models.tuning import sweep_hold_outs, tuned_effects, winners
from effectframe.operators.sampling import assign_folds, stratified_sample
from effectframe.operators.splits import (
    SplitRule,
    ThreeWaySplit,
    repeated_hold_outs,
    split_three_ways,
    split_two_ways,
)
from effectframe.session import build_session
from effectframe.sources.sync import SyncedTable
from effectframe.storage.scratch import scratch_scope
from effectframe.storage.tables import Table, publish
from effectframe.storage.upserts import read_upserted, upsert

__all__ = [
    "Design",
    "Effect",
    "EffectsModel",
    "ModelStore",
    "RefreshableModel",
    "SplitRule",
    "StudySettings",
    "SyncedTable",
    "Table",
    "ThreeWaySplit",
    "assign_folds",
    "build_session",
    "compare_models",
    "fit",
    "fit_many",
    "publish",
    "read_upserted",
    "repeated_hold_outs",
    "score_models",
    "scratch_scope",
    "split_three_ways",
    "split_two_ways",
    "stratified_sample",
    "study_table",
    "sweep_hold_outs",
    "tuned_effects",
    "upsert",
    "winners",
]
