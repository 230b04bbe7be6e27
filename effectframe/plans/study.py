"""The rating study pipeline: split the data, tune the penalties, compare six models, refit, and validate once.

``run_study`` runs it end to end on zip archives, and ``repeat_study`` runs it on extracted files with multiple seeds.
The remaining jobs each compute a single result from the stored tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, concat_ws, lit, stddev_samp, when

from effectframe.functions.sql_text import quoted
from effectframe.models.additive import Effect, EffectsModel
from effectframe.models.store import ModelStore
from effectframe.models.study import (
    StudyResult,
    PreparedStudyData,
    StudySettings,
    compare_models,
    compute_error_curves,
    study_label,
    study_table,
    compute_validation_error,
)
from effectframe.models.training import fit
from effectframe.models.tuning import tuned_effects, winners
from effectframe.operators.duplicates import add_group_row_number
from effectframe.operators.quantiles import first_histogram
from effectframe.operators.splits import ThreeWaySplit
from effectframe.plans import sql_parts as sql
from effectframe.plans.inputs import EFFECTS, KEYS, RatingTables, resolve_output_dir
from effectframe.plans.splitting import split_history
from effectframe.sources.deliveries import (
    IngestedDataset,
    load_archives_if_changed,
    load_text_files_if_changed,
)
from effectframe.sources.tables import read_table
from effectframe.storage.scratch import scratch_scope, create_local_df
from effectframe.storage.tables import Table, publish

# The final model's validation RMSE must be below this threshold.
RMSE_GOAL = 0.8649

# Display names of the compared models and the validation step, in report order.
METHODS = (
    "Just the average",
    "Movie effect",
    "Users effect",
    "Genre effect",
    "Movie, users and genre effect",
    "Regularized",
    "Validation",
)

DEFAULT_SEEDS = (1, 2, 3, 4, 5)
ORDER_LINE_KEYS = ("l_partkey", "l_suppkey", "l_returnflag", "l_linestatus")


def identify_rows(joined: DataFrame) -> DataFrame:
    """Add a ``rating_id`` of the form ``user:movie:ts:k``, which depends on row content and not on the source file."""
    record_key = ["user_id", "movie_id", "ts"]
    numbered_df = add_group_row_number(
        joined.drop("archive_id"), record_key, ["rating", "genres"], "k"
    )
    return numbered_df.withColumn("rating_id", concat_ws(":", *record_key, "k")).drop(
        "k"
    )


def _run_study_on_dataset(
    dataset: IngestedDataset,
    output_dir: str,
    settings: StudySettings,
    shared: PreparedStudyData | None = None,
) -> StudyResult:
    df, source_name = dataset.joined, dataset.name
    return study_table(
        df,
        "rating",
        "rating_id",
        EFFECTS,
        output_dir,
        settings,
        METHODS,
        source_name,
        identify_rows,
        shared,
    )


def _stage_shared_rows(
    dataset: IngestedDataset, studies: Iterable[tuple[str, StudySettings]]
) -> PreparedStudyData | None:
    """Stage the dataset once for all studies whose splits are not yet published. Return None if there are none."""
    pending_rules = []
    for study_dir, settings in studies:
        rule = settings.rule("rating", "rating_id", EFFECTS)
        label = study_label(dataset.name, rule, EFFECTS, settings, METHODS)
        if not Table(dataset.joined.sparkSession, f"{study_dir}/splits").has(label):
            pending_rules.append(rule)
    return (
        PreparedStudyData.of(dataset.joined, "rating", identify_rows).staged_for(
            pending_rules
        )
        if pending_rules
        else None
    )


def run_study(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    settings: StudySettings = StudySettings(),
    numbered: bool = False,
) -> DataFrame:
    """Run the full study on a directory of zip archives and return the report: six models, then the validation.

    Publishes ``quarantine``, ``joined`` and the ``study_table`` outputs under ``output_dir``. A rerun reads the files
    to compute their fingerprint and reuses completed stages unless the fingerprint or the settings have changed.
    """
    return _run_study_on_dataset(
        load_archives_if_changed(spark, archive_dir, output_dir, numbered),
        output_dir,
        settings,
    ).report


def repeat_study(
    spark: SparkSession,
    ratings_dir: str,
    catalog_dir: str,
    output_dir: str,
    seeds: Sequence[int] = DEFAULT_SEEDS,
    settings: StudySettings = StudySettings(),
    at_once: int = 3,
) -> DataFrame:
    """Run the study on extracted files once per seed to check that the results are stable across splits.

    The ``report`` contains each seed's rows, the tuned penalties for the steps that use them, and the mean and sample
    standard deviation of each step's RMSE across seeds. Each seed writes to ``seed-N`` and resumes as in ``run_study``.
    Row IDs are assigned once, in a staged copy that all seeds split from.

    :param at_once: maximum number of concurrent studies. Each keeps its training rows in scratch storage while tuning.
    """
    dataset = load_text_files_if_changed(spark, ratings_dir, catalog_dir, output_dir)
    studies = {
        seed: (f"{output_dir}/seed-{seed}", replace(settings, seed=seed))
        for seed in seeds
    }

    def build_seed_report(seed: int, shared: PreparedStudyData | None) -> DataFrame:
        study = _run_study_on_dataset(dataset, *studies[seed], shared)
        is_tuned = col("step") >= len(METHODS) - 1
        penalty_columns = (
            when(is_tuned, effect.penalty).alias(f"{effect.name}_penalty")
            for effect in study.effects
        )
        return study.report.select(lit(seed).alias("seed"), "*", *penalty_columns)

    with scratch_scope(), ThreadPoolExecutor(at_once) as pool:
        shared = _stage_shared_rows(dataset, studies.values())
        reports_df = reduce(
            DataFrame.union,
            pool.map(partial(build_seed_report, shared=shared), studies),
        )
    step_window = Window.partitionBy("step")
    rmse_stats = {
        "mean_rmse": avg("rmse").over(step_window),
        "sd_rmse": stddev_samp("rmse").over(step_window),
    }
    return publish(reports_df.withColumns(rmse_stats), f"{output_dir}/report")


def run_study_by_keys(
    df: DataFrame,
    target: str,
    keys: Sequence[str],
    record_column: str,
    output_dir: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Run ``study_table`` with one effect per key and return its report. ``record_column`` need not be unique.

    Row IDs have the form ``record:k``, where k is the row number among the record's rows with a finite target, ordered
    by target and then by keys.
    """

    def add_row_id(input_df: DataFrame) -> DataFrame:
        numbered_df = add_group_row_number(
            input_df, [record_column], [target, *keys], "_k"
        )
        return numbered_df.withColumn(
            "_id", concat_ws(":", quoted(record_column), "_k")
        ).drop("_k")

    projected_df = df.select(
        *map(quoted, dict.fromkeys([record_column, target, *keys]))
    )
    effects = [Effect(key, key) for key in keys]
    return study_table(
        projected_df, target, "_id", effects, output_dir, settings, identify=add_row_id
    ).report


def run_study_any_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = StudySettings(),
    table: str = "lineitem",
    target: str = "l_extendedprice",
    keys: Sequence[str] = ORDER_LINE_KEYS,
    record_column: str = "l_orderkey",
) -> DataFrame:
    """Run the full study on any table with a numeric target and categorical keys. Defaults to order line prices."""
    df = read_table(spark, data_dir, table)
    return run_study_by_keys(
        df, target, keys, record_column, resolve_output_dir(spark, output_dir), settings
    )


def _build_split(
    tables: RatingTables, settings: StudySettings, validating: bool = False
) -> ThreeWaySplit:
    """Build the three-way split. If ``validating``, stage the holdout rows, since the job will read them again."""
    rule = settings.rule("rating", "rating_id", tables.effects())
    histogram = first_histogram(tables.history(), "rating") if validating else None
    split = split_history(
        tables, rule=rule, tuning_repeats=settings.repeats, histogram=histogram
    )
    return split.with_held_out_staged("rating", histogram) if validating else split


def _split_and_sweep(
    tables: RatingTables, settings: StudySettings, validating: bool = False
) -> tuple[ThreeWaySplit, DataFrame]:
    split = _build_split(tables, settings, validating)
    effects = tables.effects()
    return split, compute_error_curves(
        split, settings.rule("rating", "rating_id", effects), effects, settings
    )


def _split_and_tune(
    tables: RatingTables, settings: StudySettings, validating: bool = False
) -> tuple[ThreeWaySplit, tuple[Effect, ...]]:
    split, curves_df = _split_and_sweep(tables, settings, validating)
    return split, tuned_effects(winners(curves_df), tables.effects())


def _fit_final_model(
    tables: RatingTables, settings: StudySettings, validating: bool = False
) -> tuple[ThreeWaySplit, EffectsModel]:
    split, effects = _split_and_tune(tables, settings, validating)
    return split, fit(split.dev, "rating", effects)


def compare_unpenalized_models(
    spark: SparkSession, data_dir: str, settings: StudySettings = StudySettings()
) -> DataFrame:
    """Return the test RMSE of the global mean, each effect alone and all three combined, without regularization."""
    tables = RatingTables(spark, data_dir)
    split = _build_split(tables, replace(settings, repeats=0))
    return compare_models(
        split, "rating", tables.effects(), METHODS, with_regularized=False
    )


def comparison_sql(n_methods: int) -> list[str]:
    """Build the CTEs and final SELECT that evaluate the first ``n_methods`` models on ``test``."""
    unpenalized_steps = [(key, 0) for key in KEYS]
    model_specs = list(
        enumerate(
            [
                [],
                *([step] for step in unpenalized_steps),
                unpenalized_steps,
                sql.TUNED_STEPS,
            ][:n_methods],
            start=1,
        )
    )
    rmse_queries = (
        f"""SELECT {step} AS step, '{METHODS[step - 1]}' AS method, count(*) AS n_scored, {sql.rmse()} AS rmse
            FROM m{step}"""
        for step, _ in model_specs
    )
    model_ctes = [
        sql.fit_and_score(f"m{step}", "train", "test", steps)
        for step, steps in model_specs
    ]
    return [*model_ctes, " UNION ALL ".join(rmse_queries)]


UNPENALIZED_COMPARISON_SQL = sql.build_query(
    sql.HISTORY, sql.three_way_split(), *comparison_sql(5)
)


def sweep_penalties(
    spark: SparkSession, data_dir: str, settings: StudySettings = StudySettings()
) -> DataFrame:
    """Return each effect's RMSE across the penalty grid on the first tuning holdout, with the best penalty flagged."""
    _, curves_df = _split_and_sweep(
        RatingTables(spark, data_dir), replace(settings, repeats=1)
    )
    return curves_df.drop("rep")


PENALTY_CURVES_SQL = sql.build_query(
    sql.HISTORY,
    sql.three_way_split(),
    sql.tuning_ctes(repeats=1),
    "SELECT effect, penalty, rmse, is_best FROM curves",
)


def tune_penalties(
    spark: SparkSession, data_dir: str, settings: StudySettings = StudySettings()
) -> DataFrame:
    """Return each effect's best penalty per tuning holdout, along with their mean, which is the tuned penalty."""
    _, curves_df = _split_and_sweep(RatingTables(spark, data_dir), settings)
    return winners(curves_df)


_TUNED_SPLIT_CTES = f"{sql.HISTORY}, {sql.three_way_split()}, {sql.tuning_ctes()}"

TUNED_PENALTIES_SQL = sql.build_query(_TUNED_SPLIT_CTES, "FROM winners")


def compare_all_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Compute the test RMSE of the five unpenalized models and the tuned model, and publish it as ``comparison``."""
    split, effects = _split_and_tune(RatingTables(spark, data_dir), settings)
    return publish(
        compare_models(split, "rating", effects, METHODS),
        f"{resolve_output_dir(spark, output_dir)}/comparison",
    )


FULL_COMPARISON_SQL = sql.build_query(_TUNED_SPLIT_CTES, *comparison_sql(6))


def train_final_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Refit on train and test combined with the tuned penalties, save it as ``model``, and return its parameters."""
    store = ModelStore(spark, f"{resolve_output_dir(spark, output_dir)}/model")
    store.save(_fit_final_model(RatingTables(spark, data_dir), settings)[1])
    return store.load().summary().drop("residual_sum")


FINAL_MODEL_SQL = sql.build_query(
    _TUNED_SPLIT_CTES,
    sql.model("final", "dev", sql.TUNED_STEPS),
    f"""SELECT effect, key_value, n,
               (SELECT max(tuned_penalty) FROM winners w WHERE w.effect = e.effect) AS penalty, bias
        FROM ({sql.effect_rows_sql("final")}) e""",
)


def validate_final_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    goal: float = RMSE_GOAL,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Score the validation set with the final model, publish ``predictions``, and report whether RMSE < ``goal``."""
    split, model = _fit_final_model(
        RatingTables(spark, data_dir), settings, validating=True
    )
    predictions_df = publish(
        model.transform(split.validation),
        f"{resolve_output_dir(spark, output_dir)}/predictions",
    )
    n_validation, rmse = compute_validation_error(predictions_df, "rating")
    penalties = [effect.penalty for effect in model.effects]
    return create_local_df(
        spark,
        [
            (
                model.n,
                n_validation,
                *penalties,
                model.mu,
                rmse,
                None if rmse is None else rmse < goal,
            )
        ],
        "n_dev long, n_validation long, movie_penalty double, user_penalty double, genres_penalty double,"
        " mu double, rmse double, meets_goal boolean",
    )


FINAL_VALIDATION_SQL = sql.build_query(
    _TUNED_SPLIT_CTES,
    sql.fit_and_score("final", "dev", "validation", sql.TUNED_STEPS),
    f"""SELECT (SELECT count(*) FROM dev) AS n_dev, count(*) AS n_validation,
               {", ".join(f"{step[1]} AS {name}_penalty" for name, step in zip(sql.NAMED_KEYS, sql.TUNED_STEPS))},
               (SELECT avg(rating) FROM dev) AS mu, {sql.rmse()} AS rmse, {sql.rmse()} < 0.8649 AS meets_goal
        FROM final""",
)
