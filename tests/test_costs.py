"""Tests for shuffle volume, write volume and physical plans, mostly with broadcast joins disabled."""

import re
import uuid
from collections import Counter
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameReader

from effectframe.models.additive import Effect, unpenalized
from effectframe.models.backfitting import backfit_errors, fit_jointly
from effectframe.models.evaluation import EffectSelector, filter_covered_rows
from effectframe.models.study import StudySettings, compute_error_curves
from effectframe.models.training import Design, fit, fit_many, aggregate_per_effect
from effectframe.models.tuning import sweep_hold_outs
from effectframe.operators import joins
from effectframe.operators.joins import Lookup
from effectframe.operators.links import TiledEdges
from effectframe.operators.sampling import RandomOrder, with_hash_prefixes
from effectframe.operators.splits import SplitRule, ThreeWaySplit, repeated_hold_outs
from effectframe.sources.folders import FolderSnapshot
from effectframe.sources.sync import SyncedTable
from effectframe.storage import scratch
from effectframe.storage.scratch import stage
from effectframe.storage.upserts import read_upserted, upsert
from effectframe.streaming.effects import stream_user_effects
from effectframe.streaming.runner import Pace, run_stream
from tests.comparing import assert_tables_equal, get_physical_plan

N_ROWS = 40_000
SPLIT_RULE = SplitRule("stars", "id", ("item", "user"))


def measure_io(spark, job):
    """Run ``job`` and return the number of records it shuffles and writes."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        job()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    counts = Counter()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
            counts.update(
                shuffled=attempt.shuffleWriteRecords(), written=attempt.outputRecords()
            )
    return counts


@pytest.fixture
def ratings(spark, no_broadcast):
    columns = (
        "id % 101 AS user",
        "id % 397 AS item",
        "double(id % 9) AS stars",
        "int(id % 5) AS fold",
    )
    return stage(spark.range(N_ROWS).selectExpr(*columns)).frame


@pytest.fixture
def numbered(spark, no_broadcast):
    """Ratings with a row ID. Some users have only one rating, which a holdout split must move back to training."""
    columns = (
        "id",
        "if(id < 200, -id, id % 101) AS user",
        "id % 397 AS item",
        "double(id % 9) AS stars",
    )
    return stage(spark.range(4000).selectExpr(*columns)).frame


@pytest.fixture
def effects(spark):
    kind_lookup = Lookup(
        ("item",), stage(spark.range(397).selectExpr("id AS item", "id % 4 AS kind"))
    )
    return [
        Effect("item", "item", 2.0),
        Effect("user", "user", 5.0),
        Effect("kind", "kind", 1.0, kind_lookup),
    ]


@pytest.fixture
def staged_plans(monkeypatch):
    """Record the physical plan of every DataFrame staged after this fixture is set up."""
    plans, original_write = [], scratch.write_measured

    def spy_write(frame, *args):
        plans.append(get_physical_plan(frame))
        return original_write(frame, *args)

    monkeypatch.setattr(scratch, "write_measured", spy_write)
    return plans


def test_backfitting_does_not_reshuffle_rows_per_sweep(spark, ratings, effects):
    metrics = measure_io(
        spark, lambda: backfit_errors(ratings, ratings.limit(10), "stars", effects, 2)
    )
    assert 0 < metrics["shuffled"] < 1.5 * N_ROWS


def test_joint_fit_does_not_reshuffle_rows_per_sweep(spark, ratings, effects):
    metrics = measure_io(spark, lambda: fit_jointly(ratings, "stars", effects))
    assert 0 < metrics["shuffled"] < 1.5 * N_ROWS


def test_fit_many_shuffles_rows_once(spark, ratings, effects):
    metrics = measure_io(
        spark,
        lambda: fit_many(
            ratings, "stars", [Design(effects, f"fold != {n}") for n in range(5)]
        ),
    )
    assert 0 < metrics["shuffled"] < 1.5 * N_ROWS


def test_scoring_avoids_sort_and_scales_partitions_with_row_count(
    spark, ratings, effects, monkeypatch
):
    model = fit(ratings, "stars", effects[:2])
    assert "Sort" not in get_physical_plan(model.transform(ratings))
    monkeypatch.setattr(joins, "ROWS_PER_TASK", N_ROWS // 10)
    assert model.transform(ratings).rdd.getNumPartitions() >= 8


def test_effect_selector_attaches_only_effects_of_matching_model(
    spark, ratings, effects
):
    models = fit_many(
        ratings, "stars", [Design(effects[:1], f"fold != {n}") for n in range(5)]
    )
    selector = EffectSelector("fold")
    selector.bias_sql([model["item"] for model in models])
    assert [
        dtype for _, dtype in selector.attach(ratings).drop(*ratings.columns).dtypes
    ] == ["double"]


def test_initial_upsert_shuffles_and_writes_each_row_once(spark, ratings, tmp_path):
    metrics = measure_io(
        spark, lambda: upsert(ratings, str(tmp_path), ["user", "item"], ["stars"])
    )
    assert metrics == {"shuffled": N_ROWS, "written": N_ROWS}
    assert read_upserted(spark, str(tmp_path)).count() == N_ROWS


def test_joint_fit_stores_count_and_bias_per_rater_and_avoids_sort_merge_join(
    ratings, effects, staged_plans
):
    raters_df = fit_jointly(ratings, "stars", effects).model["user"].source.table.frame
    assert ratings.sparkSession.read.parquet(*raters_df.inputFiles()).columns == [
        "rater",
        "n_fit",
        "rater_bias",
    ]
    assert staged_plans and not any("SortMergeJoin" in plan for plan in staged_plans)


def test_sync_writes_at_most_one_file_per_partition(
    spark, tmp_path, no_broadcast, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ratings_dir = tmp_path / "ratings"
    catalog_dir = tmp_path / "catalog"
    ratings_dir.mkdir()
    catalog_dir.mkdir()
    for user in range(8):
        (ratings_dir / f"{user}.dat").write_text(
            "".join(f"{user}::{movie}::4::1\n" for movie in range(50))
        )
    (catalog_dir / "movies.dat").write_text(
        "".join(f"{movie}::Title::Drama\n" for movie in range(50))
    )
    synced_table = SyncedTable(spark, str(tmp_path / "table"), n_partitions=2)
    synced_table.sync(str(ratings_dir), str(catalog_dir))
    assert synced_table.joined().count() == 400
    assert len(synced_table.joined().inputFiles()) <= 2


def test_scan_by_file_name_lists_files_once(spark, tmp_path, monkeypatch):
    for name in ("_a.dat", "_b.dat", "c.dat"):
        (tmp_path / name).write_text(name)
    load_calls = []
    original_load = DataFrameReader.load
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda reader, path: load_calls.append(path) or original_load(reader, path),
    )
    lines_df = FolderSnapshot(spark, str(tmp_path)).scan("text", ["_a.dat", "c.dat"])
    assert sorted(map(tuple, lines_df.collect())) == [
        ("_a.dat", "_a.dat"),
        ("c.dat", "c.dat"),
    ]
    assert len(load_calls) == 1


def test_repeated_hold_outs_hash_rows_in_one_scan(numbered, staged_plans):
    hold_outs = repeated_hold_outs(numbered, SPLIT_RULE, 2)
    assert (
        sum(
            "conv(" in plan
            for plan in [*staged_plans, get_physical_plan(hold_outs.rows)]
        )
        == 1
    )


def test_tiled_edges_store_fold_counts_and_flags_compactly(ratings):
    fold_filters = {f"n{fold}": f"fold != {fold}" for fold in range(5)}
    edges = TiledEdges(ratings, N_ROWS, ("user", "item"), fold_filters, fold_filters)
    assert edges._routes[1].selectExpr("sum(length(totals))").first()[
        0
    ] < 2 * 397 * len(fold_filters)
    assert edges._tiles.selectExpr("sum(length(weight_n0))").first()[0] < N_ROWS / 4
    assert edges.totals("item").selectExpr("sum(n0)", "sum(n4)").first() == (
        0.8 * N_ROWS,
        0.8 * N_ROWS,
    )
    edges.release()


def test_study_hashes_training_rows_once_and_prunes_unused_columns(
    numbered, effects, staged_plans
):
    split = ThreeWaySplit(
        stage(
            numbered.selectExpr("*", "string(item) AS title", "'train' AS split")
        ).frame
    )
    staged_plans.clear()
    curves_df = compute_error_curves(
        split, SPLIT_RULE, effects[:2], StudySettings(repeats=2)
    )
    plans = [*staged_plans, get_physical_plan(curves_df)]
    assert sum("conv(" in plan for plan in plans) == 1
    assert not any("title" in plan for plan in plans)


def test_fit_with_third_key_does_not_carry_effect_columns_across_shuffles(
    ratings, effects, staged_plans, settings
):
    all_effects = [*effects, Effect("fold", "fold")]
    shuffle_model = fit(ratings, "stars", all_effects)
    assert "Union" in staged_plans[-1]
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert_tables_equal(
        shuffle_model.summary(), fit(ratings, "stars", all_effects).summary()
    )


def test_tuning_computes_hold_outs_once_for_all_effects(
    numbered, effects, staged_plans
):
    hold_outs = repeated_hold_outs(numbered, SPLIT_RULE, 2)
    staged_plans.clear()
    curves_df = sweep_hold_outs(hold_outs, "stars", effects[:2])
    plans = "".join([*staged_plans, get_physical_plan(curves_df)])
    assert (
        plans.count("ShuffledHashJoin")
        == get_physical_plan(hold_outs.rows).count("ShuffledHashJoin")
        > 0
    )
    assert "SortMergeJoin" not in plans


@pytest.mark.parametrize(
    "row_id",
    ["id * 7919 - 300", "repeat('x', int(id))", "repeat('é', int(id))", "NULL"],
)
def test_vectorized_hash_prefixes_match_native_spark(spark, row_id):
    df = spark.range(130).selectExpr(f"if(id = 129, NULL, {row_id}) AS `row.id`")
    orders = [
        RandomOrder("row.id", -1, label)
        for label in ("", "tune1", "größe", "long" * 15)
    ]
    vectorized_df = with_hash_prefixes(df, orders)
    assert "ArrowEvalPython" in get_physical_plan(vectorized_df)
    for order in orders:
        df = with_hash_prefixes(df, [order])
    assert vectorized_df.collect() == df.collect()


def test_filter_covered_rows_avoids_sort_merge_join(ratings, effects):
    covered_df = filter_covered_rows(ratings, ratings.filter("user > 0"), effects)
    assert "SortMergeJoin" not in get_physical_plan(covered_df)
    assert covered_df.count() == ratings.filter("user > 0").count()


def test_effects_with_same_grain_share_scan_and_avoid_sort_merge_join(
    ratings, effects, staged_plans
):
    sums_df = aggregate_per_effect(ratings, effects, {"total": "sum(stars)"})
    plans = "".join([*staged_plans, get_physical_plan(sums_df)])
    assert plans.count("partial_sum(stars") == 2
    assert "SortMergeJoin" not in plans
    assert {row[1] for row in sums_df.groupBy("effect").sum("total").collect()} == {
        sum(n % 9 for n in range(N_ROWS))
    }


def test_streaming_user_effects_do_not_sort_effect_tables(
    spark, awkward_dir, no_broadcast, monkeypatch
):
    task_counts = []
    original_join = joins._salted_joins

    def spy_join(rows, lookups, salts, salt, n=None, *args):
        task_counts.append(n)
        return original_join(rows, lookups, salts, salt, n, *args)

    monkeypatch.setattr(joins, "_salted_joins", spy_join)
    assert stream_user_effects(spark, awkward_dir).count() > 0
    assert task_counts and all(task_counts)


def test_stream_shuffles_large_lookup_once_across_micro_batches(
    spark, tmp_path, no_broadcast
):
    user_lookup = Lookup(
        ("user",), stage(spark.range(N_ROWS).selectExpr("id AS user", "2 * id AS bias"))
    )
    spark.range(0, 30, 1, 3).selectExpr("id", "id AS user").write.parquet(
        feed_path := str(tmp_path / "feed")
    )
    stream_df = (
        spark.readStream.schema("id long, user long")
        .option("maxFilesPerTrigger", 1)
        .parquet(feed_path)
    )
    batches = []
    with ExitStack() as stack:
        joined_df = joins.join_stream_lookups(
            stream_df, spark.read.parquet(feed_path), [user_lookup], ("id",), stack
        )
        metrics = measure_io(
            spark,
            lambda: run_stream(
                joined_df,
                str(tmp_path),
                lambda batch_df, _: batches.append(batch_df.collect()),
                Pace(),
            ),
        )
    assert len(batches) == 3
    assert sorted(row.bias for batch in batches for row in batch) == list(
        range(0, 60, 2)
    )
    assert 0 < metrics["shuffled"] < 1.5 * N_ROWS


def test_fit_scales_join_partitions_with_aggregate_size(
    ratings, effects, staged_plans, monkeypatch
):
    monkeypatch.setattr(
        joins, "HASHED_BYTES_PER_TASK", effects[2].via.table.n_bytes // 8
    )
    fit(ratings, "stars", effects)
    assert "SortMergeJoin" not in "".join(staged_plans)
    assert (
        min(
            map(
                int,
                re.findall(r"([0-9]+)[)], REPARTITION_BY_NUM", staged_plans[-1])[-2:],
            )
        )
        >= 8
    )


def test_unpenalized_fit_avoids_sort_merge_join(ratings, effects, staged_plans):
    fit(ratings, "stars", unpenalized(effects))
    assert staged_plans and "SortMergeJoin" not in "".join(staged_plans)


def test_fit_does_not_broadcast_item_tables_over_task_memory_budget(
    spark, effects, staged_plans, monkeypatch
):
    def get_last_join_strategies():
        return re.findall(r"^[(][0-9]+[)] (\w+)Join", staged_plans[-1], re.MULTILINE)

    columns = (
        "id % 101 AS user",
        "nullif(id % 400, 0) AS item",
        "double(id % 9) AS stars",
    )
    df = stage(spark.range(4000).selectExpr(*columns)).frame
    broadcast_model = fit(df, "stars", unpenalized(effects))
    assert get_last_join_strategies() == ["BroadcastHash"] * 3

    # Lower the per-task memory budget so it fits the item effects or the item-to-kind lookup, but not both.
    monkeypatch.setattr(
        joins, "HASHED_BYTES_PER_TASK", broadcast_model["item"].source.table.n_bytes
    )
    shuffle_model = fit(df, "stars", unpenalized(effects))
    assert get_last_join_strategies() == [
        "BroadcastHash",
        "ShuffledHash",
        "ShuffledHash",
    ]
    assert_tables_equal(shuffle_model.summary(), broadcast_model.summary())
