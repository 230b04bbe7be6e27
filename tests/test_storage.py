from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event
from types import SimpleNamespace

import pytest

from effectframe.session import get_shared_dir
from effectframe.storage.files import ManagedFolder
from effectframe.storage.scratch import (
    LOW_FOOTPRINT_SETTINGS,
    scratch_scope,
    create_local_df,
    stage,
    stage_result,
)
from effectframe.storage.tables import (
    PartitionedTables,
    Table,
    format_batch_label,
    publish,
)
from effectframe.storage.upserts import read_upserted, upsert
from tests.comparing import assert_rows_equal, get_physical_plan


def pairs(spark, *rows):
    return create_local_df(spark, rows, "key long, value long")


def test_stage_writes_to_shared_dir_and_collects_metrics(spark):
    with scratch_scope():
        staged = stage(
            spark.range(10).selectExpr("id", "repeat('é', 500) AS text"),
            {"total": "sum(id)"},
        )
        folder = Path(staged.folder.path)
        assert folder.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert (staged.n_rows, staged.totals, staged.frame.count()) == (
            10,
            {"total": 45},
            10,
        )
        assert staged.n_bytes > 10_000
    assert not folder.exists() and folder.parent.exists()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_republish_replaces_content_without_deleting_files(spark, tmp_path):
    folder = tmp_path / "with space, and comma"
    previous_df = publish(pairs(spark, (1, 1)), str(folder))
    (folder / "notes.txt").write_text("keep")
    assert_rows_equal(publish(pairs(spark, (2, 2)), str(folder)), [(2, 2)])
    assert_rows_equal(previous_df, [(1, 1)])
    assert (folder / "notes.txt").read_text() == "keep"


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    published_df = publish(pairs(spark), str(tmp_path), ["value"])
    assert (
        published_df.dtypes == [("key", "bigint"), ("value", "bigint")]
        and published_df.isEmpty()
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path, stop_before_commit):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(pairs(spark, (1, 1)), "one")
    stop_before_commit("two")
    with pytest.raises(RuntimeError, match="on purpose"):
        table.append(pairs(spark, (2, 2)), "two")
    assert_rows_equal(table.read(), [(1, 1)])
    assert [table.append(pairs(spark, (2, 2)), "two") for _ in range(2)] == [
        True,
        False,
    ]
    assert_rows_equal(table.read(), [(1, 1), (2, 2)])


def test_reopened_table_retains_appends_and_commit_labels(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in range(12):
        assert table.append(pairs(spark, (batch_id, 0)), format_batch_label(batch_id))
    reopened = Table(spark, str(tmp_path))
    assert not reopened.append(pairs(spark, (-1, 0)), format_batch_label(3))
    assert_rows_equal(reopened.read(), [(batch_id, 0) for batch_id in range(12)])


def test_replace_allows_reusing_superseded_label(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert [table.replace(pairs(spark), label) for label in "aaba"] == [
        True,
        False,
        True,
        True,
    ]


def test_append_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Table(spark, str(tmp_path)).append(pairs(spark), "../elsewhere")


def test_upsert_keeps_latest_row_per_key_and_ignores_replayed_batch(spark, tmp_path):
    path, expected = str(tmp_path), {}
    for batch_id in range(7):
        updates = {None: batch_id, batch_id % 5: batch_id}
        assert upsert(
            pairs(spark, *updates.items()),
            path,
            ["key"],
            label=format_batch_label(batch_id),
            n_partitions=3 + batch_id,
        )
        expected.update(updates)
    assert not upsert(pairs(spark, (0, -1)), path, ["key"], label=format_batch_label(6))
    assert_rows_equal(read_upserted(spark, path), expected.items())


def test_upsert_rewrites_only_affected_partitions_and_read_is_plain_scan(
    spark, tmp_path
):
    path = str(tmp_path)
    upsert(spark.range(16_000).selectExpr("id AS key", "0L AS value"), path, ["key"])
    upsert(pairs(spark, (7, 1)), path, ["key"])
    assert (
        spark.read.parquet(
            f"{PartitionedTables(spark, path).newest().path}/rows"
        ).count()
        < 1200
    )
    assert_rows_equal(
        read_upserted(spark, path).groupBy("value").count(), [(0, 15_999), (1, 1)]
    )
    assert not any(
        node in get_physical_plan(read_upserted(spark, path))
        for node in ("Join", "Aggregate", "Exchange")
    )


def test_upsert_keeps_row_with_highest_ordering_value(spark, tmp_path):
    for batch in ([(1, 5), (2, None), (3, 5), (3, 4)], [], [(1, 4), (1, None), (2, 0)]):
        upsert(pairs(spark, *batch), str(tmp_path), ["key"], ["value"])
    assert_rows_equal(read_upserted(spark, str(tmp_path)), [(1, 5), (2, 0), (3, 5)])


def test_concurrent_jobs_restore_spark_conf(spark):
    def get_conf():
        return {name: spark.conf.get(name) for name in LOW_FOOTPRINT_SETTINGS}

    def run_first_job():
        first_started.set()
        assert second_started.wait(60)
        return spark.range(1)

    def run_second_job():
        second_started.set()
        first_future.result()
        assert get_conf() == LOW_FOOTPRINT_SETTINGS
        return spark.range(1)

    original_conf = get_conf()
    first_started = Event()
    second_started = Event()
    with ThreadPoolExecutor() as pool:
        first_future = pool.submit(stage_result, spark, run_first_job)
        assert first_started.wait(60)
        stage_result(spark, run_second_job)
    assert get_conf() == original_conf != LOW_FOOTPRINT_SETTINGS
