"""Streaming results must match batch results for any micro-batch boundaries, even after a failure between write and commit."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from effectframe import ModelStore, Table
from effectframe.plans.inputs import RatingTables
from effectframe.streaming import effects, landing, runner, scoring
from effectframe.streaming.runner import Pace
from tests import awkward_tables, brute_force
from tests.awkward_tables import append_parquet_file, write_tables, write_archives
from tests.comparing import assert_rows_equal, assert_tables_equal, run_sql

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
TABLES = awkward_tables.build_tables()


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "in", {name: TABLES[name] for name in ("ratings", "movies")}
    )


def append_input_files(data_dir, *chunk_ids):
    """Append the given chunks (0-2, a third of the rows each) of the rating feed and score requests as Parquet files."""
    for chunk_id in chunk_ids:
        for table in ("rating_feed", "score_requests"):
            append_parquet_file(data_dir, table, TABLES[table][chunk_id::3])


@pytest.mark.parametrize(
    ("job", "statement", "table"),
    [
        (landing.stream_ingest_feed, landing.LANDED_FEED_SQL, "joined"),
        (
            landing.stream_latest_ratings,
            landing.LATEST_FEED_RATINGS_SQL,
            "current_ratings",
        ),
        (effects.stream_movie_effects, effects.LIVE_MOVIE_EFFECTS_SQL, "movie_sums"),
        (effects.stream_user_effects, effects.LIVE_USER_EFFECTS_SQL, "user_effects"),
        (effects.stream_daily_rmse, effects.DAILY_ERRORS_SQL, "daily_errors"),
        (scoring.stream_score_requests, scoring.REQUEST_PREDICTIONS_SQL, "predictions"),
    ],
    ids=[
        "feed",
        "latest ratings",
        "movie effects",
        "user effects",
        "daily errors",
        "requests",
    ],
)
def test_restarted_stream_processes_records_exactly_once(
    spark, tmp_path, data_dir, stop_before_commit, job, statement, table
):
    output_dir = tmp_path / "out"
    append_input_files(data_dir, 0, 1)
    stop_before_commit(f"/{table}/_commits/.*batch-1")
    with pytest.raises(StreamingQueryException, match="on purpose"):
        job(spark, data_dir, str(output_dir), ONE_FILE_PER_BATCH)
    assert_tables_equal(
        job(spark, data_dir, str(output_dir), ONE_FILE_PER_BATCH),
        run_sql(statement, data_dir),
    )

    # Simulate a failure after the sink commits a batch but before Spark records it in the checkpoint.
    for commit_file in output_dir.glob("*checkpoint/commits/*1*"):
        commit_file.unlink()
    append_input_files(data_dir, 2)
    assert_tables_equal(
        job(spark, data_dir, str(output_dir), ONE_FILE_PER_BATCH),
        run_sql(statement, data_dir),
    )


def test_archives_are_ingested_exactly_once(
    spark, tmp_path, awkward_dir, stop_before_commit, either_storage
):
    output_dir = f"{tmp_path}/out"
    archives = TABLES["rating_archives"]
    input_dir = write_archives(tmp_path / "inbox", archives[::2])
    stop_before_commit("/ratings/_commits/.*batch-1")
    with pytest.raises(StreamingQueryException, match="on purpose"):
        landing.watch_archive_folder(
            spark,
            either_storage(input_dir),
            output_dir,
            Pace(files_per_batch=3),
            numbered=True,
        )
    write_archives(tmp_path / "inbox", archives[1::2])
    for archive_id, file_name, _ in archives[1::2]:
        # Simulate late-arriving files that retain an old modification time.
        os.utime(f"{input_dir}/{archive_id}_{file_name}", (86_400, 86_400))
    ingested_df = landing.watch_archive_folder(
        spark, either_storage(input_dir), output_dir, numbered=True
    )

    archive_rows = brute_force.table(awkward_dir, "rating_archives")
    assert_rows_equal(ingested_df, brute_force.parse_archive_ratings(archive_rows))
    lines, unreadable_ids = brute_force.read_archive_lines(archive_rows)
    quarantine_df = Table(spark, f"{output_dir}/quarantine").read()
    assert_rows_equal(
        quarantine_df.filter("line_no IS NULL").select("archive_id"),
        zip(unreadable_ids),
    )
    assert ingested_df.count() + quarantine_df.count() == len(unreadable_ids) + sum(
        "ratings" in line[1] for line in lines
    )


def test_each_request_is_scored_once_by_latest_retuned_model(
    spark, tmp_path, data_dir, stop_before_commit
):
    output_dir = f"{tmp_path}/out"
    store = ModelStore(spark, f"{output_dir}/model")
    expected = []
    genres_by_movie = {movie_id: genres for movie_id, _, genres in TABLES["movies"]}
    for chunk_id in (0, 1):
        append_input_files(data_dir, chunk_id)
        if chunk_id:
            stop_before_commit("/model/_commits")
            with pytest.raises(RuntimeError, match="on purpose"):
                scoring.stream_retrain_and_score(spark, data_dir, output_dir)
        predictions_df = scoring.stream_retrain_and_score(spark, data_dir, output_dir)

        events_by_id = {
            row["event_id"]: row for row in brute_force.rated(data_dir, "rating_feed")
        }
        penalties = {effect.key: effect.penalty for effect in store.load().effects}
        assert penalties != brute_force.DEFAULT_PENALTIES
        model = brute_force.Model(
            [*brute_force.rated(data_dir, "ratings"), *events_by_id.values()], penalties
        )
        for request_id, user_id, movie_id, _ in TABLES["score_requests"][chunk_id::3]:
            request = {
                "user_id": user_id,
                "movie_id": movie_id,
                "genres": genres_by_movie.get(movie_id),
            }
            expected.append((request_id, model.predict(request), chunk_id + 2))
        assert_rows_equal(
            predictions_df.select("request_id", "prediction", "model_version"), expected
        )


def test_backlog_triggers_one_retune_and_refits_reuse_penalties(
    spark, tmp_path, data_dir, monkeypatch
):
    sweep_calls = []
    original_sweep = scoring.sweep_hold_outs
    monkeypatch.setattr(
        scoring,
        "sweep_hold_outs",
        lambda *args: sweep_calls.append(1) or original_sweep(*args),
    )
    store = ModelStore(spark, f"{tmp_path}/out/model")
    schedule = scoring.Schedule(refit_every=0)
    retrainer = scoring.Retrainer(
        RatingTables(spark, data_dir), store, f"{tmp_path}/out", schedule
    )
    for chunk_ids in ((0, 1), (2,), ()):
        append_input_files(data_dir, *chunk_ids)
        runner.await_any_termination(retrainer.start(ONE_FILE_PER_BATCH))
        retrainer.update()
    _, tuned, refitted = map(store.load, store.commits())
    assert len(sweep_calls) == 1 and refitted.n > tuned.n
    assert [effect.penalty for effect in refitted.effects] == [
        effect.penalty for effect in tuned.effects
    ]


def wait_until(condition, future):
    deadline = time.monotonic() + 600
    while not condition():
        assert not future.done(), future.exception()
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_running_stream_ingests_archive_with_hidden_file_name(spark, tmp_path):
    input_dir = write_archives(tmp_path / "inbox", [])
    ratings_table = Table(spark, f"{tmp_path}/out/ratings")
    (tmp_path / "_late.zip").write_bytes(
        awkward_tables.build_zip([("ratings.dat", "1::2::3::4")])
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            landing.watch_archive_folder,
            spark,
            input_dir,
            f"{tmp_path}/out",
            Pace("200 milliseconds"),
        )
        try:
            wait_until(lambda: spark.streams.active, future)
            os.link(tmp_path / "_late.zip", f"{input_dir}/_late.zip")
            wait_until(lambda: not ratings_table.read().isEmpty(), future)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(
        future.result().drop("archive_id"), [("ratings.dat", 1, 1, 2, 3, 4)]
    )


def test_scorer_switches_to_new_model_version_after_concurrent_retrain(
    spark, tmp_path, data_dir
):
    output_dir = tmp_path / "out"
    requests = TABLES["score_requests"]
    store = ModelStore(spark, f"{output_dir}/model")
    predictions_table = Table(spark, f"{output_dir}/predictions")
    append_parquet_file(data_dir, "rating_feed", [])
    append_parquet_file(data_dir, "score_requests", requests[:50])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            scoring.stream_retrain_and_score,
            spark,
            data_dir,
            str(output_dir),
            Pace("200 milliseconds"),
        )
        try:
            wait_until(lambda: predictions_table.has("batch-0"), future)
            append_parquet_file(data_dir, "rating_feed", TABLES["rating_feed"])
            wait_until(lambda: len(store.commits()) == 2, future)
            append_parquet_file(data_dir, "score_requests", requests[50:])
            wait_until(lambda: predictions_table.has("batch-1"), future)
        finally:
            for query in spark.streams.active:
                query.stop()
    expected = [
        (request[0], 1 if position < 50 else 2)
        for position, request in enumerate(requests)
    ]
    assert_rows_equal(future.result().select("request_id", "model_version"), expected)

    assert (
        "RocksDBStateStoreProvider"
        in (output_dir / "feed_checkpoint/offsets/0").read_text()
    )
    assert all(
        spark.conf.get(name, None) is None for name in runner.STATE_STORE_SETTINGS
    )
