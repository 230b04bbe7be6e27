from contextlib import nullcontext

import pytest

from effectframe import Table
from effectframe.cli import main
from effectframe.plans import fitting, profiling
from effectframe.streaming import landing
from tests import awkward_tables
from tests.comparing import assert_rows_equal, assert_tables_equal, run_sql


def test_jobs_command_lists_names_and_descriptions(capsys):
    main(["jobs"])
    listing = capsys.readouterr().out
    assert (
        "compare_all_models\n    The test error" in listing
        and "stream_daily_rmse" in listing
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        ("describe_ratings", profiling.RATINGS_SUMMARY_SQL),
        ("score_saved_model", fitting.REQUEST_PREDICTIONS_SQL),
        ("stream_latest_ratings", landing.LATEST_FEED_RATINGS_SQL),
    ],
    ids=["plain", "with outputs", "stream"],
)
def test_run_command_publishes_job_result(spark, tmp_path, awkward_dir, job, statement):
    main(["run", job, "--data", awkward_dir, "--output", str(tmp_path)])
    assert_tables_equal(
        Table(spark, f"{tmp_path}/{job}").read(), run_sql(statement, awkward_dir)
    )


def test_overlapping_feeds_are_deduplicated_after_failed_commit(
    spark, tmp_path, awkward_dir, stop_before_commit
):
    tables = awkward_tables.build_tables()
    output = f"{tmp_path}/out"
    for run_index, feed_slice in enumerate(
        [slice(200), slice(100, 350), slice(300, None)]
    ):
        data_dir = awkward_tables.write_tables(
            tmp_path / str(run_index),
            {**tables, "rating_feed": tables["rating_feed"][feed_slice]},
        )
        with (
            pytest.raises(RuntimeError, match="on purpose")
            if run_index == 1
            else nullcontext()
        ):
            if run_index == 1:
                stop_before_commit("/model/_commits")
            main(["run", "refresh_model", "--data", data_dir, "--output", output])
    assert_tables_equal(
        Table(spark, f"{output}/refresh_model").read(),
        run_sql(fitting.REFRESHED_EFFECTS_SQL, awkward_dir),
    )


def test_fit_and_score_commands_accept_arbitrary_table(spark, tmp_path):
    input_path, model_path, output_path = (
        f"{tmp_path}/{name}" for name in ("table", "model", "scored")
    )
    spark.sql("VALUES ('a', 1), ('b', 4) AS sales(shop, price)").write.parquet(
        input_path
    )
    main(
        [
            "fit",
            "--input",
            input_path,
            "--target",
            "price",
            "--effect",
            "shop=1",
            "--model",
            model_path,
        ]
    )
    main(
        ["score", "--input", input_path, "--model", model_path, "--output", output_path]
    )
    assert_rows_equal(
        Table(spark, output_path).read().select("shop", "prediction"),
        [("a", 1.75), ("b", 3.25)],
    )


def test_negative_penalty_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "fit",
                "--input",
                "x",
                "--target",
                "y",
                "--effect",
                "shop=-1",
                "--model",
                "z",
            ]
        )
    assert "not negative" in capsys.readouterr().err
