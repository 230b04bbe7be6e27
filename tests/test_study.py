import io
import math
import zipfile
from statistics import fmean, stdev

import pytest

from effectframe import (
    Effect,
    Table,
    ThreeWaySplit,
    fit,
    split_three_ways,
    tuned_effects,
    winners,
)
from effectframe.cli import main
from effectframe.models import training
from effectframe.models.study import (
    PreparedStudyData,
    StudySettings,
    compare_models,
    compute_error_curves,
    fit_comparison_and_final_models,
    study_table,
    compute_validation_error,
)
from effectframe.operators import sampling
from effectframe.operators.quantiles import first_histogram
from effectframe.plans import study as study_plans
from effectframe.plans.inputs import EFFECTS
from effectframe.plans.study import (
    compare_all_models,
    identify_rows,
    repeat_study,
    run_study,
    run_study_any_table,
)
from effectframe.storage import scratch
from effectframe.storage.scratch import create_local_df
from effectframe.storage.tables import VersionedFolder
from tests import awkward_tables, brute_force
from tests.awkward_tables import (
    overwrite_preserving_metadata,
    write_archives,
    write_files,
)
from tests.comparing import assert_rows_equal, assert_tables_equal, run_sql

STAGES = [
    "quarantine",
    "joined",
    "splits",
    "curves",
    "penalties",
    "comparison",
    "model",
    "predictions",
    "report",
]

# Synthetic ratings derived from line items, with known effects, rare users and movies, and missing catalog entries.
SYNTHETIC_RATINGS_SQL = """
SELECT concat_ws(':', l_orderkey, l_linenumber, l_partkey, l_suppkey, q) AS rating_id,
       if(q = 50, 1000000 + l_orderkey, o_custkey) AS user_id,
       if(q = 1, 1000000 + l_partkey, l_partkey) AS movie_id,
       if(q = 1 OR l_partkey % 97 = 0, NULL,
          p_type || if(p_size % 2 = 0, '|Drama', '') || if(p_size % 5 = 0, '|War', '')) AS genres,
       least(10, 1 + l_partkey % 5 + o_custkey % 3 + p_size % 2 + q % 5) / 2 AS rating
FROM (SELECT *, l_quantity::INTEGER AS q FROM lineitem)
JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey"""


def test_synthetic_ratings_produce_expected_metrics(spark, sample_dir):
    df = spark.createDataFrame(run_sql(SYNTHETIC_RATINGS_SQL, sample_dir))
    settings = StudySettings()
    rule = settings.rule("rating", "rating_id", EFFECTS)
    split = ThreeWaySplit(split_three_ways(df, rule))
    assert_rows_equal(
        split.rows.groupBy("split").count(),
        [("train", 4881), ("test", 527), ("validation", 592)],
    )

    tuned = tuned_effects(
        winners(compute_error_curves(split, rule, EFFECTS, settings)), EFFECTS
    )
    assert [effect.penalty for effect in tuned] == pytest.approx([0.7, 6.15, 8])
    rmses = [
        row.rmse for row in sorted(compare_models(split, "rating", tuned).collect())
    ]
    assert rmses == pytest.approx(
        [1.067696, 0.827809, 0.979742, 1.034933, 0.719213, 0.723220], abs=1e-6
    )
    predictions_df = fit(split.dev, "rating", tuned).transform(split.validation)
    assert compute_validation_error(predictions_df, "rating") == pytest.approx(
        (592, 0.694132), abs=1e-6
    )


def test_study_commits_each_stage_once_across_restarts(
    spark, tmp_path, awkward_dir, stop_before_commit
):
    input_dir = write_archives(
        tmp_path / "in", awkward_tables.build_tables()["rating_archives"]
    )
    output_dir = f"{tmp_path}/out"
    for stage in ["joined", "penalties", "model", "report"]:
        stop_before_commit(f"/{stage}/_commits")
        with pytest.raises(RuntimeError, match="on purpose"):
            run_study(spark, input_dir, output_dir)

    expected = brute_force.compute_study_report(
        brute_force.join_archives(brute_force.table(awkward_dir, "rating_archives"))
    )
    for _ in range(2):
        assert_rows_equal(
            run_study(spark, input_dir, output_dir).drop("method"), expected
        )
    assert [
        len(VersionedFolder(spark, f"{output_dir}/{stage}").commits())
        for stage in STAGES
    ] == [1] * len(STAGES)


def test_study_stages_ratings_only_once(spark, sample_dir, monkeypatch):
    staged_tables = []
    original_write = scratch.write_measured

    def record_write(*args):
        staged_tables.append(original_write(*args))
        return staged_tables[-1]

    monkeypatch.setattr(scratch, "write_measured", record_write)
    compare_all_models(spark, sample_dir)
    row_counts = [
        table.n_rows for table in staged_tables if "rating" in table.frame.columns
    ]
    assert row_counts == [len(brute_force.rated(sample_dir, "ratings"))]


def test_validation_skips_histogram_scan_of_training_rows(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        sampling,
        "first_histogram",
        lambda *_: pytest.fail("A draw scanned for its histogram."),
    )
    result_df = study_plans.validate_final_model(spark, awkward_dir)
    assert_tables_equal(
        result_df, run_sql(study_plans.FINAL_VALIDATION_SQL, awkward_dir)
    )


@pytest.mark.parametrize(
    "n_rows, n_prices, is_counted", [(0, 5, False), (200, 5, True), (200, 60, False)]
)
def test_staging_holdout_preserves_rows_and_derives_train_histogram(
    spark, n_rows, n_prices, is_counted
):
    # No training row has the highest price, so that bin must be dropped from the training histogram.
    price_expr = f"CASE id WHEN 1 THEN 1000D WHEN 2 THEN NULL WHEN 3 THEN double('NaN') ELSE id % {n_prices} - 1 END"
    split_expr = "CASE id % 7 WHEN 1 THEN 'test' WHEN 2 THEN 'validation' ELSE 'train' END AS split"
    df = scratch.stage(
        spark.range(n_rows).selectExpr(
            "nullif(id % 4, 0) AS shop", f"{price_expr} AS price", split_expr
        )
    ).frame
    unstaged = ThreeWaySplit(df.union(df))
    staged = unstaged.with_held_out_staged(
        "price", first_histogram(unstaged.rows, "price")
    )
    assert staged.train_histogram == (
        first_histogram(unstaged.train, "price") if is_counted else None
    )
    assert set(staged.validation.inputFiles()).isdisjoint(df.inputFiles())
    for name in ("test", "validation"):
        assert_tables_equal(
            getattr(staged, name).fillna(-9), getattr(unstaged, name).fillna(-9)
        )


@pytest.mark.parametrize(
    "keys", [("shop", "flag"), ("part", "shop", "flag", "status")], ids=len
)
def test_study_supports_custom_target_and_any_number_of_keys(spark, tmp_path, keys):
    line_items = [
        (i % 200, *item)
        for i, item in enumerate(awkward_tables.build_tables()["lineitem"] * 2)
    ]
    columns = ["sale", "part", "shop", "flag", "status", "rating"]
    schema = "sale long, part long, shop long, flag string, status string, price double"
    create_local_df(spark, line_items, schema).write.parquet(
        f"{tmp_path}/sales.parquet"
    )
    settings = StudySettings(seed=4, fraction=0.2, grid=(0, 3, 50), repeats=2)
    report_df = run_study_any_table(
        spark,
        str(tmp_path),
        f"{tmp_path}/out",
        settings,
        "sales",
        "price",
        keys,
        "sale",
    )

    valid_rows = [
        dict(zip(columns, item))
        for item in line_items
        if item[-1] is not None and math.isfinite(item[-1])
    ]
    valid_rows.sort(
        key=lambda row: [
            (row[name] is not None, row[name]) for name in ("rating", *keys)
        ]
    )
    sales = brute_force.group_by(valid_rows, "sale")
    rows = [
        {**row, "rating_id": f"{sale}:{k}"}
        for sale in sales
        for k, row in enumerate(sales[sale], start=1)
    ]
    assert_rows_equal(
        report_df.drop("method"),
        brute_force.study(rows, keys, settings.grid, 2, seed=4, one_in=5),
    )
    assert [row.method for row in sorted(report_df.collect())] == [
        "mean",
        *keys,
        "combined",
        "regularized",
        "validation",
    ]
    assert Table(spark, f"{tmp_path}/out/set_aside").read().count() == len(
        line_items
    ) - len(valid_rows)


def test_study_aggregates_each_key_once_for_comparison_and_final_models(
    spark, tmp_path, monkeypatch
):
    aggregated_keys = []
    original_stage = training.stage
    monkeypatch.setattr(
        training,
        "stage",
        lambda sums, totals: aggregated_keys.append(sums.columns[0])
        or original_stage(sums, totals),
    )
    df = spark.range(200).selectExpr(
        "id", "id % 5 AS shop", "id % 3 AS flag", "double(id % 7) AS price"
    )
    effects = [Effect("shop", "shop"), Effect("flag", "flag")]
    study_table(
        df, "price", "id", effects, str(tmp_path), StudySettings(grid=(2,), repeats=1)
    )
    assert aggregated_keys == ["shop", "flag"]


def test_models_fitted_with_shared_scans_match_separate_fits(spark, either_join):
    key_exprs = (
        "nullif(id % 11, 0) AS part",
        "if(id = 10, -1, id % 3) AS shop",
        "nullif(string(id % 4), '0') AS flag",
    )
    split_expr = "CASE id % 10 WHEN 0 THEN 'test' WHEN 1 THEN 'validation' ELSE 'train' END AS split"
    df = scratch.stage(
        spark.range(200).selectExpr(
            *key_exprs, "nullif(id % 7, 6) * 1D AS price", split_expr
        )
    ).frame
    split = ThreeWaySplit(df.union(df))
    effects = [Effect(key, key, 2.0) for key in ("part", "shop", "flag")]
    *comparison_models, final_model = fit_comparison_and_final_models(
        split, "price", effects
    )
    assert_tables_equal(
        comparison_models[-1].summary(), fit(split.train, "price", effects).summary()
    )
    assert_tables_equal(
        final_model.summary(), fit(split.dev, "price", effects).summary()
    )


def test_repeated_study_uses_settings_of_latest_run(spark, tmp_path, awkward_dir):
    archives = brute_force.table(awkward_dir, "rating_archives")
    lines = brute_force.read_archive_lines(archives)[0]
    joined_rows = brute_force.join_archives(archives)
    for name in ("ratings.dat", "movies.dat"):
        (tmp_path / name).write_text(
            "".join(f"{line[3]}\n" for line in lines if line[1].endswith(name))
        )
    path_args = [
        "--ratings",
        f"{tmp_path}/ratings.dat",
        "--catalog",
        f"{tmp_path}/movies.dat",
        "--output",
        f"{tmp_path}/out",
    ]
    main(["study-text", *path_args, "--seed", "2", "--repeats", "1"])
    main(
        [
            "study-text",
            *path_args,
            "--seeds",
            "2",
            "7",
            "--fraction",
            "0.25",
            "--grid",
            "1:7:3",
            "--repeats",
            "2",
        ]
    )

    reports = {
        seed: brute_force.compute_study_report(
            joined_rows, grid=(1, 4, 7), repeats=2, seed=seed, one_in=4
        )
        for seed in (2, 7)
    }
    rmse_pairs = [[left[2], right[2]] for left, right in zip(*reports.values())]
    expected = [
        (seed, *row, fmean(pair), stdev(pair))
        for seed in reports
        for row, pair in zip(reports[seed], rmse_pairs)
    ]
    report_df = Table(spark, f"{tmp_path}/out/report").read()
    assert_rows_equal(
        report_df.select("seed", "step", "n_scored", "rmse", "mean_rmse", "sd_rmse"),
        expected,
    )
    assert_rows_equal(
        report_df.filter("user_penalty BETWEEN 1 AND 7").select("step"),
        [(6,), (7,)] * 2,
    )
    assert len(Table(spark, f"{tmp_path}/out/joined").commits()) == 1


def test_repeated_study_assigns_row_ids_once_across_seeds_and_restarts(
    spark, tmp_path, monkeypatch
):
    # Synthetic ratings: a third are duplicated, and the catalog is empty.
    lines = "".join(
        f"{i % 13}::{i % 7}::{1 + i * i % 5}.0::{i}\n"
        for i in [*range(150), *range(50)]
    )
    input_dir = write_files(tmp_path / "in", {"ratings.dat": lines})
    catalog_dir = write_files(tmp_path / "catalog", {})
    identify_calls = []
    settings = StudySettings(grid=(0, 5), repeats=1)
    monkeypatch.setattr(
        study_plans,
        "identify_rows",
        lambda df: identify_calls.append(df) or identify_rows(df),
    )

    joined_rows = brute_force.join_archives(
        [{"archive_id": 1, "zip_bytes": stored_zip(lines)}]
    )
    reports = {
        seed: brute_force.compute_study_report(
            joined_rows, grid=(0, 5), repeats=1, seed=seed
        )
        for seed in (2, 7)
    }
    expected = [(seed, *row) for seed in reports for row in reports[seed]]
    for _ in range(2):
        report_df = repeat_study(
            spark, input_dir, catalog_dir, f"{tmp_path}/out", list(reports), settings
        )
        assert_rows_equal(
            report_df.select("seed", "step", "n_scored", "rmse"), expected
        )
        assert len(identify_calls) == 1


@pytest.mark.parametrize("n_rows", [0, 200])
def test_split_of_rows_staged_for_multiple_seeds_matches_single_seed_split(
    spark, n_rows
):
    price_expr = (
        "CASE id WHEN 1 THEN NULL WHEN 2 THEN double('NaN') ELSE id % 9 END AS price"
    )
    df = spark.range(n_rows).selectExpr(
        "id", "if(id < 40, -id, nullif(id % 7, 0)) AS shop", price_expr
    )
    rules = [
        StudySettings(seed=seed).rule("price", "id", [Effect("shop", "shop")])
        for seed in (2, 7)
    ]
    prepared = PreparedStudyData.of(df, "price", lambda valid_df: valid_df).staged_for(
        rules
    )
    split_df = split_three_ways(prepared.taken, rules[1], histogram=prepared.histogram)
    assert set(prepared.taken.inputFiles()) <= set(split_df.inputFiles())
    assert split_df.columns == [*df.columns, "split"]
    assert_tables_equal(split_df, split_three_ways(df, rules[1]))
    assert_rows_equal(prepared.set_aside.select("id"), [(1,), (2,)] if n_rows else [])


def stored_zip(lines):
    """Build an uncompressed ZIP archive, so its size depends only on the length of `lines`."""
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.writestr("ratings.dat", lines)
    return buffer.getvalue()


@pytest.mark.parametrize("packed", [True, False], ids=["archives", "text files"])
def test_rerun_after_same_size_input_change_matches_fresh_run(
    spark, tmp_path, depot, packed
):
    lines = "".join(f"{i % 13}::{i % 7}::{1 + i * i % 5}.0::{i}\n" for i in range(300))
    corrected = lines.replace("::2.0::", "::4.5::")
    serialize = stored_zip if packed else str
    input_dir = write_files(tmp_path / "in", {"_export": serialize(lines)})
    catalog_dir = write_files(tmp_path / "catalog", {})
    output_dir = f"{tmp_path}/out"
    settings = StudySettings(grid=(0, 5), repeats=1)

    def build_report():
        if packed:
            return run_study(spark, depot(input_dir), output_dir, settings)
        return repeat_study(spark, input_dir, catalog_dir, output_dir, [1], settings)

    build_report()
    overwrite_preserving_metadata(tmp_path / "in/_export", serialize(corrected))
    joined_rows = brute_force.join_archives(
        [{"archive_id": 1, "zip_bytes": stored_zip(corrected)}]
    )
    assert_rows_equal(
        build_report().select("step", "n_scored", "rmse"),
        brute_force.compute_study_report(joined_rows, grid=(0, 5), repeats=1),
    )


def test_study_reports_null_rmse_for_empty_input(spark, tmp_path):
    report_df = run_study(spark, write_archives(tmp_path / "in", []), f"{tmp_path}/out")
    assert_rows_equal(
        report_df.drop("method"), [(step, 0, None) for step in range(1, 8)]
    )


def test_duplicate_records_are_numbered_by_rating_and_genres(spark):
    variants = [(4.0, "é"), (4.0, "Z"), (4.0, None), (4.0, "Z"), (0.5, "é")]
    joined_df = create_local_df(
        spark,
        [
            (archive_id, 1, -2, 3, *variant)
            for archive_id, variant in enumerate(variants)
        ],
        "archive_id long, user_id long, movie_id long, ts long, rating double, genres string",
    )
    sorted_variants = [(0.5, "é"), (4.0, None), (4.0, "Z"), (4.0, "Z"), (4.0, "é")]
    expected = [
        (f"1:-2:3:{k}", *variant) for k, variant in enumerate(sorted_variants, start=1)
    ]
    assert_rows_equal(
        identify_rows(joined_df).select("rating_id", "rating", "genres"), expected
    )


def test_compute_validation_error_rejects_null_predictions(spark):
    with pytest.raises(ValueError, match="every validation row"):
        compute_validation_error(
            create_local_df(
                spark, [(4.0, 3.0), (4.0, None)], "price double, prediction double"
            ),
            "price",
        )
