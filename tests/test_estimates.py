"""Tests for approximate and iterative jobs, checked against brute-force results or their accuracy guarantees."""

import math
from statistics import fmean, pvariance

import numpy as np
import pytest
from pyspark.sql.functions import col

from effectframe import Effect, Table
from effectframe.models.backfitting import fit_jointly
from effectframe.models.regression import fit_least_squares
from effectframe.models.variance import estimate_penalties
from effectframe.operators.bootstrap import bootstrap_means
from effectframe.plans import diagnostics, fitting, profiling, selection
from effectframe.storage.scratch import create_local_df
from tests import brute_force
from tests.brute_force import EFFECT_KEYS, Model
from tests.comparing import assert_rows_equal, assert_tables_equal


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def history(data_dir):
    return brute_force.rated(data_dir, "ratings")


@pytest.fixture
def covered(data_dir, history):
    return brute_force.filter_known_keys(
        brute_force.rated(data_dir, "probe_ratings"), history
    )


@pytest.fixture
def errors(history, covered):
    model = Model(history)
    return np.array([row["rating"] - model.predict(row) for row in covered])


def test_backfitting_matches_reference_at_each_sweep(spark, data_dir, history, covered):
    model, expected = Model(history), []
    for sweep in range(1, 11):
        expected.append(
            (sweep, model.rmse(history), model.rmse(covered), model.objective())
        )
        model.sweep()
    assert_rows_equal(selection.backfit_error_by_sweep(spark, data_dir), expected)


def test_joint_effects_converge_within_tolerance(spark, tmp_path, data_dir, history):
    effect_rows = fitting.solve_joint_effects(spark, data_dir, str(tmp_path)).collect()
    model = Model(history)
    single_pass_objective = model.objective()
    for effect, key in EFFECT_KEYS.items():
        actual = {row.key_value: row for row in effect_rows if row.effect == effect}
        groups = brute_force.group_by(history, key)
        by_value = {
            value: actual.pop(None if value is None else str(value)) for value in groups
        }
        assert not actual and all(
            by_value[value].n == len(rows) for value, rows in groups.items()
        )
        model.effects[key] = {value: row.bias for value, row in by_value.items()}

    max_delta = max(
        abs(bias - model.effects[key][value])
        for key in EFFECT_KEYS.values()
        for value, bias in model.refitted(key).items()
    )
    assert max_delta <= 0.005 and model.objective() <= single_pass_objective
    assert Table(spark, f"{tmp_path}/convergence").read().first().gap == pytest.approx(
        max_delta
    )


def test_backfitting_rejects_group_key_without_item_lookup(spark):
    df = create_local_df(
        spark, [(1, 1, 1, 4.0), (1, 2, 2, 3.0)], "a int, b int, c int, y double"
    )
    with pytest.raises(ValueError, match="c to come from a table keyed by a"):
        fit_jointly(df, "y", [Effect(key, key) for key in "abc"])


def test_variance_based_penalties_match_reference(spark, data_dir, history):
    ratings = [row["rating"] for row in history]
    mu, expected = fmean(ratings), []
    for effect, key in EFFECT_KEYS.items():
        groups = [
            [row["rating"] - mu for row in rows]
            for rows in brute_force.group_by(history, key).values()
        ]
        noise_var = effect_var = pvariance(ratings) / 2
        for _ in range(20):
            penalty = noise_var / effect_var
            posteriors = [
                (
                    sum(group) / (len(group) + penalty),
                    noise_var / (len(group) + penalty),
                )
                for group in groups
            ]
            effect_var = fmean(mean**2 + variance for mean, variance in posteriors)
            noise_var = fmean(
                (x - mean) ** 2 + variance
                for group, (mean, variance) in zip(groups, posteriors)
                for x in group
            )
        expected.append(
            (effect, len(groups), noise_var, effect_var, noise_var / effect_var)
        )
    assert_rows_equal(
        selection.estimate_penalties_by_variance(spark, data_dir), expected
    )


def test_constant_target_yields_null_variances(spark):
    df = create_local_df(spark, [(1, 3.7), (1, 3.7), (None, 3.7)], "key long, y double")
    assert_rows_equal(
        estimate_penalties(df, "y", [Effect("e", "key")]), [("e", 2, None, None, None)]
    )


def test_refined_penalty_minimizes_rmse_within_tolerance(
    spark, data_dir, history, covered
):
    mu = fmean(row["rating"] for row in history)
    residuals = np.array([row["rating"] - mu for row in covered])
    refined = selection.refine_penalties(spark, data_dir).collect()
    assert [row.effect for row in refined] == list(EFFECT_KEYS)
    for effect, penalty, rmse in refined:
        groups = brute_force.group_by(history, EFFECT_KEYS[effect])
        group_stats = {
            value: (sum(row["rating"] - mu for row in rows), len(rows))
            for value, rows in groups.items()
        }
        sums, counts = np.array(
            [group_stats[row[EFFECT_KEYS[effect]]] for row in covered]
        ).T
        candidates = np.append(np.geomspace(1, 1001, 5000) - 1, penalty)
        rmse_curve = np.sqrt(
            np.square(residuals - sums / (counts + candidates[:, None])).mean(axis=1)
        )
        assert 0 <= penalty <= 1000 and rmse == pytest.approx(rmse_curve[-1], abs=1e-10)
        assert rmse <= rmse_curve.min() * (1 + 1e-8)


def test_least_squares_handles_constant_and_duplicate_features(spark):
    df = spark.range(10).selectExpr(
        "id AS a", "id AS b", "0.3 AS c", "0 AS d", "2 * id + 1 AS y"
    )
    model = fit_least_squares(df, "y", ["a", "b", "c", "d"])
    assert_rows_equal(
        df.select(model.prediction), [(2 * value + 1,) for value in range(10)]
    )


def test_error_quantiles_are_within_rank_error_bound(spark, data_dir, errors):
    quantiles = diagnostics.approx_error_quantiles(spark, data_dir).collect()
    assert [(row.percentile, row.n) for row in quantiles] == [
        (p, len(errors)) for p in (50, 80, 95, 99)
    ]
    for percentile, n, margin in quantiles:
        assert (abs(errors) < margin - 1e-9).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (abs(errors) <= margin + 1e-9).sum() >= (
            percentile / 100 - 0.001
        ) * n - 1


def test_quartile_buckets_have_exact_row_counts(spark, data_dir):
    prices = np.array(
        [row["l_extendedprice"] for row in brute_force.table(data_dir, "lineitem")],
        dtype=float,
    )
    prices = prices[np.isfinite(prices)]
    buckets = profiling.approx_target_quartiles(spark, data_dir).collect()
    assert len(buckets) == 4 and buckets[-1].upper_break == prices.max()
    for (quartile, upper_break, _), cumulative_count in zip(
        buckets, np.cumsum([bucket.n_rows for bucket in buckets])
    ):
        assert (
            cumulative_count
            == (prices <= upper_break).sum()
            >= (quartile / 4 - 0.001) * len(prices) - 1
        )
        assert (prices < upper_break).sum() <= (quartile / 4 + 0.001) * len(prices) + 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, history):
    groups = brute_force.group_by(history, "genres")
    for estimate in profiling.approx_distinct_raters(spark, data_dir).collect():
        rows = groups.pop(estimate.genres)
        assert estimate.n_ratings == len(rows)
        for actual, key in (
            (estimate.n_users, "user_id"),
            (estimate.n_movies, "movie_id"),
        ):
            assert actual == pytest.approx(
                len({row[key] for row in rows} - {None}), rel=0.04
            )
    assert not groups


def test_bootstrap_interval_matches_normal_approximation(spark, data_dir, errors):
    ((n, rmse, low, high),) = diagnostics.bootstrap_rmse_interval(
        spark, data_dir
    ).collect()
    assert (n, rmse) == (
        len(errors),
        pytest.approx(math.sqrt(np.square(errors).mean())),
    )
    standard_error = np.square(errors).std() / (2 * rmse * math.sqrt(n))
    expected = [rmse - 1.96 * standard_error, rmse + 1.96 * standard_error]
    assert [low, high] == pytest.approx(expected, abs=standard_error / 2)


def test_bootstrap_across_blocks_has_exact_sample_size_and_expected_standard_error(
    spark,
):
    df = spark.range(1001).withColumn("value", col("id"))
    means = bootstrap_means(df, "value", "id", block_rows=64).toArrow()
    assert_tables_equal(
        bootstrap_means(df.repartition(3), "value", "id", block_rows=64), means
    )
    assert means["n"].to_pylist() == [1001] * 1001
    assert means["mean"].to_numpy().mean() == pytest.approx(500, abs=1)
    assert means["mean"].to_numpy().std() == pytest.approx(
        np.arange(1001).std() / math.sqrt(1001), rel=0.1
    )
