"""Check report jobs against plain Python reference implementations, independent of each job's reference SQL."""

import math
from collections import Counter
from datetime import UTC, datetime
from itertools import permutations, product
from statistics import fmean

import pytest

from effectframe.plans import diagnostics, fitting, profiling, selection, splitting
from tests import brute_force
from tests.brute_force import (
    PENALTY_GRID,
    EFFECT_KEYS,
    DEFAULT_PENALTIES,
    Model,
    filter_known_keys,
    group_by,
    stratify,
)
from tests.comparing import assert_rows_equal


def with_features(rows):
    for row in rows:
        has_valid_ts = row["ts"] is not None and 0 < row["ts"] < 4_102_444_800
        row["month"] = (
            datetime.fromtimestamp(row["ts"], UTC).date().replace(day=1)
            if has_valid_ts
            else None
        )
        row["genre_count"] = (
            None if row["genres"] is None else len(set(row["genres"].split("|")) - {""})
        )
    return rows


def mean(rows, column):
    return fmean(row[column] for row in rows)


def count_distinct(rows, column):
    return len({row[column] for row in rows} - {None})


@pytest.fixture(scope="module")
def history(awkward_dir):
    return with_features(brute_force.rated(awkward_dir, "ratings"))


@pytest.fixture(scope="module")
def probe(awkward_dir):
    return with_features(brute_force.rated(awkward_dir, "probe_ratings"))


@pytest.fixture(scope="module")
def movies(awkward_dir):
    return {
        movie["movie_id"]: movie for movie in brute_force.table(awkward_dir, "movies")
    }


@pytest.fixture(scope="module")
def model(history):
    return Model(history)


@pytest.fixture(scope="module")
def scored(model, probe, history):
    predicted = (
        {**row, "prediction": model.predict(row)}
        for row in filter_known_keys(probe, history)
    )
    return [{**row, "error": row["rating"] - row["prediction"]} for row in predicted]


@pytest.fixture
def check(spark, awkward_dir):
    return lambda job, expected: assert_rows_equal(job(spark, awkward_dir), expected)


def test_split_audit(check, history):
    def get_record_key(row):
        return row["user_id"], row["movie_id"], row["rating"], row["ts"]

    dev, validation = brute_force.split_holdout(history, "validation")
    train, test = brute_force.split_holdout(dev, "test")
    train_keys = set(map(get_record_key, train))
    expected = []
    for name, rows in {"train": train, "test": test, "validation": validation}.items():
        n_leaked = (
            0
            if rows is train
            else sum(get_record_key(row) in train_keys for row in rows)
        )
        counts = (
            count_distinct(rows, "user_id"),
            count_distinct(rows, "movie_id"),
            0,
            n_leaked,
        )
        expected.append(
            (name, len(rows), len(rows) / len(history), mean(rows, "rating"), *counts)
        )
    check(splitting.audit_split, expected)


def test_monthly_drift(check, history, model):
    months = group_by(
        ({**row, "left": row["rating"] - model.predict(row)} for row in history),
        "month",
    ).items()
    check(
        fitting.fit_time_effect,
        [
            (key, len(rows), mean(rows, "rating"), mean(rows, "left"))
            for key, rows in months
        ],
    )


def test_ratings_by_genre_count(check, history, model):
    groups = group_by(history, "genre_count").items()
    means = [
        (count, len(rows), count_distinct(rows, "movie_id"), mean(rows, "rating"))
        for count, rows in groups
    ]
    check(
        profiling.ratings_by_genre_count, [(*row, row[-1] - model.mu) for row in means]
    )


def test_heavy_keys(check, awkward_dir, movies):
    rows = [
        {"genres": None, **movies.get(row["movie_id"], {}), **row}
        for row in brute_force.table(awkward_dir, "ratings")
    ]
    counts = Counter(
        (effect, str(row[key]))
        for row in rows
        for effect, key in EFFECT_KEYS.items()
        if row[key] is not None
    )
    check(
        profiling.approx_heavy_keys,
        [(*key, n) for key, n in counts.items() if n >= len(rows) / 100],
    )


def test_shrinkage_across_penalty_grid(check, history):
    counts = Counter(row["movie_id"] for row in history)
    effects = {
        penalty: Model(history, {"movie_id": penalty}).effects["movie_id"]
        for penalty in PENALTY_GRID
    }
    check(
        fitting.trace_movie_shrinkage,
        [
            (movie, n, p, effects[p][movie])
            for movie, n in counts.items()
            for p in PENALTY_GRID
        ],
    )


def test_cross_validation(check, history):
    strata = stratify(history, "fold").values()
    rows_with_fold = [
        {**row, "fold": math.ceil(5 * i / len(rows))}
        for rows in strata
        for i, row in enumerate(rows, start=1)
    ]
    expected = []
    for fold, test in group_by(rows_with_fold, "fold").items():
        train = [row for row in rows_with_fold if row["fold"] != fold]
        expected.append(
            (
                fold,
                len(test),
                len(filter_known_keys(test, train)),
                Model(train).rmse(filter_known_keys(test, train)),
            )
        )
    check(selection.cross_validate_folds, expected)


def test_learning_curve(check, history, probe):
    strata = stratify(history, "curve").values()
    expected = []
    for percent in (10, 25, 50, 100):
        sample = [
            row
            for rows in strata
            for row in rows[: math.ceil(len(rows) * percent / 100)]
        ]
        expected.append(
            (
                percent,
                len(sample),
                len(filter_known_keys(probe, sample)),
                Model(sample).rmse(probe),
            )
        )
    check(selection.learning_curve, expected)


def test_backtest(check, history):
    rows_by_year = group_by(
        ({**row, "year": row["month"].year} for row in history if row["month"]), "year"
    )
    expected = []
    for year in sorted(rows_by_year)[1:]:
        test = rows_by_year[year]
        train = [
            row
            for train_year in rows_by_year
            if train_year < year
            for row in rows_by_year[train_year]
        ]
        expected.append(
            (
                year,
                len(train),
                len(test),
                len(filter_known_keys(test, train)),
                Model(train).rmse(test),
            )
        )
    check(selection.backtest_by_year, expected)


def test_joint_grid(check, history, scored):
    grid = product([0, 2.5, 5, 7.5, 10], repeat=3)
    errors = {
        penalties: Model(history, dict(zip(DEFAULT_PENALTIES, penalties))).rmse(scored)
        for penalties in grid
    }
    check(
        selection.tune_joint_grid,
        [
            (*penalties, error, error == min(errors.values()))
            for penalties, error in errors.items()
        ],
    )


def test_effect_orders(check, history, scored):
    orders = [
        order for length in (1, 2, 3) for order in permutations(EFFECT_KEYS, length)
    ]
    models = {
        ">".join(order): Model(
            history,
            {EFFECT_KEYS[name]: DEFAULT_PENALTIES[EFFECT_KEYS[name]] for name in order},
        )
        for order in orders
    }
    check(
        selection.compare_effect_orders,
        [(name, len(scored), model.rmse(scored)) for name, model in models.items()],
    )


def test_added_effects(check, history, probe):
    genre_count_penalty = {"genre_count": 0}
    month_penalty = {"month": 0}
    variants = {
        "base": DEFAULT_PENALTIES,
        "month": DEFAULT_PENALTIES | month_penalty,
        "genre_count": genre_count_penalty | DEFAULT_PENALTIES,
        "both": genre_count_penalty | DEFAULT_PENALTIES | month_penalty,
    }
    errors = [
        (name, len(probe), Model(history, penalties).rmse(probe))
        for name, penalties in variants.items()
    ]
    check(selection.compare_added_effects, errors)


def test_error_by_support(check, history, model, scored):
    counts = {
        key: Counter(row[key] for row in history) for key in ("movie_id", "user_id")
    }
    unpenalized_model = Model(history, dict.fromkeys(DEFAULT_PENALTIES, 0))

    def get_support_buckets(row):
        return tuple(
            10 ** (len(str(key_counts[row[key]])) - 1)
            for key, key_counts in counts.items()
        )

    groups = group_by(
        ({**row, "bands": get_support_buckets(row)} for row in scored), "bands"
    ).items()
    check(
        diagnostics.error_by_support,
        [
            (*key, len(rows), model.rmse(rows), unpenalized_model.rmse(rows))
            for key, rows in groups
        ],
    )


def test_error_by_genres(check, model, scored):
    groups = group_by(
        ({**row, "miss": abs(row["error"])} for row in scored), "genres"
    ).items()
    errors = [
        (key, len(rows), mean(rows, "error"), mean(rows, "miss"), model.rmse(rows))
        for key, rows in groups
    ]
    check(diagnostics.error_by_genres, errors)


def test_largest_errors(check, scored, movies):
    top_errors = sorted(
        scored, key=lambda row: (-round(abs(row["error"]), 9), row["probe_id"])
    )[:100]
    with_titles = (
        {"title": None, **movies.get(row["movie_id"], {}), **row} for row in top_errors
    )
    columns = [
        "probe_id",
        "user_id",
        "movie_id",
        "title",
        "rating",
        "prediction",
        "error",
    ]
    check(
        diagnostics.largest_errors,
        [
            (rank, *map(row.get, columns))
            for rank, row in enumerate(with_titles, start=1)
        ],
    )


def test_calibration(check, model, scored):
    buckets = group_by(
        (
            {**row, "band": math.floor(2 * round(row["prediction"], 9)) / 2}
            for row in scored
        ),
        "band",
    )
    expected = []
    for bucket, rows in buckets.items():
        clipped_rmse = math.sqrt(
            fmean(
                (row["rating"] - min(max(row["prediction"], 0.5), 5)) ** 2
                for row in rows
            )
        )
        expected.append(
            (
                bucket,
                len(rows),
                mean(rows, "prediction"),
                mean(rows, "rating"),
                model.rmse(rows),
                clipped_rmse,
            )
        )
    check(diagnostics.calibration_table, expected)


def test_user_ranking(check, scored):
    def dcg(rows, sort_key):
        return sum(
            max(row["rating"], 0) / math.log2(i + 2)
            for i, row in enumerate(sorted(rows, key=sort_key)[:10])
        )

    def ndcg(rows):
        ideal_dcg = dcg(rows, lambda row: -row["rating"])
        return (
            dcg(rows, lambda row: (-round(row["prediction"], 9), row["probe_id"]))
            / ideal_dcg
            if ideal_dcg
            else None
        )

    users = [
        (user, rows)
        for user, rows in group_by(scored, "user_id").items()
        if user is not None and len(rows) > 1
    ]
    check(
        diagnostics.evaluate_user_ranking,
        [(user, len(rows), ndcg(rows)) for user, rows in users],
    )
