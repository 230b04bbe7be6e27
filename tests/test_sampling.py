import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import count, count_if, desc, lit

from effectframe.operators import quantiles, sampling, splits
from effectframe.operators.quantiles import exact_quantiles
from effectframe.operators.sampling import (
    QUARTILES,
    assign_folds,
    assign_nested_samples,
    stratified_sample,
)
from effectframe.operators.splits import (
    SplitRule,
    draw_holdouts,
    split_three_ways,
    split_two_ways,
)
from effectframe.plans.inputs import RATING_SPLIT, RatingTables
from effectframe.storage.scratch import create_local_df
from tests import brute_force
from tests.comparing import assert_rows_equal, get_physical_plan


def create_ratings_df(spark, values):
    return create_local_df(spark, enumerate(values), "rating_id long, rating double")


@pytest.mark.parametrize(
    "values",
    [
        [4.0],
        [1.0, 2.0],
        [-0.0, 0.0, 0.0, 5e-324, -5e-324, 1.0],
        [-1e300, -1.0, -1e-300, 1e-300, 1e300],
        [1.0 + step * 2**-52 for step in range(41)] + [1.01],
        np.random.default_rng(0).normal(1e6, 1, 3001).tolist() + [1e6] * 1500,
    ],
    ids=["one", "two", "zeros", "extreme", "adjacent", "clustered"],
)
def test_quantiles_are_exact(spark, monkeypatch, values):
    monkeypatch.setattr(quantiles, "FINE_BINS", 32)
    actual = exact_quantiles(
        create_ratings_df(spark, [*values, None, math.nan, math.inf]),
        "rating",
        QUARTILES,
    )
    expected = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    assert [q.value for q in actual] == pytest.approx(expected, rel=1e-15, abs=0)
    assert [q.n_at_or_below for q in actual] == [
        sum(value <= q.value for value in values) for q in actual
    ]


@pytest.mark.parametrize(
    ("copies", "sizes", "picked"),
    [
        ({1: 3, 2: 7, 3: 12, 4: 13, 5: 5}, [10, 12, 13, 5], [1, 2, 2, 1]),
        ({1: 8, 2: 1, 5: 1}, [10], [1]),
        ({1: 1, 2: 1, 4: 1, 8: 1}, [1, 1, 1, 1], [1, 1, 1, 1]),
        ({3: 25}, [25], [3]),
        ({3: 30}, [30], [3]),
    ],
)
def test_stratified_sample_merges_equal_quartiles_and_rounds_sizes_up(
    spark, copies, sizes, picked
):
    flagged_df = stratified_sample(
        create_ratings_df(spark, Counter(copies).elements()), "rating", "rating_id"
    )
    assert_rows_equal(
        flagged_df.groupBy("stratum").agg(count("*"), count_if("picked")),
        zip(range(4), sizes, picked),
    )


@pytest.mark.parametrize(
    "deviations", [6.0, 0.01], ids=["usual window", "window too narrow at first"]
)
@pytest.mark.parametrize(
    ("fraction", "seed"), [(0.1, 1), (0.37, 2), (0.0, 1), (1.0, 1)]
)
def test_stratified_sample_selects_first_rows_of_each_shuffled_stratum(
    spark, monkeypatch, deviations, fraction, seed
):
    monkeypatch.setattr(sampling, "WINDOW_DEVIATIONS", deviations)
    values = random.Random(0).choices([0.5, 1, 2, 3, 3.5, 4, 5], k=5000)
    strata = brute_force.stratify(
        [{"rating_id": i, "rating": v} for i, v in enumerate(values)], "sample", seed
    )
    expected = [
        (
            row["rating_id"],
            stratum,
            position < math.ceil(len(stratum_rows) * Fraction(str(fraction))),
        )
        for stratum, stratum_rows in strata.items()
        for position, row in enumerate(stratum_rows)
    ]
    flagged_df = stratified_sample(
        create_ratings_df(spark, values).repartition(7),
        "rating",
        "rating_id",
        fraction,
        seed,
    )
    assert_rows_equal(flagged_df.drop("rating"), expected)


def test_stratified_sample_plan_has_no_shuffle_or_window(spark):
    plan = get_physical_plan(
        stratified_sample(
            spark.range(1000).selectExpr("id", "sqrt(id) AS y"), "y", "id"
        )
    )
    assert "Exchange" not in plan and "Window" not in plan


def test_folds_are_balanced_when_stratum_has_fewer_rows_than_folds(spark):
    folds_df = assign_folds(
        create_ratings_df(spark, [3.0] * 3), "rating", "rating_id", n_folds=5
    )
    assert_rows_equal(folds_df.select("fold"), [(2,), (4,), (5,)])


def test_rejects_invalid_arguments(spark):
    df = create_ratings_df(spark, [1.0])
    with pytest.raises(ValueError, match="between 0 and 1"):
        stratified_sample(df, "rating", "rating_id", fraction=1.5)
    with pytest.raises(ValueError, match="two folds"):
        assign_folds(df, "rating", "rating_id", n_folds=1)
    with pytest.raises(ValueError, match="rising"):
        assign_nested_samples(df, "rating", "rating_id", [0.5, 0.1])
    with pytest.raises(ValueError, match="distinct labels"):
        draw_holdouts(
            df, SplitRule("rating", "rating_id", ("rating",)), ["same", "same"]
        )


def test_holdout_rows_with_unseen_keys_move_to_dev_in_one_pass(
    spark, monkeypatch, either_join
):
    cases = [
        ("kept 1", 1, 10, "A", "dev"),
        ("kept 2", 2, 20, "B", "dev"),
        ("kept 3", 2, 99, None, "dev"),
        ("picked: new combination", 1, 20, "B", "validation"),
        ("picked: new user", 3, 10, "A", "dev"),
        ("picked: the same new user", 3, 20, "B", "dev"),
        ("picked: new movie", 1, 30, "A", "dev"),
        ("picked: new genres", 2, 10, "C", "dev"),
        ("picked: null genres", 1, 99, None, "validation"),
    ]
    monkeypatch.setattr(splits, "draw", lambda *_: ["int(startswith(name, 'kept'))"])
    df = create_local_df(
        spark,
        cases,
        "name string, user long, movie long, genres string, expected string",
    )
    split_df = split_two_ways(
        df.withColumn("y", lit(1.0)),
        SplitRule("y", "name", ("movie", "user", "genres")),
    )
    assert_rows_equal(
        split_df.select("name", "split"), [(case[0], case[-1]) for case in cases]
    )


def test_three_way_split_is_independent_of_partitioning(spark, awkward_dir):
    dev, validation = brute_force.split_holdout(
        brute_force.rated(awkward_dir, "ratings"), "validation"
    )
    train, test = brute_force.split_holdout(dev, "test")
    assert brute_force.filter_known_keys(test + validation, train) == test + validation

    df = (
        RatingTables(spark, awkward_dir)
        .history("rating_id")
        .repartitionByRange(5, desc("user_id"))
    )
    rows_by_split = {"train": train, "test": test, "validation": validation}
    expected = [
        (row["rating_id"], name) for name, rows in rows_by_split.items() for row in rows
    ]
    assert_rows_equal(
        split_three_ways(df, RATING_SPLIT).select("rating_id", "split"), expected
    )


def test_rejects_duplicate_ids_that_would_distort_sample_fraction(spark):
    df = spark.range(1500).selectExpr("id % 7 AS id", "1D AS price")
    with pytest.raises(ValueError, match="id is repeated"):
        stratified_sample(df, "price", "id")
