import math

import numpy as np
import pytest

from effectframe.llm import jobs, whitening
from effectframe.llm.whitening import (
    QuantizationGrid,
    WhiteningModel,
    fit_whitening,
    whiten,
)
from effectframe.storage.scratch import create_local_df
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    with_colliding_columns,
    write_table,
)

SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 0.0], [0.0, -math.inf]]


def exact_covariance(vectors):
    """Compute the population covariance with exact integer arithmetic, rounding only once at the end."""
    n = len(vectors)
    centered = n * np.array(vectors, object) - np.array(vectors, object).sum(axis=0)
    return (centered.T @ centered / n**3).astype(float)


@pytest.mark.parametrize("spread", [10, 2**24, 2**52], ids=["narrow", "mixed", "wide"])
def test_covariance_is_bit_exact(spark, monkeypatch, spread):
    monkeypatch.setattr(whitening, "ROWS_AT_ONCE", 16)
    vectors = np.unique(
        np.random.default_rng(1).integers(-1.1 * spread, 1.1 * spread, (150, 5))
        + 2**50,
        axis=0,
    )
    df = create_local_df(
        spark, enumerate(vectors.astype(float).tolist()), SCHEMA
    ).repartition(3)
    model = fit_whitening(df, 5, QuantizationGrid(scale=1))
    assert np.array_equal(model.covariance, exact_covariance(vectors.tolist()))
    assert model.identity_error < 1e-12


def test_job_matches_in_memory_eigendecomposition(spark, sample_dir, tmp_path):
    valid_vectors = [
        row["embedding"] for row in brute_force.table(sample_dir, "embeddings")
    ]
    valid_vectors += [valid_vectors[0]] * 200
    write_table(
        tmp_path,
        "embeddings",
        with_colliding_columns(
            create_local_df(
                spark, enumerate(valid_vectors + INVALID_EMBEDDINGS), SCHEMA
            )
        ),
    )

    quantized = np.array(
        [
            [math.floor(64 * entry) + 1_000_000 for entry in vector]
            for vector in valid_vectors
        ]
    )
    distinct = np.unique(quantized, axis=0)
    n = len(distinct)
    sums = distinct.sum(axis=0)
    covariance = exact_covariance(distinct.tolist())
    expected, (eigenvalues, eigenvectors) = [], np.linalg.eigh(covariance)
    for component in range(1, 17):
        eigenvalue = eigenvalues[-component]
        eigenvector = eigenvectors[:, -component]
        eigenvector = eigenvector * np.sign(max(eigenvector, key=abs))
        for vec_id, x in enumerate(quantized):
            metrics = (
                (x - sums / n) @ eigenvector / math.sqrt(eigenvalue),
                eigenvalue / covariance.trace(),
                0.0,
            )
            expected.append(
                (vec_id, component, n, ((n * x - sums) ** 2).sum(), *metrics)
            )
    assert_rows_equal(jobs.whiten_embeddings(spark, str(tmp_path)), expected)


def test_drops_zero_variance_components_and_pads_short_vectors(spark):
    # The four distinct vectors form a square, so the two nonzero eigenvalues are equal.
    vectors = [[1.0], [1.0, 0.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]
    df = with_colliding_columns(
        create_local_df(spark, enumerate(vectors + INVALID_EMBEDDINGS), SCHEMA)
    )
    model = fit_whitening(df, 16)
    assert (model.n, model.explained.tolist()) == (4, [0.5, 0.5])
    result = sorted(whiten(df, model).collect())
    assert len(result) == 5 and result[0].whitened == result[1].whitened
    assert np.cov(
        [row.whitened for row in result[1:]], rowvar=False, bias=True
    ) == pytest.approx(np.eye(2))
    assert_colliding_columns_preserved(result)


def test_deviation_is_null_on_int64_overflow(spark):
    model = fit_whitening(
        create_local_df(spark, [(1, [0.0])], SCHEMA), 1, QuantizationGrid(scale=1)
    )
    max_safe_value = math.isqrt(2**63)
    df = create_local_df(
        spark,
        enumerate(
            [[-max_safe_value], [max_safe_value + 1], [2.0**32], [1e300], [3, 9]]
        ),
        SCHEMA,
    )
    assert_rows_equal(
        whiten(df, model).select("vec_id", "deviation"),
        enumerate([max_safe_value**2, None, None, None, 9]),
    )


@pytest.mark.parametrize(
    "vectors",
    [[], INVALID_EMBEDDINGS, [[]], [[1.0, 2.0]] * 3],
    ids=["none", "unusable", "empty", "equal"],
)
def test_returns_no_components_for_fewer_than_two_distinct_vectors(
    spark, tmp_path, vectors
):
    write_table(
        tmp_path, "embeddings", create_local_df(spark, enumerate(vectors), SCHEMA)
    )
    assert jobs.whiten_embeddings(spark, str(tmp_path)).collect() == []


def test_rejects_covariance_matrix_too_large_for_driver(spark):
    with pytest.raises(ValueError, match="dimensions"):
        fit_whitening(
            create_local_df(
                spark, [(1, [0.0] * (whitening.MAX_DIMENSIONS + 1))], SCHEMA
            ),
            1,
        )


@pytest.mark.parametrize("n_vectors", [0, 1, 30])
def test_reloaded_model_matches_original_on_new_vectors(spark, tmp_path, n_vectors):
    vectors = np.random.default_rng(2).normal(size=(40, 5)).tolist()
    fitted = fit_whitening(
        create_local_df(spark, enumerate(vectors[:n_vectors]), SCHEMA),
        3,
        QuantizationGrid(zero=2**60),
    )
    fitted.save(spark, str(tmp_path))
    loaded = WhiteningModel.load(spark, str(tmp_path))
    np.testing.assert_equal(vars(loaded), vars(fitted))
    holdout_df = create_local_df(spark, enumerate(vectors[30:]), SCHEMA)
    results = (
        [row.whitened for row in sorted(whiten(holdout_df, model).collect())]
        for model in (loaded, fitted)
    )
    np.testing.assert_allclose(*results, atol=1e-12)
