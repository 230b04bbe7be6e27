"""PCA whitening: rotate and scale embeddings so that their leading components have identity covariance.

Vectors are quantized to an integer grid so that sums are exact. The covariance is computed from sums of squares alone,
using the polarization identity:

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

In floating point this would suffer from catastrophic cancellation. Instead, tasks square centred integers and Spark
sums them without rounding, so the matrix is accurate to the last bit regardless of the partitioning or the vectors'
distance from the origin. Only that matrix is collected to the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    transform,
)

from effectframe.functions.features import with_columns_computed_once
from effectframe.llm.columns import PassthroughColumns, named
from effectframe.shipping import register_pickle_by_value
from effectframe.storage.scratch import create_local_df, stage
from effectframe.storage.tables import Commit, VersionedFolder

register_pickle_by_value(__name__)

# Limits the size of the covariance matrix on the driver and of the projection sent to every task.
MAX_DIMENSIONS = 4096

# Clipping limit in grid steps from zero, chosen so that the sum of two centred values fits in 64 bits.
GRID_LIMIT = float(1 << 60)

# For values below NARROW_BOUND, the total of ROWS_AT_ONCE squared pairwise sums fits in 64 bits. Other rows use
# arbitrary-precision integers.
ROWS_AT_ONCE = 1 << 11
NARROW_BOUND = 1 << 24

# Big integers are split into limbs of this many bits, which Spark can sum over billions of tasks without overflow.
_LIMB_BITS = 31

_MATRICES_SCHEMA = "dimension int, covariance array<double>, components array<double>"


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantization parameters that map a value c to the integer ``floor(scale * c) + zero``."""

    scale: float = 2.0**16
    zero: int = 0


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A whitening transform fitted on ``n`` distinct quantized vectors with per-dimension totals ``sums``.

    Each column of ``components`` is a unit eigenvector of ``covariance`` whose largest-magnitude entry is positive.
    Columns are ordered by descending ``eigenvalues``. ``identity_error`` is the measured maximum absolute difference
    between the covariance of the whitened training vectors and the identity matrix.
    """

    grid: QuantizationGrid
    n: int
    sums: tuple[int, ...]
    covariance: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / np.trace(self.covariance)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``, so that later vectors can be projected into the same space."""

        def write(commit: Commit) -> dict[str, Any]:
            rows = zip(
                range(len(self.sums)), self.covariance, self.components, strict=True
            )
            create_local_df(spark, rows, _MATRICES_SCHEMA).write.parquet(commit.path)
            metadata = {
                name: getattr(self, name) for name in ("n", "sums", "identity_error")
            }
            return {
                **metadata,
                "grid": asdict(self.grid),
                "eigenvalues": self.eigenvalues.tolist(),
            }

        VersionedFolder(spark, path).commit(write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load the latest model saved under ``path``. The round trip is bit-exact."""
        folder = VersionedFolder(spark, path)
        commit = folder.current()[-1]
        metadata = folder.manifest(commit)
        table = (
            spark.read.schema(_MATRICES_SCHEMA)
            .parquet(commit.path)
            .toArrow()
            .sort_by("dimension")
        )
        grid = QuantizationGrid(**metadata["grid"])
        sums = tuple(metadata["sums"])
        eigenvalues = np.array(metadata["eigenvalues"])

        def read_matrix(name: str, n_columns: int) -> np.ndarray:
            return (
                table[name]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(sums), n_columns)
            )

        covariance = read_matrix("covariance", len(sums))
        components = read_matrix("components", len(eigenvalues))
        return cls(
            grid,
            metadata["n"],
            sums,
            covariance,
            eigenvalues,
            components,
            metadata["identity_error"],
        )


def fit_whitening(
    embeddings: DataFrame,
    n_components: int,
    grid: QuantizationGrid = QuantizationGrid(),
    vector_column: str = "embedding",
) -> WhiteningModel:
    """Fit a whitening model on the distinct quantized vectors, so that duplicates do not bias the result.

    Vectors that are null or contain a null or non-finite entry are dropped. Shorter vectors are zero-padded, and values
    are clipped to the grid limits. Zero-variance directions cannot be whitened, so the model may have fewer than
    ``n_components`` components, and has none if there are fewer than two distinct vectors. Repeated eigenvalues get an
    arbitrary but deterministic orthonormal basis of their eigenspace.
    """
    vectors = _filter_finite_vectors(
        embeddings.select(named(vector_column).alias("vector"))
    )
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    if width > MAX_DIMENSIONS:
        raise ValueError(
            f"A vector has {width} dimensions, more than the {MAX_DIMENSIONS} that can be whitened."
        )
    distinct = stage(vectors.select(_quantize(grid, width).alias("x")).distinct())
    n, sums = distinct.n_rows, _sums(distinct.frame)
    covariance = _compute_covariance(distinct.frame, n, sums)

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    tolerance = eigenvalues.max(initial=0) * width * np.finfo(float).eps
    top_idx = np.flatnonzero(eigenvalues > tolerance)[::-1][:n_components]
    signs = np.array(
        [np.sign(vector[np.abs(vector).argmax()]) for vector in eigenvectors.T[top_idx]]
    )
    model = WhiteningModel(
        grid,
        n,
        sums,
        covariance,
        eigenvalues[top_idx],
        eigenvectors[:, top_idx] * signs,
    )
    model = replace(model, identity_error=_identity_error(distinct.frame, model))
    distinct.release()
    return model


def whiten(
    embeddings: DataFrame, model: WhiteningModel, vector_column: str = "embedding"
) -> DataFrame:
    """Return the rows that have a valid vector, with its ``whitened`` components added. Requires no shuffle.

    Also adds ``deviation``, an exact outlier score equal to n squared times the squared distance of the quantized
    vector from the mean, or null on 64-bit overflow. Vectors are zero-padded or truncated to the fitted length.
    Duplicate rows are preserved, empty input produces empty output, and existing columns with the same names as the
    added ones are replaced.
    """
    passthrough = PassthroughColumns(embeddings, vector=named(vector_column))
    projection = _Projection(model)

    @arrow_udf("struct<whitened: array<double>, deviation: long>")
    def project(vectors: pa.Array) -> pa.Array:
        centred = _center_vectors(vectors, projection.centre)
        whitened = projection.whitened(centred)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * whitened.shape[1]
        columns = pa.ListArray.from_arrays(
            offsets, whitened.ravel()
        ), projection.deviations(centred)
        return pa.StructArray.from_arrays(columns, ["whitened", "deviation"])

    projected = with_columns_computed_once(
        _filter_finite_vectors(passthrough.frame),
        result=project(_quantize(model.grid, len(model.sums))),
    )
    return passthrough.restore(
        projected.select("*", "result.*"), "whitened", "deviation"
    )


class _Projection:
    """The model parameters that tasks need. The mean is stored as the integer ``centre`` plus ``rest`` / n."""

    def __init__(self, model: WhiteningModel):
        self.n = model.n
        self.matrix = model.components / np.sqrt(model.eigenvalues)
        self.centre, self.rest = _mean(model.n, model.sums)

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred - self.rest / max(self.n, 1)) @ self.matrix

    def deviations(self, centred: np.ndarray) -> pa.Array:
        # Unsigned arithmetic wraps around, so the result is exact wherever the float estimate rules out overflow.
        estimate = np.square(centred * float(self.n) - self.rest).sum(axis=1)
        exact = (
            np.square((centred * self.n - self.rest).view(np.uint64))
            .sum(axis=1)
            .view(np.int64)
        )
        return pa.array(exact, mask=(estimate > 1.5 * 2**63) | (exact < 0))


def _filter_finite_vectors(df: DataFrame) -> DataFrame:
    return df.filter("forall(vector, entry -> abs(double(entry)) < double('Infinity'))")


def _quantize(grid: QuantizationGrid, width: int) -> Column:
    def quantize_entry(entry: Column) -> Column:
        clipped = least(
            greatest(entry.cast("double") * float(grid.scale), lit(-GRID_LIMIT)),
            lit(GRID_LIMIT),
        )
        return floor(clipped) + grid.zero

    padding = array_repeat(lit(grid.zero).cast("long"), width - F.size("vector"))
    return concat(transform(F.slice("vector", 1, width), quantize_entry), padding)


def _sums(vectors: DataFrame) -> tuple[int, ...]:
    entries = vectors.select(posexplode("x").alias("dimension", "entry"))
    totals = entries.groupBy("dimension").agg(
        F.sum(col("entry").cast("decimal(28, 0)"))
    )
    return tuple(int(total) for _, total in sorted(totals.collect()))


def _mean(n: int, sums: tuple[int, ...]) -> np.ndarray:
    """Return the mean as the integer quotients and remainders of ``sums`` divided by ``n``."""
    return np.array([divmod(total, n) for total in sums], np.int64).reshape(-1, 2).T


def _center_vectors(vectors: pa.Array, centre: np.ndarray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), len(centre)) - centre


def _compute_covariance(
    vectors: DataFrame, n: int, sums: tuple[int, ...]
) -> np.ndarray:
    centre, remainder = _mean(n, sums)
    row_idx, col_idx = np.triu_indices(len(sums))
    limbs = vectors.mapInArrow(
        lambda batches: _sum_partition_squares(batches, centre),
        "pair long, limb long, value long",
    )
    totals = limbs.groupBy("pair", "limb").agg(F.sum("value")).toArrow()
    pair, limb, value = (column.to_numpy() for column in totals.columns)
    sums_of_squares = np.zeros(len(row_idx), object)
    np.add.at(
        sums_of_squares,
        pair,
        value.astype(object) << (_LIMB_BITS * limb).astype(object),
    )

    # The centre is the floor of the mean, so correct for it using the remainders. Variances are scaled by n squared.
    is_diagonal = row_idx == col_idx
    variances = (
        n * sums_of_squares
        - (remainder[row_idx] + remainder[col_idx] * ~is_diagonal).astype(object) ** 2
    )
    diagonal = variances[is_diagonal]
    doubled_covariance = np.where(
        is_diagonal, 2 * variances, variances - diagonal[row_idx] - diagonal[col_idx]
    )
    covariance = np.zeros((len(sums), len(sums)))
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = doubled_covariance / (
        2 * n * n
    )
    return covariance


def _sum_partition_squares(
    batches: Iterator[pa.RecordBatch], centre: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Accumulate ``_compute_squared_sums`` over a partition and yield the totals split into limbs."""
    totals = np.zeros(len(centre) * (len(centre) + 1) // 2, object)
    for batch in batches:
        for start in range(0, batch.num_rows if len(centre) else 0, ROWS_AT_ONCE):
            centred = _center_vectors(batch["x"][start : start + ROWS_AT_ONCE], centre)
            fits_int64 = (np.abs(centred) < NARROW_BOUND).all(axis=1)
            totals += _compute_squared_sums(centred[fits_int64]).astype(object)
            if not fits_int64.all():
                totals += _compute_squared_sums(centred[~fits_int64].astype(object))
    for limb in itertools.takewhile(lambda _: totals.any(), itertools.count()):
        pairs = np.flatnonzero(totals)
        values = (totals[pairs] % (1 << _LIMB_BITS)).astype(np.int64)
        yield pa.record_batch(
            [pairs, np.full(len(pairs), limb), values], ["pair", "limb", "value"]
        )
        totals >>= _LIMB_BITS


def _compute_squared_sums(centred: np.ndarray) -> np.ndarray:
    """Return, for each dimension i, the sum of ``x[i] ** 2`` followed by the sums of ``(x[i] + x[j]) ** 2`` for j > i."""
    dimensions = np.ascontiguousarray(centred.T)
    totals = []
    for i, dimension in enumerate(dimensions):
        pair_sums = dimensions[i:] + dimension
        pair_sums[0] = dimension
        totals.append(np.square(pair_sums, out=pair_sums).sum(axis=1))
    return np.concatenate(totals)


def _identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    projection = _Projection(model)
    size = len(model.eigenvalues) + 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            # Prepend a column of ones so that the first row of the Gram matrix holds the count and the sums.
            augmented = np.insert(
                projection.whitened(_center_vectors(batch["x"], projection.centre)),
                0,
                1,
                axis=1,
            )
            gram += augmented.T @ augmented
        yield pa.record_batch([np.arange(gram.size), gram.ravel()], ["cell", "total"])

    if size == 1:
        return 0.0
    cells = (
        vectors.mapInArrow(compute_moments, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    moments = cells.sort_by("cell").column(1).to_numpy().reshape(size, size) / model.n
    return float(
        np.abs(
            moments[1:, 1:]
            - np.outer(moments[0, 1:], moments[0, 1:])
            - np.eye(size - 1)
        ).max()
    )
