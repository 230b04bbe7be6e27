"""Stage intermediate results as Parquet in the cluster's shared checkpoint folder.

Staging truncates lineage, so query plans stay small and recovering from a lost executor only requires a re-read. The
size of each result is measured during the write, so that joins can safely decide whether to broadcast it.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from effectframe.functions.sql_text import quoted
from effectframe.session import get_shared_dir
from effectframe.storage.files import ManagedFolder

# By default, Spark keeps a completed step's shuffle files until the next garbage collection, and buffers up to 64 MB of
# wide rows per task, both off-heap and in Python.
LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Per-row and per-field sizes in a join's hash table, excluding variable-length data.
ROW_OVERHEAD_BYTES = 32
FIELD_BYTES = 8

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)
_active_jobs_by_session: WeakKeyDictionary[SparkSession, tuple[int, dict[str, str]]] = (
    WeakKeyDictionary()
)
_settings_lock = threading.Lock()


def _create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    folder = ManagedFolder(
        spark, f"{get_shared_dir(spark)}/effectframe-{uuid.uuid4().hex}"
    )
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return folder


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application or the enclosing ``scratch_scope`` exits."""
    return _create_scratch_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete everything staged inside the block on exit, so that long-running jobs do not fill the disk."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@dataclass(frozen=True, eq=False)
class SizedDataFrame:
    """A DataFrame together with its measured row count and uncompressed size."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    totals: Mapping[str, Any] = field(default_factory=dict)
    folder: ManagedFolder | None = None

    def project(self, *expressions: str) -> SizedDataFrame:
        """Select SQL expressions and update the size. Strings and arrays must not be longer than those they replace."""
        return self.as_frame(self.frame.selectExpr(*expressions))

    def as_frame(self, frame: DataFrame, added_values: int = 0) -> SizedDataFrame:
        """Wrap ``frame``, a projection of these rows, sized for ``added_values`` more numeric array items per row."""
        n_added_fields = len(frame.columns) - len(self.frame.columns) + added_values
        return replace(
            self,
            frame=frame,
            n_bytes=self.n_bytes + self.n_rows * n_added_fields * FIELD_BYTES,
        )

    def release(self) -> None:
        """Delete the staged files early. The DataFrame cannot be read afterwards."""
        if self.folder is not None:
            self.folder.remove()


def row_bytes_sql(schema: StructType) -> str:
    """Return a SQL expression that estimates the uncompressed size of a row in bytes."""
    terms = [f"{ROW_OVERHEAD_BYTES + FIELD_BYTES * len(schema)}L"]
    for column in schema:
        name = quoted(column.name)
        data_type = column.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            terms.append(f"coalesce(array_size({name}), 0) * {FIELD_BYTES}L")
        elif isinstance(data_type, (ArrayType, MapType, StructType)):
            terms.append(
                f"coalesce(octet_length(CAST({name} AS STRING)), 0) * {FIELD_BYTES}L"
            )
    return " + ".join(terms)


def _size_aggregations(frame: DataFrame) -> dict[str, str]:
    return {
        "_n_rows": "count(*)",
        "_n_bytes": f"coalesce(sum({row_bytes_sql(frame.schema)}), 0)",
    }


def measure_size(frame: DataFrame) -> SizedDataFrame:
    """Measure a stored table's row count and size in a single scan, without copying it."""
    n_rows, n_bytes = frame.selectExpr(*_size_aggregations(frame).values()).first()
    return SizedDataFrame(frame, n_rows, n_bytes)


def write_measured(
    frame: DataFrame,
    path: str,
    totals: Mapping[str, str] | None = None,
    without: Sequence[str] = (),
) -> SizedDataFrame:
    """Write ``frame`` to a new folder, and compute its size and the SQL aggregates in ``totals`` in the same job."""
    observation = Observation()
    aggregates = {
        **_size_aggregations(frame.drop(*without) if without else frame),
        **(totals or {}),
    }
    observed_df = frame.observe(
        observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    output_df = observed_df.drop(*without) if without else observed_df
    output_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    metrics = dict(observation.get)
    stored_df = frame.sparkSession.read.schema(output_df.schema).parquet(path)
    return SizedDataFrame(
        stored_df, metrics.pop("_n_rows"), metrics.pop("_n_bytes"), metrics
    )


def stage(
    frame: DataFrame,
    totals: Mapping[str, str] | None = None,
    without: Sequence[str] = (),
) -> SizedDataFrame:
    """Materialize ``frame`` in scratch space, computing the named SQL aggregates in ``totals`` during the write.

    :param without: columns that are needed only for ``totals`` and are not written.
    """
    folder = _create_scratch_folder(frame.sparkSession)
    return replace(
        write_measured(frame, f"{folder.path}/rows", totals, without), folder=folder
    )


def stage_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> SizedDataFrame:
    """Run a multi-step job under ``LOW_FOOTPRINT_SETTINGS``, stage its result and delete its intermediate data."""
    folder = _create_scratch_folder(spark)
    with _low_footprint_settings(spark), scratch_scope():
        return replace(write_measured(compute(), f"{folder.path}/rows"), folder=folder)


@contextmanager
def _low_footprint_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``LOW_FOOTPRINT_SETTINGS``, restoring the originals when the session's last concurrent job exits."""
    with _settings_lock:
        n_jobs, original_settings = _active_jobs_by_session.get(spark) or (
            0,
            {name: spark.conf.get(name) for name in LOW_FOOTPRINT_SETTINGS},
        )
        _active_jobs_by_session[spark] = n_jobs + 1, original_settings
        for name, value in LOW_FOOTPRINT_SETTINGS.items():
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            n_jobs, _ = _active_jobs_by_session.pop(spark)
            if n_jobs > 1:
                _active_jobs_by_session[spark] = n_jobs - 1, original_settings
            else:
                for name, value in original_settings.items():
                    spark.conf.set(name, value)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of numbers, strings and arrays from a single SQL literal."""
    struct = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records_json), ArrayType(struct)))
    )
