"""List and stream input files on the executors, for file systems that PyArrow can access the same way as Spark.

Spark's built-in readers list files on a single machine and can only load a binary file in full. PyArrow has neither
limitation, but it does not use the session's credentials or endpoints, so it is disabled for object stores by default.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from effectframe.shipping import register_pickle_by_value
from effectframe.sources.folders import METADATA_FILE_PATTERN
from effectframe.storage.files import Location
from effectframe.storage.scratch import create_local_df, stage

register_pickle_by_value(__name__)

READ_BUFFER_BYTES = 1 << 20

DIRECT_SCHEMES_CONF_KEY = "spark.effectframe.directSchemes"
DIRECT_SCHEMES = "file,hdfs"


def resolve_direct_uri(spark: SparkSession, folder: str) -> str | None:
    """Return a directory's PyArrow URI, or None if only Spark's readers should open it. Resolves mount tables."""
    location = Location(spark, folder)
    if not location.is_folder():
        raise NotADirectoryError(folder)
    allowed_schemes = spark.conf.get(DIRECT_SCHEMES_CONF_KEY, DIRECT_SCHEMES).split(",")
    resolved_uri = location.resolved_uri()
    if (
        location.uri().partition(":")[0] not in (*allowed_schemes, "viewfs")
        or resolved_uri.partition(":")[0] not in allowed_schemes
    ):
        return None
    # Map Hadoop's s3a and s3n schemes to PyArrow's s3.
    root_uri = re.sub(r"^s3[an]:", "s3:", resolved_uri)
    try:
        file_system, root_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        return (
            root_uri
            if file_system.get_file_info(root_path).type
            == pyarrow.fs.FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException):
        return None


def list_files(spark: SparkSession, root_uri: str) -> DataFrame:
    """List the relative ``file_name`` and ``size`` of all data files under a ``resolve_direct_uri`` URI, breadth-first."""
    level_dfs = []
    pending_dirs_df = create_local_df(spark, [("",)], "file_name string")
    n_pending = 1
    while n_pending:
        entries_df = pending_dirs_df.mapInArrow(
            lambda batches: _entries(batches, root_uri), "file_name string, size long"
        )
        level = stage(entries_df, {"n_folders": "count_if(size IS NULL)"})
        level_dfs.append(level.frame)
        n_pending = level.totals["n_folders"]
        pending_dirs_df = level.frame.filter("size IS NULL").repartition(
            spark.sparkContext.defaultParallelism, "file_name"
        )
    return reduce(DataFrame.union, level_dfs).filter(
        isnotnull("size") & ~col("file_name").rlike(METADATA_FILE_PATTERN)
    )


def _entries(
    batches: Iterator[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """Yield the immediate children of the given subdirectories of ``root_uri``. Directories have a null size."""
    file_system, root_path = pyarrow.fs.FileSystem.from_uri(root_uri)
    for batch in batches:
        for parent in batch["file_name"].to_pylist():
            children = file_system.get_file_info(
                pyarrow.fs.FileSelector(f"{root_path}/{parent}".rstrip("/"))
            )
            names = pa.array(
                [f"{parent}/{entry.base_name}".lstrip("/") for entry in children],
                pa.string(),
            )
            yield pa.record_batch(
                {
                    "file_name": names,
                    "size": pa.array([entry.size for entry in children], pa.int64()),
                }
            )


class FileSystemCache:
    """Opens files within a task, caching one file system connection per directory."""

    def __init__(self) -> None:
        self._connected: dict[str, tuple[pyarrow.fs.FileSystem, str]] = {}

    def open(self, folder: str, file_name: str) -> BinaryIO:
        if folder not in self._connected:
            self._connected[folder] = pyarrow.fs.FileSystem.from_uri(folder)
        file_system, root_path = self._connected[folder]
        return io.BufferedReader(
            _RemoteFile(file_system.open_input_file(f"{root_path}/{file_name}")),
            READ_BUFFER_BYTES,
        )


class StorageReadError(Exception):
    """Raised when storage fails during a read, so the task is retried instead of treating the file as corrupt."""


class _RemoteFile(io.RawIOBase):
    """A seekable remote file that raises ``StorageReadError`` to distinguish read failures from corrupt content."""

    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except pa.ArrowInvalid as error:
            # zipfile seeks before the start of short files and expects an OSError when it does.
            raise OSError(str(error)) from error

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageReadError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()
