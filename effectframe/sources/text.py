"""Read and write headerless UTF-8 text files with one record per line."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from effectframe.functions.records import (
    CATALOG_FIELDS,
    RATING_FIELDS,
    parse_catalog,
    parse_ratings,
)
from effectframe.sources.folders import FolderSnapshot, IncompleteReadError
from effectframe.storage.tables import Commit, VersionedFolder

# Spark decompresses files with these extensions, so they may contain no lines despite a non-zero size.
COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
BYTE_ORDER_MARK_BYTES = 3


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for each line of a file, or of all data files (any name) under a folder.

    A leading byte-order mark is stripped. The CSV reader is avoided because it interprets quotes and drops fields that
    are not in the schema.
    """
    return read_folder_lines(FolderSnapshot(spark, path))


def read_folder_lines(
    folder: FolderSnapshot, names: Collection[str] | None = None
) -> DataFrame:
    """Read the lines of all files in a folder snapshot, or only of those in ``names``."""
    return folder.scan("text", names).withColumnRenamed("value", "line_text")


def check_all_files_read(folder: FolderSnapshot, lines_df: DataFrame) -> None:
    """Raise ``IncompleteReadError`` if ``lines_df`` lacks the ``file_name`` of a listed file known to contain lines."""
    read_names = (
        lines_df.select("file_name").distinct().toArrow()["file_name"].to_pylist()
    )
    expected_names = {
        name
        for name, size in folder.sizes.items()
        if size not in (0, BYTE_ORDER_MARK_BYTES)
    }
    if unread_names := [
        name
        for name in expected_names.difference(read_names)
        if not name.endswith(COMPRESSED_EXTENSIONS)
    ]:
        raise IncompleteReadError(folder.path, unread_names)


def read_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``user::movie::rating::ts`` files into typed columns, with ``ok`` flagging well-formed lines."""
    return parse_ratings(read_lines(spark, path)).select(*RATING_FIELDS, "ok")


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``movie::title::genres`` files into columns, with ``ok`` flagging lines that have a valid ID."""
    return parse_catalog(read_lines(spark, path)).select(*CATALOG_FIELDS, "ok")


def publish_lines(lines_df: DataFrame, path: str, text_col: str = "line_text") -> str:
    """Write the lines as a new version under ``path``, and return the folder that holds its text files."""

    def write(commit: Commit) -> dict[str, str]:
        lines_df.select(text_col).write.text(commit.path)
        return {"format": "text"}

    folder = VersionedFolder(lines_df.sparkSession, path)
    folder.commit(write)
    return folder.current()[-1].path
