"""Read lines from selected members of zip archives.

Extraction tasks only decompress and decode. They emit blocks of complete lines, which are shuffled before being split
and parsed, so a very large archive occupies a single core only for as long as it takes to decompress.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    posexplode_outer,
    regexp_extract,
    split,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from effectframe.operators.joins import shuffle_partitions
from effectframe.shipping import register_pickle_by_value
from effectframe.sources.direct import FileSystemCache, resolve_direct_uri, list_files
from effectframe.sources.folders import FolderSnapshot
from effectframe.storage.scratch import create_local_df

register_pickle_by_value(__name__)

# File names of the ratings and catalog members in an export archive.
RATINGS_MEMBER = "ratings.dat"
CATALOG_MEMBER = "movies.dat"

BLOCK_CHARACTERS = 1 << 20

_BLOCK_SCHEMA = "archive_id long, file_name string, member_name string, first_line long, text string, reason string"

# Exceptions that zipfile raises for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class ArchiveFolder:
    """A directory of zip archives on any storage that the session can read.

    The read path depends on the file system. If ``resolve_direct_uri`` returns a URI, tasks stream files of any size.
    Otherwise Spark loads each file into memory and fails on any above ``spark.sql.sources.binaryFile.maxLength``.

    :param numbered: parse the archive ID from the file name prefix, as in ``17_export.zip`` or ``17.zip``, instead of
        hashing the relative path. File names with a missing or duplicate number are rejected.
    """

    def __init__(self, spark: SparkSession, path: str, numbered: bool = False):
        self.spark = spark
        self.path = path
        self._direct = resolve_direct_uri(spark, path)
        numeric_prefix = regexp_extract(
            "file_name", r"(?:^|/)(-?[0-9]+)(_[^/]*|\.zip)\z", 1
        ).try_cast("long")
        self._archive_id = (
            numeric_prefix if numbered else xxhash64("file_name")
        ).alias("archive_id")
        self._last_listed = FolderSnapshot(spark, path)

    def list(self) -> DataFrame:
        """Return ``archive_id``, ``file_name`` and ``size`` for each file currently in the directory."""
        self._last_listed = FolderSnapshot(self.spark, self.path)
        files_df = (
            list_files(self.spark, self._direct)
            if self._direct
            else self._last_listed.listing()
        )
        archives_df = files_df.select(self._archive_id, "file_name", "size")
        validate_archive_ids(archives_df)
        return archives_df

    def open(self, listed: DataFrame) -> DataFrame:
        """Convert rows returned by ``list`` to the input schema of ``read_members``."""
        if self._direct:
            return listed.select(
                "archive_id", "file_name", lit(self._direct).alias("folder")
            )
        snapshot = self._last_listed
        file_names = listed.select("file_name").toArrow()["file_name"].to_pylist()
        contents_df = snapshot.scan("binaryFile", file_names).select(
            "file_name", "content"
        )
        empty_files = [(name, b"") for name in file_names if not snapshot.sizes[name]]
        all_files_df = create_local_df(
            self.spark, empty_files, "file_name string, zip_bytes binary"
        ).union(contents_df)
        return all_files_df.select(self._archive_id, "*")


def read_archive_folder(
    spark: SparkSession, folder: str, numbered: bool = False
) -> DataFrame:
    """Return all files of an ``ArchiveFolder`` as input for ``read_members``."""
    archive_folder = ArchiveFolder(spark, folder, numbered)
    return archive_folder.open(archive_folder.list())


def validate_archive_ids(archives_df: DataFrame) -> None:
    """Raise ``ValueError`` on a null or duplicate archive ID, since lines could not be traced to their archive."""
    names_by_id_df = archives_df.groupBy("archive_id").agg(
        F.min("file_name").alias("one"), F.max("file_name").alias("other")
    )
    if invalid_row := names_by_id_df.where(
        "archive_id IS NULL OR one != other"
    ).first():
        raise ValueError(
            f"Every archive needs an id of its own, unlike {sorted({invalid_row.one, invalid_row.other})}."
        )


def read_members(
    archives_df: DataFrame, names: Sequence[str] = (RATINGS_MEMBER, CATALOG_MEMBER)
) -> DataFrame:
    """Return ``archive_id, file_name, member_name, line_no, line_text, reason`` for members with these base ``names``.

    Each input row is an archive, either from ``read_archive_folder`` or with its content in a ``zip_bytes`` column.
    Lines end at LF, CRLF or CR, and invalid UTF-8 is replaced with U+FFFD. Reads are all-or-nothing: if an archive
    cannot be opened or a requested member is corrupt, it yields a single row with a ``reason`` and no line.
    """
    member_names = frozenset(names)
    block_characters = BLOCK_CHARACTERS
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))
    partitioned_df = repartition_archives(archives_df)
    blocks_df = partitioned_df.mapInArrow(
        lambda batches: _extract_members(
            batches, schema, member_names, block_characters
        ),
        _BLOCK_SCHEMA,
    )
    lines_df = blocks_df.repartition("archive_id", "member_name", "first_line").select(
        "*", posexplode_outer(split("text", "\n")).alias("offset", "line_text")
    )
    line_no = (col("first_line") + col("offset")).alias("line_no")
    return lines_df.select(
        "archive_id", "file_name", "member_name", line_no, "line_text", "reason"
    )


def is_member(name: str) -> Column:
    """Return a predicate matching ``read_members`` rows that come from a member with this base name."""
    return substring_index("member_name", "/", -1) == name


def repartition_archives(archives_df: DataFrame) -> DataFrame:
    """Select the columns that ``iter_open_archives`` needs, repartitioning file listings across the cluster."""
    if "zip_bytes" in archives_df.columns:
        return archives_df.select("archive_id", "file_name", "zip_bytes")
    # A file listing is small, so Spark would otherwise assign all its files to a single task.
    n_partitions = shuffle_partitions(archives_df.sparkSession)
    return archives_df.select("archive_id", "file_name", "folder").repartition(
        n_partitions, "archive_id"
    )


def iter_open_archives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, BinaryIO]]:
    """Yield each archive's row and open file within a task. The file is closed when the iterator advances."""
    file_systems = FileSystemCache()
    for batch in batches:
        for row_index in range(batch.num_rows):
            (archive,) = batch.slice(row_index, 1).to_pylist()
            if "folder" in archive:
                file = file_systems.open(archive["folder"], archive["file_name"])
            else:
                file = io.BytesIO(archive["zip_bytes"] or b"")
            with file:
                yield archive, file


def _extract_members(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    names: frozenset[str],
    block_characters: int,
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for archive, file in iter_open_archives(batches):
        for block in _blocks(file, names, block_characters):
            buffer.append(
                {
                    "archive_id": archive["archive_id"],
                    "file_name": archive["file_name"],
                    **block,
                }
            )
            buffer_size += len(block.get("text") or block.get("reason") or " ")
            if buffer_size >= block_characters:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _blocks(
    file: BinaryIO, names: frozenset[str], block_characters: int
) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(file)
        # Deduplicate members by full name, keeping the last entry.
        members = {
            info.filename: info
            for info in archive.infolist()
            if info.filename.rpartition("/")[2] in names
        }
        # The CRC is only verified at the end of a member, so read them all once before emitting any lines.
        for info in members.values():
            with archive.open(info) as member:
                while member.read(block_characters):
                    pass
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"reason": f"unreadable archive: {str(error) or type(error).__name__}"}
        return
    for name, info in members.items():
        with io.TextIOWrapper(
            archive.open(info), encoding="utf-8", errors="replace"
        ) as member:
            first_line = 1
            while block := member.read(block_characters):
                if not block.endswith("\n"):
                    block += member.readline()
                yield {
                    "member_name": name,
                    "first_line": first_line,
                    "text": block.removesuffix("\n"),
                }
                first_line += block.count("\n")
