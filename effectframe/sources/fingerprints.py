"""Content-based fingerprints for deliveries, since a file modified in place may keep its name, size and mtime.

The executors read every byte. Hashes are combined by addition, so a text file of any size is hashed in parallel with
one task per split, and the result does not depend on the split boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    sha2,
    substring,
    xxhash64,
)

from effectframe.shipping import register_pickle_by_value
from effectframe.sources.archives import iter_open_archives, repartition_archives
from effectframe.sources.folders import FolderSnapshot
from effectframe.sources.text import check_all_files_read, read_folder_lines
from effectframe.storage.scratch import stage

register_pickle_by_value(__name__)

LINE_CHECKSUM_COLUMNS = ("n_lines", "hash_sum_1", "hash_sum_2")


class FilesChangedError(OSError):
    """Raised when files change between hashing and loading, which would store their rows under the wrong digest."""

    def __init__(self, *folders: str):
        super().__init__(
            f"Files in {' or '.join(folders)} changed while they were read. Nothing was stored."
        )


def line_checksums(text_col: str = "line_text") -> list[Column]:
    """Return aggregates for the line count and the exact sums of two 64-bit line hashes. All three are additive."""
    hashes = (xxhash64(lit(seed), text_col).cast("decimal(28, 0)") for seed in (1, 2))
    aggregates = count("*"), *(
        coalesce(F.sum(line_hash), lit(0)) for line_hash in hashes
    )
    return [
        aggregate.alias(name)
        for aggregate, name in zip(aggregates, LINE_CHECKSUM_COLUMNS, strict=True)
    ]


def text_file_digests(folder: FolderSnapshot) -> DataFrame:
    """Return ``file_name``, ``digest`` and ``LINE_CHECKSUM_COLUMNS`` for every text file, including empty ones.

    The digest changes if a line is modified, added, duplicated or removed. Like the loaded rows, it is independent of
    line order, line endings and compression.
    """
    checksums_df = stage(
        read_folder_lines(folder).groupBy("file_name").agg(*line_checksums())
    ).frame
    check_all_files_read(folder, checksums_df)
    checksum_cols = (
        coalesce(name, lit(0)).alias(name) for name in LINE_CHECKSUM_COLUMNS
    )
    files_df = (
        folder.listing()
        .join(checksums_df, "file_name", "left")
        .select("file_name", *checksum_cols)
    )
    return files_df.select(
        "file_name",
        sha2(concat_ws(":", *LINE_CHECKSUM_COLUMNS), 256).alias("digest"),
        *LINE_CHECKSUM_COLUMNS,
    )


def stage_and_verify_digests(
    lines_df: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    digests_df: DataFrame,
    *folders: str,
) -> DataFrame:
    """Parse each line into one row and stage it. Raise ``FilesChangedError`` if the lines do not match ``digests_df``.

    Checksums are computed in the same pass as parsing, so there is no second scan and no race between check and load.
    """
    observation = Observation()
    parsed = stage(parse(lines_df.observe(observation, *line_checksums())))
    # Spark may prune an empty scan from the plan, along with its observation.
    actual_checksums = [
        observation.get[name] if parsed.n_rows else 0 for name in LINE_CHECKSUM_COLUMNS
    ]
    if actual_checksums != [
        total or 0
        for total in digests_df.agg(*map(F.sum, LINE_CHECKSUM_COLUMNS)).first()
    ]:
        raise FilesChangedError(*folders)
    return parsed.frame


def archive_digests(archives_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and the SHA-256 ``digest`` of each archive. Accepts the same input as ``read_members``."""
    return repartition_archives(archives_df).mapInArrow(
        _hash_archives, "file_name string, digest string"
    )


def compute_fingerprint(digests_df: DataFrame) -> str:
    """Combine all file names and content digests into one hash that is independent of the delivery's location."""
    file_hash = sha2(concat("digest", "file_name"), 256)
    hash_chunks = (
        conv(substring(file_hash, 1 + 16 * i, 16), 16, 10).cast("decimal(28, 0)")
        for i in range(4)
    )
    totals = digests_df.agg(count("*"), *map(F.sum, hash_chunks)).first()
    return hashlib.sha256(":".join(map(str, totals)).encode()).hexdigest()


def _hash_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive, file in iter_open_archives(batches):
        digest = hashlib.file_digest(file, "sha256").hexdigest()
        yield pa.record_batch({"file_name": [archive["file_name"]], "digest": [digest]})
