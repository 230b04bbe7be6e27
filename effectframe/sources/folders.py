"""Read input files with arbitrary names through the session's file systems, without silently skipping any.

Spark's readers silently ignore some files, such as those whose names start with '_' or '.'. Each folder is therefore
listed separately, and the listing is compared with the files visible to the reader. Ignored files are aliased in a
Hadoop ViewFs mount table that exists only in that reader's options. Nothing is copied or renamed, and aliased files are
split, decompressed and read on the executors as usual. As in any Spark scan, the driver holds the file names.
"""

from __future__ import annotations

import itertools
import re
import threading
from collections.abc import Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property, partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    replace,
    split,
    substr,
    substring_index,
    url_decode,
    when,
)

from effectframe.storage.files import LISTING_THREADS, Location
from effectframe.storage.scratch import create_local_df

# Non-data files written by Hadoop, Spark, file managers and this library: markers, checksums and partial copies.
METADATA_FILE_PATTERN = (
    r"(^|/)(_SUCCESS|_manifest\.json|\.DS_Store|\.[^/]+\.crc|[^/]+\._COPYING_|[^/]+_\$folder\$)$"
    r"|(^|/)(_temporary|_spark_metadata|\.spark-staging-[^/]+)/"
)

# Keep mount tables small, because a task initializes one for every file it opens.
FILES_PER_MOUNT_TABLE = 500

_READER_OPTIONS = {
    # Fail on missing or corrupt files regardless of the session config.
    "ignoreMissingFiles": "false",
    "ignoreCorruptFiles": "false",
    # Hadoop's checksummed local file system cannot open manually edited files or names that contain a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_MOUNT_TABLE = "effectframe"
_MOUNT_OPTIONS = {
    # Do not cache the mount table, and reuse the session's connections to the underlying storage.
    "fs.viewfs.impl.disable.cache": "true",
    "fs.viewfs.enable.inner.cache": "false",
    # List the links under the mount table root as regular files.
    "fs.viewfs.mount.links.as.symlinks": "false",
}

_LOCALITY_CONF_KEY = "spark.sql.sources.ignoreDataLocality"
_LISTING_PARALLELISM_CONF_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_conf_lock = threading.Lock()


class IncompleteReadError(OSError):
    """Raised when the reader misses some of the listed files, which would make the result incomplete."""

    def __init__(self, folder: str, names: Iterable[str]):
        self.names = sorted(names)
        super().__init__(
            f"{len(self.names)} files in {folder} went unread, the first being {self.names[:5]}."
        )


class FolderSnapshot:
    """A listing of the data files under a folder, or of a single file, cached on first use."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._given = Location(spark, path)
        self._top = self._given if self._given.is_folder() else self._given.parent()

    @cached_property
    def sizes(self) -> dict[str, int]:
        """File sizes in bytes, keyed by path relative to the folder."""
        return {
            name: size
            for name, size in self._given.files()
            if not re.search(METADATA_FILE_PATTERN, name)
        }

    def listing(self) -> DataFrame:
        return create_local_df(
            self.spark, self.sizes.items(), "file_name string, size long"
        )

    def scan(self, source: str, names: Collection[str] | None = None) -> DataFrame:
        """Read all files, or only those in ``names``, with the Spark file format ``source`` and add ``file_name``.

        Empty files produce no rows. Raise ``IncompleteReadError`` if any other file is not visible to the reader.
        """
        pending_names = {
            name
            for name in (self.sizes if names is None else names)
            if self.sizes.get(name) != 0
        }
        if missing_names := pending_names - self.sizes.keys():
            raise IncompleteReadError(self.path, missing_names)
        scans = []
        if names is None or len(names) == len(self.sizes):
            visible_names = _planned_file_names(self._scan_in_place("binaryFile"))
            # If a file was added after the listing, fall back to scanning by name to exclude it.
            if visible_names <= pending_names:
                scans = [self._scan_in_place(source)]
                pending_names = pending_names - visible_names
        name_batches = itertools.batched(sorted(pending_names), FILES_PER_MOUNT_TABLE)
        # A mount table root cannot report block locations, so disable data locality lookups while Spark lists it.
        with _override_conf(self.spark, _LOCALITY_CONF_KEY, "true"), ThreadPoolExecutor(
            LISTING_THREADS
        ) as pool:
            scans += pool.map(partial(self._scan_mounted, source), name_batches)
        return reduce(DataFrame.union, scans or [self._scan_mounted(source, ())])

    def _reader(self, source: str) -> DataFrameReader:
        return self.spark.read.format(source).options(**_READER_OPTIONS)

    def _scan_in_place(self, source: str) -> DataFrame:
        # Cap listing parallelism, or Spark would launch one task per subfolder.
        with _override_conf(
            self.spark,
            _LISTING_PARALLELISM_CONF_KEY,
            str(self.spark.sparkContext.defaultParallelism),
        ):
            df = self._reader(source).load(
                self._given.as_pattern(), recursiveFileLookup=True
            )
        encoded_path = substr(col("_metadata.file_path"), lit(len(self._top.uri()) + 2))
        decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        return df.select(
            when(encoded_path.contains("%"), decoded_path)
            .otherwise(encoded_path)
            .alias("file_name"),
            "*",
        )

    def _scan_mounted(self, source: str, names: tuple[str, ...]) -> DataFrame:
        # Keep the file extension, because Spark infers the compression codec from it.
        aliases = [
            str(index) + "".join(re.findall(r"\.[a-z0-9]+\Z", name))
            for index, name in enumerate(names)
        ]
        root_uri = self._top.uri()
        links = {
            f"fs.viewfs.mounttable.{_MOUNT_TABLE}.link./{alias}": f"{root_uri}/{quote(name)}"
            for alias, name in zip(aliases, names, strict=True)
        }
        reader = self._reader(source).options(**_MOUNT_OPTIONS, **links)
        df = reader.load([f"viewfs://{_MOUNT_TABLE}/"] if names else [])
        indexed_aliases = _non_empty_file_names(df) if names else set()
        if unread_names := [
            name
            for alias, name in zip(aliases, names, strict=True)
            if alias not in indexed_aliases
        ]:
            raise IncompleteReadError(self.path, unread_names)
        name_index = substring_index("_metadata.file_name", ".", 1).cast("int")
        return df.select(
            get(split(lit("//".join(names)), "//"), name_index).alias("file_name"), "*"
        )


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _conf_lock:
        original_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, original_value)


def _non_empty_file_names(scan_df: DataFrame) -> set[str]:
    """Return the base names of the non-empty files in a scan's file index. ``inputFiles`` includes empty files too."""
    files = (
        scan_df._jdf.queryExecution()
        .analyzed()
        .relation()
        .location()
        .allFiles()
        .iterator()
    )
    names = set()
    while files.hasNext():
        if (file := files.next()).getLen():
            names.add(file.getPath().getName())
    return names


def _planned_file_names(binary_scan_df: DataFrame) -> set[str]:
    """Return the names of the files that Spark plans to scan, without reading their contents."""
    return set(binary_scan_df.select("file_name").toArrow()["file_name"].to_pylist())
