"""Small-file and folder operations on any file system that Spark is configured to access."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

LISTING_THREADS = 16


class Location:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark, self._jvm = spark, spark._jvm
        self._path = self._class("org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _class(self, name: str) -> Any:
        return getattr(self._jvm, name)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def parent(self) -> Location:
        return Location(
            self._spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if the folder does not exist."""
        if not self.is_folder():
            return []
        # Fetch all paths as one string, because a JVM round trip per path would cost more than the listing itself.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        path_iterator = self._class(
            "org.apache.commons.collections4.IteratorUtils"
        ).getIterator(paths)
        joined_paths = self._class("org.apache.commons.lang3.StringUtils").join(
            path_iterator, "\0\0"
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0\0") if path
        )

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of each file in this folder, or this file's name and size."""
        pending_folders = [""]
        with ThreadPoolExecutor(LISTING_THREADS) as pool:
            while pending_folders:
                folders, pending_folders = pending_folders, []
                listings = pool.map(
                    lambda folder: Location(
                        self._spark, f"{self.path}/{folder}"
                    )._entries(),
                    folders,
                )
                for folder, entries in zip(folders, listings, strict=True):
                    yield from (
                        (folder + name, size)
                        for name, size in entries
                        if size is not None
                    )
                    pending_folders += [
                        f"{folder}{name}/" for name, size in entries if size is None
                    ]

    def _entries(self) -> list[tuple[str, int | None]]:
        """Return the name and size of each entry. The size is ``None`` for anything but a file."""
        entries = self._files.listStatus(self._path)
        return [
            (entry.getPath().getName(), entry.getLen() if entry.isFile() else None)
            for entry in entries
        ]

    def uri(self) -> str:
        """Return the fully qualified URI, percent-encoded as in the ``_metadata`` column of a Spark scan."""
        qualified_path = self._files.makeQualified(self._path).toString()
        return (
            self._class("org.apache.hadoop.fs.Path")(qualified_path)
            .toUri()
            .toString()
            .rstrip("/")
        )

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped, so that Spark's readers match it literally."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)

    def resolved_uri(self) -> str:
        """Return the URI after resolving mount points and symlinks. The path must exist."""
        return self._files.resolvePath(self._path).toUri().toASCIIString()

    def touch(self) -> None:
        """Create an empty file, failing if it exists."""
        self._files.create(self._path, False).close()

    def write_json(self, value: Any) -> None:
        """Create a JSON file, failing if it exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


class ManagedFolder(Location):
    """A temporary folder created on construction. This is the only kind of path that the library ever deletes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._files.exists(self._path):
            raise FileExistsError(path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
