"""Versioned output tables with atomic commits, safe to rewrite, resume or read at any time.

Each write goes to a new subfolder of plain Parquet files and becomes visible when an empty marker file of the same name
is created in ``_commits``. Nothing is renamed, overwritten or deleted, so an interrupted write leaves the previous
version readable, even on object stores. An optional label acts as an idempotency key: repeating a write is a no-op
while the table's current commits include that label. A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from effectframe.storage.files import Location

PARTITION_COLUMN = "_partition"


def format_batch_label(batch_number: int) -> str:
    """Return the commit label for a numbered batch."""
    return f"batch-{batch_number}"


def parse_batch_number(label: str) -> int:
    return int(label.removeprefix("batch-"))


@dataclass(frozen=True)
class Commit:
    """A completed write. A full commit (``is_full``) supersedes all earlier commits."""

    version: int
    is_full: bool
    label: str
    path: str


class VersionedFolder:
    """A folder of versioned commits in any data format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [
            self._named(name)
            for name in Location(self.spark, f"{self.path}/_commits").names()
        ]

    def newest(self) -> Commit | None:
        return next(reversed(self.commits()), None)

    def current(self) -> list[Commit]:
        """Return the latest full commit and all commits after it."""
        if not (commits := _commits_since_last_full(self.commits())):
            raise FileNotFoundError(f"Nothing has been published in {self.path}.")
        return commits

    def has(self, label: str) -> bool:
        return any(
            commit.label == label for commit in _commits_since_last_full(self.commits())
        )

    def manifest(self, commit: Commit) -> dict[str, Any]:
        """Read the manifest that the commit's write function returned."""
        return Location(self.spark, f"{commit.path}/_manifest.json").read_json()

    def commit(
        self,
        write: Callable[[Commit], dict[str, Any]],
        label: str = "",
        is_full: bool = True,
    ) -> bool:
        """Run ``write`` on a new folder and commit it with the manifest it returns. Return False if ``label`` exists."""
        if not re.fullmatch(r"[A-Za-z0-9_-]*", label):
            raise ValueError(
                f"A label holds only letters, digits, '-' and '_', not {label!r}."
            )
        if label and self.has(label):
            return False
        latest_commit = self.newest()
        commit_type = "full" if is_full else "part"
        name = f"{latest_commit.version + 1 if latest_commit else 1:010d}.{commit_type}.{label}.{uuid.uuid4().hex[:12]}"
        manifest = write(self._named(name))
        Location(self.spark, f"{self.path}/{name}/_manifest.json").write_json(manifest)
        Location(self.spark, f"{self.path}/_commits/{name}").touch()
        return True

    def _named(self, name: str) -> Commit:
        version, commit_type, label, _ = name.split(".")
        return Commit(int(version), commit_type == "full", label, f"{self.path}/{name}")


class Table(VersionedFolder):
    """A versioned table that supports full overwrites and appends."""

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema if it has no commits yet."""
        if self.newest() is None:
            self.commit(lambda _: {"schema": schema.jsonValue()})

    def replace(
        self, df: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> bool:
        return self.commit(
            lambda commit: _write_parquet(df, commit.path, partition_by), label
        )

    def append(self, df: DataFrame, label: str = "") -> bool:
        return self.commit(
            lambda commit: _write_parquet(df, commit.path), label, is_full=False
        )

    def read(self) -> DataFrame:
        commits = self.current()
        return _read_parquet(
            self.spark, self.manifest(commits[-1]), [commit.path for commit in commits]
        )


class PartitionedTables(VersionedFolder):
    """Named tables partitioned by the integer ``PARTITION_COLUMN``, with atomic partition overwrites across tables.

    This works like Spark's dynamic partition overwrite, except that nothing is deleted: the manifest records the
    current folder of each partition.
    """

    def overwrite(
        self,
        tables: Mapping[str, DataFrame],
        partitions: Collection[int],
        label: str = "",
    ) -> bool:
        """Overwrite the given partitions of each table. Input rows in other partitions are ignored."""

        def write(commit: Commit) -> dict[str, Any]:
            manifest = (
                self.manifest(latest_commit) if (latest_commit := self.newest()) else {}
            )
            for name, df in tables.items():
                previous_folders = manifest[name]["folders"] if name in manifest else []
                filtered_df = df.filter(
                    col(PARTITION_COLUMN).isin(*partitions)
                ).withColumn("_part", col(PARTITION_COLUMN))
                relative_path = f"{commit.path.removeprefix(self.path)}/{name}"
                filtered_df.write.parquet(
                    self.path + relative_path, partitionBy="_part"
                )
                new_folders = (
                    f"{relative_path}/{entry}"
                    for entry in Location(self.spark, self.path + relative_path).names()
                    if "=" in entry
                )
                retained_folders = (
                    folder
                    for folder in previous_folders
                    if _parse_partition_id(folder) not in partitions
                )
                manifest[name] = {
                    "schema": df.schema.jsonValue(),
                    "folders": [*retained_folders, *new_folders],
                }
            return manifest

        return self.commit(write, label)

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        table_manifest = self.manifest(self.current()[-1])[name]
        selected_folders = (
            folder
            for folder in table_manifest["folders"]
            if partitions is None or _parse_partition_id(folder) in partitions
        )
        return _read_parquet(
            self.spark,
            table_manifest,
            [self.path + folder for folder in selected_folders],
        )


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored data."""
    table = Table(df.sparkSession, path)
    table.replace(df, partition_by=partition_by)
    return table.read()


def _commits_since_last_full(commits: list[Commit]) -> list[Commit]:
    return commits[
        max(
            (index for index, commit in enumerate(commits) if commit.is_full), default=0
        ) :
    ]


def _write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> dict[str, Any]:
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return {"schema": df.schema.jsonValue()}


def _read_parquet(
    spark: SparkSession, manifest: dict[str, Any], paths: Sequence[str]
) -> DataFrame:
    return spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(*paths)


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])
