"""Incrementally sync the joined table with folders whose files are added, removed or modified in place.

Each sync hashes all files and compares the digests with the stored file list. Rows are partitioned by source rating
file, and a partition is reloaded only if one of its files, or the catalog lines for one of its movies, has changed.
The joined table, quarantine table and file list are committed atomically, so a sync can be interrupted at any point.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, pmod, struct, when

from effectframe.operators.joins import semi_join
from effectframe.sources.deliveries import (
    CATALOG,
    JOINED,
    QUARANTINE,
    RATINGS,
    catalog_entries,
    check_catalog_lines,
    check_rating_lines,
    join_catalog,
    read_tagged_lines,
)
from effectframe.sources.fingerprints import stage_and_verify_digests, text_file_digests
from effectframe.sources.folders import FolderSnapshot
from effectframe.storage.scratch import SizedDataFrame, stage, stage_result
from effectframe.storage.tables import PARTITION_COLUMN, PartitionedTables

FILES = "files"
DEFAULT_PARTITIONS = 256

# All catalog files share one partition, because any of them may list any movie.
_CATALOG_PARTITION = -1


class SyncedTable:
    """The output of ``load_text_files`` for two folders, as of the last completed sync.

    :param n_partitions: number of hash partitions. With more partitions, fewer unchanged files are reloaded along with
        a changed one. It can vary between syncs, at the cost of reloading the files that move to another partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, n_partitions: int = DEFAULT_PARTITIONS
    ):
        self.spark = spark
        self.stored = PartitionedTables(spark, path)
        hash_partition = pmod(F.hash("file_name"), lit(n_partitions))
        self._partition = (
            when(col("kind") == CATALOG, _CATALOG_PARTITION)
            .otherwise(hash_partition)
            .alias(PARTITION_COLUMN)
        )

    def joined(self) -> DataFrame:
        """Return a snapshot of the joined rows that is unaffected by later syncs."""
        return self.stored.read(JOINED).drop(PARTITION_COLUMN)

    def quarantine(self) -> DataFrame:
        """Return ``kind``, ``file_name``, ``line_text`` and ``reason`` for every invalid line in the current files."""
        return self.stored.read(QUARANTINE).drop(PARTITION_COLUMN)

    def sync(self, ratings_dir: str, catalog_dir: str) -> DataFrame:
        """Update the table and return a report of the changed files. Nothing is written if no file has changed.

        The report has ``kind``, ``file_name``, ``change`` (added, withdrawn or corrected), ``lines_before`` and
        ``lines_after``. If a file is skipped or changes during the read, the sync fails and the table is unchanged.
        """
        folders = {
            RATINGS: FolderSnapshot(self.spark, ratings_dir),
            CATALOG: FolderSnapshot(self.spark, catalog_dir),
        }

        def apply_changes() -> DataFrame:
            is_first_sync = self.stored.newest() is None
            current_files_df = self._present_files(folders)
            stored_files_df = (
                current_files_df.limit(0) if is_first_sync else self.stored.read(FILES)
            )
            partition_aggs = {
                side: f"collect_set({side}.{PARTITION_COLUMN})"
                for side in ("before", "after")
            }
            diff = stage(_diff_files(stored_files_df, current_files_df), partition_aggs)
            if is_first_sync or diff.n_rows:
                self._reload(
                    folders,
                    current_files_df,
                    {*diff.totals["before"], *diff.totals["after"]},
                )
            return _build_change_report(diff.frame)

        return stage_result(self.spark, apply_changes).frame

    def _present_files(self, folders: dict[str, FolderSnapshot]) -> DataFrame:
        ratings_df, catalog_df = (
            text_file_digests(folder).withColumn("kind", lit(kind))
            for kind, folder in folders.items()
        )
        return stage(ratings_df.union(catalog_df).select("*", self._partition)).frame

    def _reload(
        self,
        folders: dict[str, FolderSnapshot],
        current_files_df: DataFrame,
        stale_partitions: set[int],
    ) -> None:
        catalog_df = _read_verified_lines(
            folders[CATALOG], CATALOG, current_files_df, {_CATALOG_PARTITION}
        )
        entries = catalog_entries(catalog_df)
        if _CATALOG_PARTITION in stale_partitions and self.stored.newest():
            stale_partitions = stale_partitions | self._partitions_with_changed_movies(
                entries
            )
        ratings_df = _read_verified_lines(
            folders[RATINGS], RATINGS, current_files_df, stale_partitions
        )
        quarantine_cols = "kind", "file_name", "line_text", "reason", self._partition
        tables = {
            JOINED: join_catalog(
                ratings_df.select("*", self._partition), entries, [PARTITION_COLUMN]
            ),
            QUARANTINE: ratings_df.select(*quarantine_cols)
            .union(catalog_df.select(*quarantine_cols))
            .filter("reason IS NOT NULL"),
            CATALOG: entries.frame.withColumn(
                PARTITION_COLUMN, lit(_CATALOG_PARTITION)
            ),
            FILES: current_files_df,
        }
        # Rebalance so that each task does not write a file to every partition. Large partitions are still split.
        rebalanced = {
            name: tables[name].hint("rebalance", PARTITION_COLUMN)
            for name in (JOINED, QUARANTINE, FILES)
        }
        self.stored.overwrite(tables | rebalanced, stale_partitions)

    def _partitions_with_changed_movies(self, entries: SizedDataFrame) -> set[int]:
        combined_df = (
            self.stored.read(CATALOG).drop(PARTITION_COLUMN).union(entries.frame)
        )
        changed_movies = stage(
            combined_df.groupBy(*combined_df.columns)
            .count()
            .filter("count = 1")
            .select("movie_id")
            .distinct()
        )
        affected_df = semi_join(self.stored.read(JOINED), changed_movies, ["movie_id"])
        return set(affected_df.agg(collect_set(PARTITION_COLUMN)).first()[0])


def count_rows_by_version(versions: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct row across the given table versions, with a count column named after each version."""
    tagged_df = reduce(
        DataFrame.union,
        (df.withColumn("_version", lit(name)) for name, df in versions.items()),
    )
    counts = (count_if(col("_version") == name).alias(name) for name in versions)
    return tagged_df.groupBy(*tagged_df.columns[:-1]).agg(*counts)


def _diff_files(stored_files_df: DataFrame, current_files_df: DataFrame) -> DataFrame:
    state = struct("digest", "n_lines", PARTITION_COLUMN)
    before_df = stored_files_df.select("kind", "file_name", state.alias("before"))
    after_df = current_files_df.select("kind", "file_name", state.alias("after"))
    return before_df.join(after_df, ["kind", "file_name"], "full").filter(
        "NOT before <=> after"
    )


def _build_change_report(diff_df: DataFrame) -> DataFrame:
    change = "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'withdrawn' ELSE 'corrected' END AS change"
    counts = "before.n_lines AS lines_before", "after.n_lines AS lines_after"
    return diff_df.filter("NOT before.digest <=> after.digest").selectExpr(
        "kind", "file_name", change, *counts
    )


def _read_verified_lines(
    folder: FolderSnapshot,
    kind: str,
    current_files_df: DataFrame,
    partitions: Collection[int],
) -> DataFrame:
    """Read and parse the folder's files in the given partitions, verifying that they still match their digests."""
    files_df = current_files_df.filter(
        (col("kind") == kind) & col(PARTITION_COLUMN).isin(*partitions)
    )
    names = files_df.select("file_name").toArrow()["file_name"].to_pylist()
    validate = check_catalog_lines if kind == CATALOG else check_rating_lines
    return stage_and_verify_digests(
        read_tagged_lines(folder, kind, names), validate, files_df, folder.path
    )
