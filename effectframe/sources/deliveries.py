"""Ingest raw rating and catalog lines into one typed, joined table, and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from effectframe.functions.records import (
    CATALOG_FIELDS,
    RATING_FIELDS,
    catalog_rejection_reason,
    parse_catalog,
    parse_ratings,
    rating_rejection_reason,
)
from effectframe.operators.joins import Lookup, join_lookups
from effectframe.operators.ranking import explode_range
from effectframe.sources.archives import (
    CATALOG_MEMBER,
    is_member,
    read_archive_folder,
    read_members,
)
from effectframe.sources.fingerprints import (
    FilesChangedError,
    archive_digests,
    compute_fingerprint,
    stage_and_verify_digests,
    text_file_digests,
)
from effectframe.sources.folders import FolderSnapshot
from effectframe.sources.text import check_all_files_read, read_folder_lines
from effectframe.storage.scratch import SizedDataFrame, scratch_scope, stage
from effectframe.storage.tables import Table

JOINED = "joined"
QUARANTINE = "quarantine"

# The two kinds of text files.
RATINGS = "ratings"
CATALOG = "catalog"

# Number of hex digits of a directory's fingerprint used in the dataset name.
DATASET_NAME_LENGTH = 24


@dataclass(frozen=True)
class IngestedDataset:
    """The ``joined`` rows loaded from a set of files, and a ``name`` derived from their content fingerprint."""

    joined: DataFrame
    name: str


def check_rating_lines(lines: DataFrame, other: Column | None = None) -> DataFrame:
    """Parse and validate rating lines. Invalid rows get a ``reason``; valid rows have ``line_text`` set to null.

    An existing ``reason`` is preserved. Lines matching the ``other`` predicate pass through without validation.
    """
    other = lit(False) if other is None else other
    validated_df = parse_ratings(lines).withColumn(
        "reason", coalesce("reason", when(~other, rating_rejection_reason()))
    )
    pruned_df = validated_df.withColumn(
        "line_text", when(other | isnotnull("reason"), col("line_text"))
    )
    return pruned_df.select(*lines.columns, *RATING_FIELDS)


def check_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate catalog lines. Rows without a valid ID get a ``reason``."""
    return parse_catalog(lines).withColumn("reason", catalog_rejection_reason())


def read_tagged_lines(
    folder: FolderSnapshot, kind: str, names: Collection[str] | None = None
) -> DataFrame:
    """Read a directory's lines, adding the ``kind`` tag and a null ``reason`` column for validation."""
    return read_folder_lines(folder, names).withColumns(
        {"kind": lit(kind), "reason": lit(None).cast("string")}
    )


def catalog_entries(catalog: DataFrame) -> SizedDataFrame:
    """Deduplicate the valid catalog rows, storing a duplicate count so no single task has to process every copy."""
    counts_df = (
        catalog.filter("ok").groupBy(*CATALOG_FIELDS).agg(count("*").alias("_copies"))
    )
    return stage(counts_df, {"most": "max(_copies)"})


def join_catalog(
    ratings: DataFrame, entries: SizedDataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Left-join valid ratings to every catalog line of their movie, keeping the fields and ``passthrough_columns``."""
    valid_df = ratings.filter("reason IS NULL").select(
        *passthrough_columns, *RATING_FIELDS
    )
    joined_df = (
        join_lookups(valid_df, Lookup(("movie_id",), entries))
        .withColumn("_one", lit(1))
        .fillna({"_copies": 1})
    )
    return explode_range(
        joined_df, "_one", "_copies", "_copy", longest=entries.totals["most"] or 1
    ).drop("_copy")


def _parse_lines(lines: DataFrame, is_catalog: Column) -> DataFrame:
    tagged_df = lines.withColumn("is_catalog", is_catalog.eqNullSafe(True))
    return check_rating_lines(tagged_df, other=col("is_catalog"))


def _parse_text(lines: DataFrame) -> DataFrame:
    return _parse_lines(lines, col("kind") == CATALOG)


def _parse_archives(archives_df: DataFrame) -> DataFrame:
    return _parse_lines(read_members(archives_df), is_member(CATALOG_MEMBER))


def _publish_parsed_lines(
    parsed_df: DataFrame,
    passthrough_columns: Sequence[str],
    output_dir: str,
    label: str,
) -> DataFrame:
    spark = parsed_df.sparkSession
    columns = parsed_df.drop("is_catalog", *RATING_FIELDS).columns
    ratings = parsed_df.filter("NOT is_catalog")
    catalog = check_catalog_lines(parsed_df.filter("is_catalog").select(*columns))

    # Publish the quarantine table first, so that a published joined table implies the whole load completed.
    rejected_df = (
        ratings.select(*columns)
        .union(catalog.select(*columns))
        .filter("reason IS NOT NULL")
    )
    Table(spark, f"{output_dir}/{QUARANTINE}").replace(rejected_df, label)
    joined_table = Table(spark, f"{output_dir}/{JOINED}")
    joined_table.replace(
        join_catalog(ratings, catalog_entries(catalog), passthrough_columns), label
    )
    return joined_table.read()


def load_archives(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    label: str = "",
    numbered: bool = False,
) -> DataFrame:
    """Load a directory of zipped exports, publish the ``joined`` and ``quarantine`` tables, and return ``joined``.

    Catalog lines from all archives are combined into one catalog. A rating is repeated for each matching catalog line;
    an unmatched rating appears once, with null title and genres. The load is idempotent.
    Set ``numbered`` if the file names are prefixed with the archive IDs.
    """
    archives_df = read_archive_folder(spark, archive_dir, numbered)
    with scratch_scope():
        return _publish_parsed_lines(
            stage(_parse_archives(archives_df)).frame, ["archive_id"], output_dir, label
        )


def load_text_files(
    spark: SparkSession,
    ratings_dir: str,
    catalog_dir: str,
    output_dir: str,
    label: str = "",
) -> DataFrame:
    """Like ``load_archives``, but for extracted rating and catalog files.

    Files are loaded regardless of name. If a listed file was not read, the load fails before anything is published.
    """
    folders = {
        RATINGS: FolderSnapshot(spark, ratings_dir),
        CATALOG: FolderSnapshot(spark, catalog_dir),
    }
    ratings, catalog = (
        read_tagged_lines(folder, kind) for kind, folder in folders.items()
    )
    with scratch_scope():
        parsed_df = stage(_parse_text(ratings.union(catalog))).frame
        for kind, folder in folders.items():
            check_all_files_read(folder, parsed_df.filter(col("kind") == kind))
        return _publish_parsed_lines(parsed_df, [], output_dir, label)


def load_archives_if_changed(
    spark: SparkSession, archive_dir: str, output_dir: str, numbered: bool = False
) -> IngestedDataset:
    """Like ``load_archives``, but skip the load if the tables under ``output_dir`` match the content fingerprint.

    The fingerprint is recomputed after reading. If it differs, raise ``FilesChangedError`` without publishing anything.
    """

    def compute_dataset_name(archives_df: DataFrame) -> str:
        return compute_fingerprint(archive_digests(archives_df))[
            :DATASET_NAME_LENGTH
        ] + ("-numbered" if numbered else "")

    with scratch_scope():
        archives_df = read_archive_folder(spark, archive_dir, numbered)
        name = compute_dataset_name(archives_df)
        if not _is_loaded(spark, output_dir, name):
            parsed_df = stage(_parse_archives(archives_df)).frame
            if (
                compute_dataset_name(read_archive_folder(spark, archive_dir, numbered))
                != name
            ):
                raise FilesChangedError(archive_dir)
            _publish_parsed_lines(parsed_df, ["archive_id"], output_dir, name)
    return IngestedDataset(Table(spark, f"{output_dir}/{JOINED}").read(), name)


def load_text_files_if_changed(
    spark: SparkSession, ratings_dir: str, catalog_dir: str, output_dir: str
) -> IngestedDataset:
    """Like ``load_text_files``, but skip the load if the tables under ``output_dir`` match the content fingerprint.

    If the loaded lines do not match the digests, raise ``FilesChangedError`` without publishing anything. Files that
    arrive during the load are picked up by the next call.
    """
    folders = {
        RATINGS: FolderSnapshot(spark, ratings_dir),
        CATALOG: FolderSnapshot(spark, catalog_dir),
    }
    with scratch_scope():
        rating_digests, catalog_digests = map(text_file_digests, folders.values())
        name = "-".join(
            compute_fingerprint(digests)[:DATASET_NAME_LENGTH]
            for digests in (rating_digests, catalog_digests)
        )
        if not _is_loaded(spark, output_dir, name):
            ratings, catalog = (
                read_tagged_lines(folder, kind) for kind, folder in folders.items()
            )
            lines = ratings.union(catalog)
            digests = rating_digests.union(catalog_digests)
            _publish_parsed_lines(
                stage_and_verify_digests(
                    lines, _parse_text, digests, ratings_dir, catalog_dir
                ),
                [],
                output_dir,
                name,
            )
    return IngestedDataset(Table(spark, f"{output_dir}/{JOINED}").read(), name)


def _is_loaded(spark: SparkSession, output_dir: str, name: str) -> bool:
    return all(
        Table(spark, f"{output_dir}/{table}").has(name)
        for table in (JOINED, QUARANTINE)
    )
