"""Tests for reading and fingerprinting files with arbitrary names on any storage backend. All data is synthetic."""

import gzip
import hashlib
import shutil

import pytest

from effectframe import Table
from effectframe.sources import deliveries, folders
from effectframe.sources.archives import read_archive_folder
from effectframe.sources.deliveries import (
    load_archives,
    load_archives_if_changed,
    load_text_files,
    load_text_files_if_changed,
)
from effectframe.sources.direct import DIRECT_SCHEMES_CONF_KEY, resolve_direct_uri
from effectframe.sources.fingerprints import (
    FilesChangedError,
    archive_digests,
    compute_fingerprint,
    text_file_digests,
)
from effectframe.sources.folders import FolderSnapshot, IncompleteReadError
from effectframe.sources.text import read_catalog_files, read_lines, read_rating_files
from tests.awkward_tables import overwrite_preserving_metadata, write_files, build_zip
from tests.comparing import assert_rows_equal, get_physical_plan

DATA_FILE_NAMES = [
    "plain.dat",
    "_late.dat",
    ".dot",
    "_in/side.dat",
    "_metadata",
    "day=1/_a=b.dat",
    "12:30/_12:31.dat",
    "12:32.dat",
    "a b+é%20#?.dat",
    "_[a]{b,c}*${d} é%20#?+.dat",
    "_line\nbreak\\",
]
IGNORED_FILE_NAMES = [
    "_SUCCESS",
    "a/.plain.dat.crc",
    "_temporary/0/part-0",
    "new.dat._COPYING_",
    "a_$folder$",
]


@pytest.mark.parametrize(
    "bookkeeping",
    [IGNORED_FILE_NAMES[:-1], IGNORED_FILE_NAMES],
    ids=["hidden", "also visible"],
)
def test_reads_data_files_with_any_name_and_skips_marker_files(
    spark, tmp_path, either_storage, monkeypatch, bookkeeping
):
    monkeypatch.setattr(folders, "FILES_PER_MOUNT_TABLE", 4)
    contents = {
        name: f"\ufeff{index}\r\nlast" for index, name in enumerate(DATA_FILE_NAMES)
    }
    extra_files = {
        "_packed.dat.gz": gzip.compress(b"packed\n"),
        "_empty.dat": "",
        **dict.fromkeys(bookkeeping, "{}"),
    }
    lines_df = read_lines(
        spark,
        either_storage(
            write_files(tmp_path / "in [1] é+%20", {**contents, **extra_files})
        ),
    )
    expected = [
        (name, line)
        for index, name in enumerate(DATA_FILE_NAMES)
        for line in (str(index), "last")
    ]
    assert_rows_equal(lines_df, [*expected, ("_packed.dat.gz", "packed")])


def test_large_hidden_file_is_split_into_partitions_without_python_udfs(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "10000"})
    write_files(
        tmp_path, {"_late.dat": "".join(f"{user}::2::3.5::4\n" for user in range(5000))}
    )
    for path in (tmp_path, tmp_path / "_late.dat"):
        ratings_df = read_rating_files(spark, str(path))
        assert_rows_equal(ratings_df, [(user, 2, 3.5, 4, True) for user in range(5000)])
    assert ratings_df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert not any(
        operator in get_physical_plan(ratings_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_reads_hidden_catalog_files(spark, tmp_path):
    folder = write_files(
        tmp_path, {"movies.dat": "1::One::War", "_late.dat": '2::"Two::Drama::War'}
    )
    assert_rows_equal(
        read_catalog_files(spark, folder),
        [(1, "One", "War", True), (2, '"Two', "Drama::War", True)],
    )


def test_scan_raises_when_listed_file_is_not_read(spark, tmp_path):
    snapshot = FolderSnapshot(
        spark, write_files(tmp_path, {"a.dat": "1", "b.dat": "2"})
    )
    assert snapshot.sizes == {"a.dat": 1, "b.dat": 1}
    (tmp_path / "b.dat").write_text("")
    with pytest.raises(IncompleteReadError, match="b.dat"):
        snapshot.scan("text")


def test_file_deleted_during_read_raises_despite_ignore_missing_files(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.ignoreMissingFiles": "true",
            "spark.sql.files.ignoreCorruptFiles": "true",
        }
    )
    catalog_df = read_catalog_files(
        spark, write_files(tmp_path, {"a.dat": "1::One::War", "b.dat": "2::Two::War"})
    )
    (tmp_path / "b.dat").unlink()
    with pytest.raises(Exception, match="b.dat"):
        catalog_df.collect()


def test_load_publishes_nothing_unless_all_listed_files_are_read(
    spark, tmp_path, monkeypatch
):
    files_without_lines = {
        "mark.dat": "\N{BYTE ORDER MARK}",
        "b.gz": gzip.compress(b""),
    }
    ratings_dir = write_files(
        tmp_path / "ratings", {"a.dat": "1::2::3::4", **files_without_lines}
    )
    catalog_dir = write_files(
        tmp_path / "catalog", {"a.dat": "1::One::War", "lost.dat": "2::Two::War"}
    )
    assert_rows_equal(
        load_text_files(spark, ratings_dir, catalog_dir, f"{tmp_path}/whole"),
        [(1, 2, 3, 4, "Two", "War")],
    )

    original_scan = FolderSnapshot.scan
    monkeypatch.setattr(
        FolderSnapshot,
        "scan",
        lambda *args: original_scan(*args).filter("file_name != 'lost.dat'"),
    )
    with pytest.raises(IncompleteReadError, match="lost.dat"):
        load_text_files(spark, ratings_dir, catalog_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_direct_archive_access_depends_on_file_system_scheme(
    spark, tmp_path, depot, settings
):
    assert (
        resolve_direct_uri(spark, str(tmp_path))
        and resolve_direct_uri(spark, depot(str(tmp_path))) is None
    )
    settings({DIRECT_SCHEMES_CONF_KEY: "hdfs"})
    assert resolve_direct_uri(spark, str(tmp_path)) is None


def test_archives_with_any_name_are_loaded_or_quarantined(
    spark, tmp_path, either_storage
):
    archives = {
        name: build_zip([("ratings.dat", f"{user}::2::3::4")])
        for user, name in enumerate(DATA_FILE_NAMES)
    }
    input_dir = write_files(
        tmp_path / "in",
        {**archives, "_empty.zip": "", "_bad.zip": "x", "_SUCCESS": "{}"},
    )
    joined_df = load_archives(spark, either_storage(input_dir), f"{tmp_path}/out")
    assert_rows_equal(joined_df.select("user_id"), zip(range(len(DATA_FILE_NAMES))))
    assert_rows_equal(
        Table(spark, f"{tmp_path}/out/quarantine").read().select("file_name"),
        [("_empty.zip",), ("_bad.zip",)],
    )


def test_archive_over_binary_file_max_length_fails_unless_read_directly(
    spark, tmp_path, depot, settings
):
    settings({"spark.sql.sources.binaryFile.maxLength": "10"})
    input_dir = write_files(
        tmp_path / "in", {"large.zip": build_zip([("ratings.dat", "1::2::3::4")])}
    )
    with pytest.raises(Exception, match="large.zip"):
        load_archives(spark, depot(input_dir), f"{tmp_path}/out")
    assert load_archives(spark, input_dir, f"{tmp_path}/out").count() == 1


def test_archive_digest_is_sha256_of_content(spark, tmp_path, either_storage):
    contents = {"a.zip": b"\x00\xff" * 700_000, "_b/c.zip": b"c", "empty.zip": b""}
    digests = archive_digests(
        read_archive_folder(spark, either_storage(write_files(tmp_path, contents)))
    )
    assert_rows_equal(
        digests,
        [
            (name, hashlib.sha256(content).hexdigest())
            for name, content in contents.items()
        ],
    )


def test_fingerprint_depends_on_content_not_location_or_partitioning(
    spark, tmp_path, depot, settings
):
    def fingerprint_folder(path):
        return compute_fingerprint(text_file_digests(FolderSnapshot(spark, str(path))))

    folder = tmp_path / "in"
    write_files(
        folder, {"a.dat": "1::2::3.0::4\n1::3::3.0::4\n" * 50, "_b.dat": "x\nx\ny\ny\n"}
    )
    fingerprints = [fingerprint_folder(folder)]
    settings({"spark.sql.files.maxPartitionBytes": "200"})
    assert (
        fingerprint_folder(depot(str(shutil.copytree(folder, tmp_path / "copy"))))
        == fingerprints[0]
    )

    for apply_change in (
        lambda: overwrite_preserving_metadata(
            folder / "a.dat", "1::2::5.0::4\n1::3::1.0::4\n" * 50
        ),
        lambda: overwrite_preserving_metadata(folder / "_b.dat", "x\nx\nz\nz\n"),
        lambda: (folder / "_b.dat").rename(folder / "b.dat"),
        lambda: (folder / "empty.dat").touch(),
    ):
        apply_change()
        fingerprints.append(fingerprint_folder(folder))
    assert len(set(fingerprints)) == len(fingerprints)


@pytest.fixture
def write_before_load(tmp_path, monkeypatch):
    """Return a function that schedules a one-time file write between fingerprinting a delivery and loading it."""

    def schedule_write(contents):
        original_is_loaded = deliveries._is_loaded

        def patched_is_loaded(*args):
            monkeypatch.setattr(deliveries, "_is_loaded", original_is_loaded)
            write_files(tmp_path, contents)
            return original_is_loaded(*args)

        monkeypatch.setattr(deliveries, "_is_loaded", patched_is_loaded)

    return schedule_write


@pytest.mark.parametrize("swapped", ["zips/a.zip", "ratings/a.dat", "catalog/_a.dat"])
def test_file_replaced_during_load_raises_and_writes_no_output(
    spark, tmp_path, write_before_load, swapped
):
    def build_files(rating, title):
        ratings = f"1::2::{rating}::4"
        catalog = f"2::{title}::War"
        archive = build_zip([("ratings.dat", ratings), ("movies.dat", catalog)])
        return {
            "zips/a.zip": archive,
            "ratings/a.dat": ratings,
            "catalog/_a.dat": catalog,
        }

    def load():
        if swapped.endswith(".zip"):
            return load_archives_if_changed(
                spark, f"{tmp_path}/zips", f"{tmp_path}/out"
            )
        return load_text_files_if_changed(
            spark, f"{tmp_path}/ratings", f"{tmp_path}/catalog", f"{tmp_path}/out"
        )

    original_files = build_files(3, "Two")
    write_files(tmp_path, original_files)
    write_before_load({swapped: build_files(5, "Six")[swapped]})
    with pytest.raises(FilesChangedError, match=swapped.partition("/")[0]):
        load()
    assert not (tmp_path / "out").exists()

    write_files(tmp_path, original_files)
    assert_rows_equal(load().joined.drop("archive_id"), [(1, 2, 3, 4, "Two", "War")])


def test_file_arriving_during_load_is_ingested_by_next_load(
    spark, tmp_path, write_before_load
):
    paths = [
        *(write_files(tmp_path / name, {}) for name in ("ratings", "catalog")),
        f"{tmp_path}/out",
    ]
    write_before_load({"ratings/late.dat": "1::2::3::4"})
    first, second, third = (load_text_files_if_changed(spark, *paths) for _ in range(3))
    assert first.joined.isEmpty() and first.name != second.name == third.name
    assert_rows_equal(third.joined, [(1, 2, 3, 4, None, None)])
    assert len(Table(spark, f"{tmp_path}/out/joined").commits()) == 2
