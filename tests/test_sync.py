"""Test that an incremental sync matches a full load of the current source files. All test data is synthetic."""

from pathlib import Path

import pytest

from effectframe import SyncedTable
from effectframe.cli import main
from effectframe.sources import sync
from effectframe.sources.sync import count_rows_by_version
from tests import brute_force
from tests.awkward_tables import (
    MOVIE_LINES,
    RATING_LINES,
    overwrite_preserving_metadata,
    write_files,
    build_zip,
)
from tests.comparing import assert_rows_equal

RATINGS = {
    "monday.dat": "1::10::3.0::1\n2::20::3.0::2\n2::20::3.0::2\nbad\n",
    "tuesday/ratings.dat": "3::77::4.5::3\n",
    "wednesday.dat": "4::78::1.0::4\n",
    "odd.dat": "\n".join(RATING_LINES),
}
CATALOG = {"movies.dat": "\n".join(MOVIE_LINES), "more.dat": "77::Old::War\n"}


@pytest.fixture
def folders(tmp_path):
    return write_files(tmp_path / "ratings", RATINGS), write_files(
        tmp_path / "catalog", CATALOG
    )


def expected_full_load(source_dirs):
    contents = (
        "\n".join(file.read_text() for file in Path(source_dir).rglob("*.dat"))
        for source_dir in source_dirs
    )
    archive = {
        "archive_id": 0,
        "zip_bytes": build_zip(list(zip(("ratings.dat", "movies.dat"), contents))),
    }
    return [tuple(row.values())[1:] for row in brute_force.join_archives([archive])]


def test_sync_reports_and_applies_added_deleted_and_modified_files(
    spark, tmp_path, folders, either_storage
):
    table = SyncedTable(spark, f"{tmp_path}/out", n_partitions=3)
    paths = [*map(either_storage, folders)]
    assert_rows_equal(
        table.sync(*paths).select("file_name", "change"),
        [(name, "added") for name in (*RATINGS, *CATALOG)],
    )
    initial_df = table.joined()
    expected_initial_rows = expected_full_load(folders)

    overwrite_preserving_metadata(
        tmp_path / "ratings/monday.dat",
        "1::10::5.0::1\n2::20::1.0::2\n2::20::3.0::2\nBAD\n",
    )
    (tmp_path / "ratings/odd.dat").unlink()
    (tmp_path / "catalog/more.dat").unlink()
    write_files(
        tmp_path,
        {
            "ratings/_late.dat": "5::78::2.0::5",
            "catalog/_late.dat": "78::New::\n78::New::\nx",
        },
    )
    assert_rows_equal(
        table.sync(*paths),
        [
            ("ratings", "monday.dat", "corrected", 4, 4),
            ("ratings", "odd.dat", "withdrawn", len(RATING_LINES), None),
            ("ratings", "_late.dat", "added", None, 1),
            ("catalog", "more.dat", "withdrawn", 1, None),
            ("catalog", "_late.dat", "added", None, 3),
        ],
    )
    assert_rows_equal(table.joined(), expected_full_load(folders))
    assert_rows_equal(initial_df, expected_initial_rows)
    assert_rows_equal(
        table.quarantine().filter("file_name != 'movies.dat'"),
        [
            ("ratings", "monday.dat", "BAD", "wrong number of fields"),
            ("catalog", "_late.dat", "x", "invalid movie_id"),
        ],
    )
    counts_df = count_rows_by_version(
        {"before": initial_df, "after": table.joined()}
    ).filter("ts = 2 AND genres = 'Sci-Fi'")
    assert_rows_equal(
        counts_df.filter("user_id = 2").select("rating", "before", "after"),
        [(3.0, 2, 1), (1.0, 0, 1)],
    )

    assert table.sync(*paths).isEmpty() and len(table.stored.commits()) == 2


def test_sync_rewrites_only_affected_partitions(spark, tmp_path, folders, either_join):
    def read_latest_commit_user_ids():
        return spark.read.parquet(f"{table.stored.newest().path}/joined").select(
            "user_id"
        )

    table = SyncedTable(spark, f"{tmp_path}/out")
    table.sync(*folders)
    overwrite_preserving_metadata(tmp_path / "ratings/wednesday.dat", "9::78::1.0::4\n")
    table.sync(*folders)
    assert_rows_equal(read_latest_commit_user_ids(), [(9,)])
    overwrite_preserving_metadata(tmp_path / "catalog/more.dat", "77::New::War\n")
    table.sync(*folders)
    assert_rows_equal(read_latest_commit_user_ids(), [(3,)])
    assert_rows_equal(table.joined(), expected_full_load(folders))


def test_interrupted_sync_leaves_table_unchanged(
    spark, tmp_path, folders, stop_before_commit
):
    command = [
        "sync-text",
        "--ratings",
        folders[0],
        "--catalog",
        folders[1],
        "--output",
        f"{tmp_path}/out",
    ]
    main(command)
    table = SyncedTable(spark, f"{tmp_path}/out")
    expected_initial_rows = expected_full_load(folders)
    (tmp_path / "ratings/monday.dat").unlink()
    stop_before_commit("_commits")
    with pytest.raises(RuntimeError, match="on purpose"):
        main(command)
    assert_rows_equal(table.joined(), expected_initial_rows)
    main([*command, "--partitions", "2"])
    assert_rows_equal(table.joined(), expected_full_load(folders))


def test_sync_fails_when_file_is_modified_during_read(
    spark, tmp_path, folders, monkeypatch
):
    original_catalog_entries = sync.catalog_entries
    table = SyncedTable(spark, f"{tmp_path}/out")

    def modify_file_then_get_entries(catalog):
        overwrite_preserving_metadata(
            tmp_path / "ratings/wednesday.dat", "9::78::1.0::4\n"
        )
        return original_catalog_entries(catalog)

    monkeypatch.setattr(sync, "catalog_entries", modify_file_then_get_entries)
    with pytest.raises(OSError, match="changed while they were read"):
        table.sync(*folders)
    assert table.stored.newest() is None


def test_sync_handles_empty_sources_on_initial_load_and_after_deletion(spark, tmp_path):
    table = SyncedTable(spark, f"{tmp_path}/out")
    source_dirs = [write_files(tmp_path / name, {}) for name in "ab"]
    assert table.sync(*source_dirs).isEmpty() and table.joined().isEmpty()
    write_files(tmp_path / "a", {"one.dat": "1::2::3::4", "empty.dat": ""})
    assert_rows_equal(
        table.sync(*source_dirs).select("file_name", "lines_after"),
        [("one.dat", 1), ("empty.dat", 0)],
    )
    assert_rows_equal(table.joined(), [(1, 2, 3, 4, None, None)])
    (tmp_path / "a/one.dat").unlink()
    assert table.sync(*source_dirs).count() == 1 and table.joined().isEmpty()
