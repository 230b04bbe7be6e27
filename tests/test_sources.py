import random
from pathlib import Path

import pytest

from effectframe.plans import profiling, records, splitting
from effectframe.sources import archives
from effectframe.sources.archives import read_archive_folder, read_members
from effectframe.sources.deliveries import load_archives, load_text_files
from effectframe.sources.text import read_catalog_files, read_rating_files
from effectframe.storage.scratch import create_local_df
from effectframe.storage.tables import Table, VersionedFolder
from effectframe.storage.upserts import read_upserted
from tests import awkward_tables, brute_force
from tests.awkward_tables import MOVIE_LINES, RATING_LINES, write_archives, build_zip
from tests.comparing import assert_rows_equal, assert_tables_equal, run_sql

LINE_COLUMNS = ["archive_id", "member_name", "line_no", "line_text"]
ARCHIVE_SCHEMA = "archive_id long, file_name string, zip_bytes binary"


def write_lines(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def test_read_rating_files_enforces_strict_numeric_formats(spark, tmp_path):
    parsed_df = read_rating_files(
        spark, write_lines(tmp_path / "ratings.dat", RATING_LINES)
    )
    assert parsed_df.count() == len(RATING_LINES)
    assert_rows_equal(
        parsed_df.filter("ok").drop("ok"),
        filter(None, map(brute_force.rating_record, RATING_LINES)),
    )


def test_read_catalog_files_preserves_titles(spark, tmp_path):
    expected = [
        (10, "Harbor Lights (1995)", "Comedy|Romance"),
        (20, "Orbit: Part II, The (2001)", "Sci-Fi"),
        (20, "Orbit, listed again", "Sci-Fi|War"),
        (-30, '"Été" Again (1989)', "Drama"),
        (40, "No Genre Field (1970)", ""),
        (50, "Odd", "Title (1999)::War"),
        (60, "Ends in a colon", ":Drama"),
        (7, '"Unclosed \\', " padded "),
        (2, "", ""),
        (3, "Title 3", "drama"),
        (None, "Bad Id (2000)", "Drama"),
        (None, "", ""),
    ]
    assert_rows_equal(
        read_catalog_files(
            spark, write_lines(tmp_path / "movies.dat", MOVIE_LINES)
        ).drop("ok"),
        expected,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_archive_scan_returns_all_lines_or_none_per_archive(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    lines, unreadable_ids = brute_force.read_archive_lines(
        brute_force.table(data_dir, "rating_archives")
    )
    assert_rows_equal(
        records.scan_archive_members(spark, data_dir, str(tmp_path)), lines
    )
    assert_rows_equal(
        Table(spark, f"{tmp_path}/unreadable").read().select("archive_id"),
        zip(unreadable_ids),
    )


def test_handles_line_endings_and_multibyte_characters_at_block_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(archives, "BLOCK_CHARACTERS", 7)
    # Synthetic content: a random mix of line endings and complete or truncated UTF-8 sequences.
    tokens = [
        b"\n",
        b"\r",
        b"\r\n",
        b"word",
        "é".encode(),
        "🎬".encode(),
        b"\xf0\x9f",
        b"\xff",
        b"\x00",
    ]
    rng = random.Random(3)
    contents = [b"".join(rng.choices(tokens, k=size)) for size in (*range(12), 9000)]
    rows = [
        (archive_id, "x.zip", build_zip([("ratings.dat", content)]))
        for archive_id, content in enumerate(contents)
    ]
    expected, _ = brute_force.read_archive_lines(
        {"archive_id": row[0], "zip_bytes": row[2]} for row in rows
    )
    assert_rows_equal(
        read_members(create_local_df(spark, rows, ARCHIVE_SCHEMA)).select(
            *LINE_COLUMNS
        ),
        expected,
    )


def test_corrupt_byte_does_not_fail_scan_or_alter_lines(spark):
    # Simulate corruption by flipping each byte of the archive in turn.
    valid_zip = build_zip([("ratings.dat", "1::2::3::4\n" * 20)])
    rows = [
        (i, "x.zip", valid_zip[:i] + bytes([valid_zip[i] ^ 0xFF]) + valid_zip[i + 1 :])
        for i in range(len(valid_zip))
    ]
    lines_df = read_members(create_local_df(spark, rows, ARCHIVE_SCHEMA)).filter(
        "reason IS NULL"
    )
    assert_rows_equal(
        lines_df.groupBy("archive_id", "line_text")
        .count()
        .drop("archive_id")
        .distinct(),
        [("1::2::3::4", 20)],
    )


def test_archive_folder_matches_archive_table(
    spark, tmp_path, awkward_dir, either_storage
):
    folder = write_archives(
        tmp_path / "in box" / "day=1", awkward_tables.build_tables()["rating_archives"]
    )
    lines, unreadable_ids = brute_force.read_archive_lines(
        brute_force.table(awkward_dir, "rating_archives")
    )
    lines_df = read_members(
        read_archive_folder(
            spark, either_storage(str(Path(folder).parent)), numbered=True
        )
    )
    assert_rows_equal(lines_df.filter("reason IS NULL").select(*LINE_COLUMNS), lines)
    expected = [
        (archive_id, f"day=1/{archive_id}_export 1+1 (é).zip")
        for archive_id in unreadable_ids
    ]
    assert_rows_equal(
        lines_df.filter("reason IS NOT NULL").select("archive_id", "file_name"),
        expected,
    )


def test_every_file_is_loaded_with_unique_id_or_quarantined(spark, tmp_path):
    input_dir = tmp_path / "in"
    valid_names = [
        "2024_jan.zip",
        "2024_feb.zip",
        "_late.zip",
        ".dot.zip",
        "a/x.zip",
        "_b/x.zip",
    ]
    for name in [*valid_names, "_empty.zip"]:
        (input_dir / name).parent.mkdir(exist_ok=True)
        (input_dir / name).write_bytes(
            build_zip([("ratings.dat", "1::2::3::4")]) if name in valid_names else b""
        )
    joined_df = load_archives(spark, str(input_dir), f"{tmp_path}/out")
    assert (
        joined_df.count()
        == joined_df.select("archive_id").distinct().count()
        == len(valid_names)
    )
    assert_rows_equal(
        Table(spark, f"{tmp_path}/out/quarantine").read().select("file_name"),
        [("_empty.zip",)],
    )


@pytest.mark.parametrize(
    "names",
    [["2024_jan.zip", "2024_feb.zip"], ["export.zip"]],
    ids=["shared", "missing"],
)
def test_numbered_archives_require_unique_id_prefix(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).touch()
    with pytest.raises(ValueError, match="id of its own"):
        read_archive_folder(spark, str(tmp_path), numbered=True)


def test_reads_archives_from_viewfs_mount(spark, tmp_path):
    write_archives(
        tmp_path, [(1, "export.zip", build_zip([("ratings.dat", "1::2::3::4")]))]
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.deliveries.link./inbox", tmp_path.as_uri()
    )
    lines_df = read_members(read_archive_folder(spark, "viewfs://deliveries/inbox"))
    assert_rows_equal(
        lines_df.select("file_name", "line_text"), [("1_export.zip", "1::2::3::4")]
    )


def test_load_archives_accounts_for_every_line_and_is_idempotent(
    spark, tmp_path, awkward_dir, either_join
):
    folder = write_archives(
        tmp_path / "in", awkward_tables.build_tables()["rating_archives"]
    )
    archive_rows = brute_force.table(awkward_dir, "rating_archives")
    for _ in range(2):
        joined_df = load_archives(spark, folder, f"{tmp_path}/out", numbered=True)
    assert_rows_equal(
        joined_df,
        [tuple(row.values()) for row in brute_force.join_archives(archive_rows)],
    )

    lines, unreadable_ids = brute_force.read_archive_lines(archive_rows)
    bad_ratings = [
        line
        for line in lines
        if "ratings" in line[1] and not brute_force.rating_record(line[3])
    ]
    bad_movies = [
        line
        for line in lines
        if "movies" in line[1] and line[3][:1] in ("", "x", "\ufeff")
    ]
    quarantine_df = Table(spark, f"{tmp_path}/out/quarantine").read()
    assert quarantine_df.filter("reason IS NULL").isEmpty()
    bad_archives = [(archive_id, None, None, None) for archive_id in unreadable_ids]
    assert_rows_equal(
        quarantine_df.select(*LINE_COLUMNS), bad_ratings + bad_movies + bad_archives
    )


def test_load_text_files_joins_catalog_and_quarantines_invalid_lines(spark, tmp_path):
    write_lines(
        tmp_path / "ratings/monday/ratings.dat",
        ["1::10::5::1", "1::20::3.5::2", "1::10::NA::3"],
    )
    write_lines(tmp_path / "ratings/tuesday/ratings.dat", ["2::99::0.5::4", "2::99"])
    write_lines(tmp_path / "ratings/tuesday/_late.dat", ["3::10::1::5"])
    write_lines(tmp_path / "catalog/_SUCCESS", [])
    write_lines(
        tmp_path / "catalog/movies.dat",
        ["10", "20::One::War", "20::Two::War", "x::Three::War"],
    )
    joined_df = load_text_files(
        spark, f"{tmp_path}/ratings", f"{tmp_path}/catalog", f"{tmp_path}/out"
    )
    assert_rows_equal(
        joined_df,
        [
            (1, 10, 5, 1, "", ""),
            (1, 20, 3.5, 2, "One", "War"),
            (1, 20, 3.5, 2, "Two", "War"),
            (2, 99, 0.5, 4, None, None),
            (3, 10, 1, 5, "", ""),
        ],
    )
    assert_rows_equal(
        Table(spark, f"{tmp_path}/out/quarantine").read().select("line_text", "reason"),
        [
            ("1::10::NA::3", "invalid rating"),
            ("2::99", "wrong number of fields"),
            ("x::Three::War", "invalid movie_id"),
        ],
    )


def test_join_preserves_all_duplicates_of_skewed_catalog_key(
    spark, tmp_path, either_join
):
    ratings_path = write_lines(
        tmp_path / "ratings.dat",
        ["1::10::5::1", "2::10::4::1", "1::20::3::1", "1::30::3::1"],
    )
    catalog_path = write_lines(
        tmp_path / "movies.dat", ["10::Again::War"] * 25_001 + ["20::Twice::War"] * 2
    )
    joined_df = load_text_files(spark, ratings_path, catalog_path, f"{tmp_path}/out")
    assert_rows_equal(
        joined_df.groupBy("title").count(), [("Again", 50_002), ("Twice", 2), (None, 1)]
    )


def test_export_tab_separated_changes_only_the_delimiter(spark, tmp_path, awkward_dir):
    records.export_tab_separated(spark, awkward_dir, str(tmp_path))
    folder = Path(
        VersionedFolder(spark, f"{tmp_path}/tab_separated").current()[-1].path
    )
    exported_lines = [
        line.decode()
        for file in folder.glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert sorted(exported_lines) == sorted(
        line.replace("::", "\t") for line in RATING_LINES
    )


def test_upsert_ratings_is_restartable_and_idempotent(
    spark, tmp_path, awkward_dir, stop_before_commit
):
    stop_before_commit("/_commits/0+2")
    with pytest.raises(RuntimeError, match="on purpose"):
        records.upsert_ratings(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        read_upserted(spark, f"{tmp_path}/current_ratings").select("origin").distinct(),
        [("history",)],
    )
    for _ in range(2):
        merged_df = records.upsert_ratings(spark, awkward_dir, str(tmp_path))
        assert_tables_equal(
            merged_df, run_sql(records.CURRENT_RATINGS_SQL, awkward_dir)
        )


def test_upsert_catalog_is_restartable_and_idempotent(
    spark, tmp_path, awkward_dir, stop_before_commit
):
    stop_before_commit("/catalog/_commits/0+2")
    with pytest.raises(RuntimeError, match="on purpose"):
        records.upsert_catalog(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        merged_df = records.upsert_catalog(spark, awkward_dir, str(tmp_path))
        assert_tables_equal(merged_df, run_sql(records.MERGED_CATALOG_SQL, awkward_dir))
    quarantine_df = Table(spark, f"{tmp_path}/quarantine").read()
    assert_rows_equal(
        quarantine_df.select("line_text"), [("",), ("x::Bad Id (2000)::Drama",)]
    )


def test_upsert_catalog_can_revert_previous_update(spark, tmp_path):
    for i, title in enumerate(["New", "Newer", "New"]):
        tables = {
            "movies": [(1, "Old", "War")],
            "movie_lines": [(1, "movies.dat", f"1::{title}::War")],
        }
        merged_df = records.upsert_catalog(
            spark,
            awkward_tables.write_tables(tmp_path / str(i), tables),
            f"{tmp_path}/out",
        )
        assert_rows_equal(merged_df, [(1, title, "War", "updated")])


def test_invalid_ratings_are_stored_with_failed_checks(spark, tmp_path):
    ratings = [
        (1, 1, 1, 4.0, 9),
        (2, None, 5, 3.75, 9),
        (3, None, 5, 3.75, 9),
        (4, 1, None, None, 9),
    ]
    data_dir = awkward_tables.write_tables(
        tmp_path / "in", {"ratings": ratings, "movies": [(1, "Title", "War")]}
    )
    profiling.validate_ratings(spark, data_dir, f"{tmp_path}/out")
    assert dict(
        Table(spark, f"{tmp_path}/out/failed_rows")
        .read()
        .select("rating_id", "failed_checks")
        .collect()
    ) == {
        2: ["no_user", "unknown_movie", "off_scale"],
        3: ["no_user", "unknown_movie", "off_scale", "repeated"],
        4: ["no_movie", "no_rating"],
    }


def test_stored_splits_and_excluded_rows_cover_all_ratings(
    spark, tmp_path, awkward_dir
):
    splitting.split_train_test_validation(spark, awkward_dir, str(tmp_path))
    splits_df, excluded_df = (
        Table(spark, f"{tmp_path}/{name}").read() for name in ("splits", "set_aside")
    )
    is_finite = "coalesce(isfinite(rating), false)"
    assert_tables_equal(
        splits_df.drop("split"),
        run_sql(f"{profiling.ENRICHED_RATINGS_SQL} WHERE {is_finite}", awkward_dir),
    )
    assert_tables_equal(
        excluded_df, run_sql(f"FROM ratings WHERE NOT {is_finite}", awkward_dir)
    )
