"""Small test tables covering edge cases. All data is synthetic, including the malformed lines and corrupt archives."""

from __future__ import annotations

import io
import math
import os
import random
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_RATING_FIELDS = {"user_id": _ID, "movie_id": _ID, "rating": _NUMBER, "ts": _ID}
_LINE_FIELDS = {"line_id": _ID, "file_name": _TEXT, "line_text": _TEXT}

SCHEMAS = {
    "ratings": {"rating_id": _ID, **_RATING_FIELDS},
    "movies": {"movie_id": _ID, "title": _TEXT, "genres": _TEXT},
    "probe_ratings": {"probe_id": _ID, **_RATING_FIELDS},
    "rating_feed": {"event_id": _ID, **_RATING_FIELDS, "arrived_at": _TIME},
    "score_requests": {
        "request_id": _ID,
        "user_id": _ID,
        "movie_id": _ID,
        "requested_at": _TIME,
    },
    "rating_lines": _LINE_FIELDS,
    "movie_lines": _LINE_FIELDS,
    "rating_archives": {
        "archive_id": _ID,
        "file_name": _TEXT,
        "zip_bytes": pa.binary(),
    },
    "orders": {"o_orderkey": _ID, "o_totalprice": _NUMBER},
    "lineitem": {
        "l_partkey": _ID,
        "l_suppkey": _ID,
        "l_returnflag": _TEXT,
        "l_linestatus": _TEXT,
        "l_extendedprice": _NUMBER,
    },
}

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
GENRES = [
    None,
    "",
    "Drama",
    "drama",
    "Drama ",
    "Drama|War",
    "War|Drama",
    "Drama|Drama|",
    "|",
    "(unsorted)",
    "é|é",
]

RATING_LINES = [
    "1::10::5::838985046",
    "1::10::5::838985046",
    "1::20::3.5::838983525",
    "2::99::0.5::868245777",
    " +007 :: -30 :: -0.50 :: 0 ",
    f"{HIGHEST_ID}::{LOWEST_ID}::10::000000000000000000000000001",
    f"{HIGHEST_ID + 1}::10::4::1",
    "1::10::" + "9" * 400 + "::1",
    "",
    "::::::",
    "1::10::4",
    "1::10::4::1::app",
    "1:::10::4::1",
    "1\t10\t4\t1",
    "1\t::10::4::1",
    "1::10::4::1\u2028",
    '"1::10::4::1',
    "user::movie::rating::time",
    *(
        f"1::10::{rating}::1"
        for rating in [
            "NA",
            "NaN",
            "Infinity",
            "3,5",
            "3.",
            ".5",
            "1e1",
            "4d",
            "４",
            "",
        ]
    ),
    "1.0::10::4::1",
]

MOVIE_LINES = [
    "10::Harbor Lights (1995)::Comedy|Romance",
    "20::Orbit: Part II, The (2001)::Sci-Fi",
    "20::Orbit, listed again::Sci-Fi|War",
    '-30::"Été" Again (1989)::Drama',
    "40::No Genre Field (1970)",
    "50::Odd::Title (1999)::War",
    "60::Ends in a colon:::Drama",
    ' 7 ::"Unclosed \\:: padded ',
    "2",
    "3::Title 3::drama",
    "x::Bad Id (2000)::Drama",
    "",
]


def build_zip(
    members: Iterable[tuple[str, bytes | str]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def _build_archives(records: Sequence[tuple]) -> list[bytes]:
    lines = ["::".join(map(str, record)) for record in records]
    catalog = "\n".join(
        f"{movie}::Title {movie}::{GENRES[movie % 10 + 1]}" for movie in range(25)
    )
    small_zip = build_zip([("ratings.dat", "\r".join(lines[:40]) + "\r")])
    uncompressed_zip = build_zip(
        [("ratings.dat", "1::2::3::4\n"), ("movies.dat", "2::Intact::War\n")],
        zipfile.ZIP_STORED,
    )
    return [
        build_zip(
            [
                ("a/ratings.dat", "\r\n".join(lines[40:] + RATING_LINES)),
                ("b/ratings.dat", ""),
                ("notes.txt", "x"),
            ]
        ),
        build_zip(
            [
                ("movies.dat", catalog),
                ("deep/er/movies.dat", "\n".join(MOVIE_LINES) + "\n"),
            ]
        ),
        build_zip(
            [
                ("ratings.dat", "1::1::1::1"),
                ("ratings.dat", "2::2::2::2\n\n"),
                ("old_ratings.dat", "3::3::3::3"),
            ]
        ),
        build_zip(
            [
                (
                    "movies.dat",
                    b"\xef\xbb\xbf70::Marked::War\n99::Caf\xe9 \xf0\x9f\x8e::War\x0b\xc2\x85\n",
                )
            ]
        ),
        small_zip,
        small_zip,
        small_zip[: len(small_zip) // 2],
        uncompressed_zip.replace(b"Intact", b"Broken"),
        b"",
        b"no archive at all",
        build_zip([]),
    ]


def build_tables() -> dict[str, list[tuple]]:
    """Build skewed tables: one movie has a third of the ratings, one user a fifth, and one record over 100 duplicates."""
    rng = random.Random(5)

    def maybe_edge_case(value, edge_cases, probability=0.06):
        return rng.choice(edge_cases) if rng.random() < probability else value

    def generate_key(hot_key: int, hot_fraction: float, n_values: int):
        value = (
            hot_key
            if rng.random() < hot_fraction
            else int(n_values * rng.random() ** 3)
        )
        return maybe_edge_case(value, [None, None, -1, LOWEST_ID, HIGHEST_ID])

    def generate_record(key_range_scale: int = 1) -> tuple:
        user = generate_key(3, 0.2, 200 * key_range_scale)
        movie = generate_key(7, 0.33, 120 * key_range_scale)
        rating = (
            min(
                max(
                    round(4 + (movie or 0) % 4 + (user or 0) % 3 + rng.gauss(0, 1.5)), 1
                ),
                10,
            )
            / 2
        )
        month_start = datetime(
            rng.randint(2019, 2022), rng.randint(1, 12), 1, tzinfo=UTC
        )
        ts = int(month_start.timestamp()) + rng.choice([-1, 0, 40_000, 900_000])
        edge_timestamps = [
            None,
            0,
            -5,
            1,
            4_102_444_799,
            4_102_444_800,
            ts * 1000,
            HIGHEST_ID,
            LOWEST_ID,
        ]
        return (
            user,
            movie,
            maybe_edge_case(rating, [*NON_FINITE_VALUES, -1.0, 0.0, 3.75, 10.0]),
            maybe_edge_case(ts, edge_timestamps),
        )

    def add_ids(rows: Iterable[tuple]) -> list[tuple]:
        return [(7 * index - 50, *row) for index, row in enumerate(rows)]

    def generate_price():
        return maybe_edge_case(
            round(rng.lognormvariate(5, 1), 2),
            [*NON_FINITE_VALUES, 0.0, -12.5, 100.0, 100.0],
            0.15,
        )

    history = [generate_record() for _ in range(1400)] + [
        (3, 7, 4.0, 1_600_000_000)
    ] * 120
    history += rng.sample(history, 60)
    rng.shuffle(history)
    start_time = datetime(2024, 1, 1, tzinfo=UTC)
    feed = add_ids(
        (*generate_record(2), start_time + timedelta(minutes=minute))
        for minute in range(400)
    )
    feed += rng.choices(feed, k=80)
    rng.shuffle(feed)
    flags = [None, "", "A", "a", "A "]
    return {
        "ratings": add_ids(history),
        "movies": [
            (
                movie,
                None if movie == 2 else f"Title {movie}",
                GENRES[movie % len(GENRES)] if movie < 200 else "Unrated",
            )
            for movie in [*range(0, 100), *range(110, 240), LOWEST_ID]
        ],
        "probe_ratings": add_ids(
            [generate_record(2) for _ in range(400)] + rng.choices(history, k=60)
        ),
        "rating_feed": feed,
        "score_requests": add_ids(
            (*generate_record(2)[:2], start_time) for _ in range(200)
        ),
        "rating_lines": add_ids(
            (f"drop {index % 3}/ratings.dat", line)
            for index, line in enumerate(RATING_LINES)
        ),
        "movie_lines": add_ids(("movies.dat", line) for line in MOVIE_LINES),
        "rating_archives": add_ids(
            ("export 1+1 (é).zip", content) for content in _build_archives(history)
        ),
        "orders": add_ids((generate_price(),) for _ in range(700)),
        "lineitem": [
            (
                generate_key(1, 0.33, 50),
                generate_key(1, 0, 9),
                *rng.choices(flags, k=2),
                generate_price(),
            )
            for _ in range(700)
        ],
    }


def append_parquet_file(folder: Path | str, table: str, rows: Sequence[tuple]) -> None:
    """Add one Parquet file to a table atomically, as streaming file sources require."""
    schema = pa.schema(SCHEMAS[table])
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        table_dir / f"_{name}",
    )
    (table_dir / f"_{name}").rename(table_dir / name)


def write_tables(
    folder: Path, tables: Mapping[str, Sequence[tuple]], n_files: int = 2
) -> str:
    for table, rows in tables.items():
        for part in range(n_files):
            append_parquet_file(folder, table, rows[part::n_files])
    return str(folder)


def write_archives(folder: Path, archives: Iterable[tuple[int, str, bytes]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for archive_id, file_name, content in archives:
        (folder / f"{archive_id}_{file_name}").write_bytes(content)
    return str(folder)


def write_files(folder: Path, contents: Mapping[str, str | bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def overwrite_preserving_metadata(file: Path, content: str | bytes) -> None:
    """Overwrite a file with content of the same size, preserving its modification time."""
    original_stat = file.stat()
    write_files(file.parent, {file.name: content})
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert file.stat().st_size == original_stat.st_size
