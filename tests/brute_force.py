"""Brute-force reference implementations of the library's computations, operating on lists of dicts."""

from __future__ import annotations

import hashlib
import io
import math
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq

EFFECT_KEYS = {"movie": "movie_id", "user": "user_id", "genres": "genres"}
DEFAULT_PENALTIES = {"movie_id": 2.0, "user_id": 5.0, "genres": 1.0}
PENALTY_GRID = [step / 4 for step in range(41)]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rated(data_dir: str, name: str) -> list[dict]:
    """Return the rows with a finite rating, left-joined to their movie's genres."""
    genres_by_movie = {
        movie["movie_id"]: movie["genres"] for movie in table(data_dir, "movies")
    }
    rows = (
        row
        for row in table(data_dir, name)
        if row["rating"] is not None and math.isfinite(row["rating"])
    )
    return [{**row, "genres": genres_by_movie.get(row["movie_id"])} for row in rows]


def group_by(rows: Iterable[dict], key: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


class Model:
    def __init__(
        self, rows: Sequence[dict], penalties: dict[str, float] = DEFAULT_PENALTIES
    ):
        self.rows, self.penalties = rows, penalties
        self.mu = fmean(row["rating"] for row in rows)
        self.effects = {key: {} for key in penalties}
        self.sweep()

    def predict(self, row: dict, exclude_key: str | None = None) -> float:
        return self.mu + sum(
            biases.get(row[key], 0)
            for key, biases in self.effects.items()
            if key != exclude_key
        )

    def refitted(self, key: str) -> dict:
        return {
            value: sum(row["rating"] - self.predict(row, key) for row in rows)
            / (len(rows) + self.penalties[key])
            for value, rows in group_by(self.rows, key).items()
        }

    def sweep(self) -> None:
        for key in self.effects:
            self.effects[key] = self.refitted(key)

    def rmse(self, rows: Iterable[dict]) -> float:
        return math.sqrt(
            fmean((row["rating"] - self.predict(row)) ** 2 for row in rows)
        )

    def objective(self) -> float:
        l2_penalty = sum(
            self.penalties[key] * bias**2
            for key, biases in self.effects.items()
            for bias in biases.values()
        )
        return len(self.rows) * self.rmse(self.rows) ** 2 + l2_penalty


def filter_known_keys(
    rows: Iterable[dict],
    reference_rows: Sequence[dict],
    keys: Iterable[str] = EFFECT_KEYS.values(),
) -> list[dict]:
    known_values = {key: {row[key] for row in reference_rows} for key in keys}
    return [
        row
        for row in rows
        if all(row[key] in known_values[key] for key in known_values)
    ]


def stratify(rows: Sequence[dict], label: str, seed: int = 1) -> dict[int, list[dict]]:
    bin_edges = np.unique(
        np.quantile([row["rating"] for row in rows], [0, 0.25, 0.5, 0.75, 1])
    )[1:]
    shuffled = sorted(
        rows,
        key=lambda row: hashlib.md5(
            f"{seed}:{label}:{row['rating_id']}".encode()
        ).hexdigest(),
    )
    return group_by(
        (
            {**row, "stratum": int((bin_edges < row["rating"]).sum())}
            for row in shuffled
        ),
        "stratum",
    )


def split_holdout(
    rows: Sequence[dict],
    label: str,
    keys: Iterable[str] = EFFECT_KEYS.values(),
    seed: int = 1,
    one_in: int = 10,
) -> tuple[list[dict], list[dict]]:
    sampled, remaining = [], []
    for stratum_rows in stratify(rows, label, seed).values():
        sample_size = -(-len(stratum_rows) // one_in)
        sampled += stratum_rows[:sample_size]
        remaining += stratum_rows[sample_size:]
    holdout = filter_known_keys(sampled, remaining, keys)
    holdout_ids = {row["rating_id"] for row in holdout}
    return [row for row in rows if row["rating_id"] not in holdout_ids], holdout


def compute_study_report(
    joined_rows: Sequence[dict], **study_kwargs
) -> list[tuple[int, int, float]]:
    """Return the step, scored row count and RMSE for each of the seven report rows."""
    occurrences, rows = defaultdict(int), []
    for row in sorted(
        joined_rows,
        key=lambda row: (row["rating"], row["genres"] is not None, row["genres"] or ""),
    ):
        record_key = f"{row['user_id']}:{row['movie_id']}:{row['ts']}"
        occurrences[record_key] += 1
        rows.append({**row, "rating_id": f"{record_key}:{occurrences[record_key]}"})
    return study(rows, **study_kwargs)


def study(
    rows: Sequence[dict],
    keys: Iterable[str] = EFFECT_KEYS.values(),
    grid: Sequence[float] = PENALTY_GRID,
    repeats: int = 5,
    **split_kwargs,
) -> list[tuple[int, int, float]]:
    dev, validation = split_holdout(rows, "validation", keys, **split_kwargs)
    train, test = split_holdout(dev, "test", keys, **split_kwargs)
    tuning_splits = [
        split_holdout(train, f"tune{rep + 1}", keys, **split_kwargs)
        for rep in range(repeats)
    ]

    def find_best_penalty(key: str, fit_rows: list[dict], holdout: list[dict]) -> float:
        return min(
            grid,
            key=lambda penalty: round(
                Model(fit_rows, {key: penalty}).rmse(holdout), 12
            ),
        )

    tuned_penalties = {
        key: fmean(find_best_penalty(key, *split) for split in tuning_splits)
        for key in keys
    }
    model_configs = [
        {},
        *({key: 0} for key in tuned_penalties),
        dict.fromkeys(tuned_penalties, 0),
        tuned_penalties,
    ]
    report = [
        (step, len(test), Model(train, config).rmse(test))
        for step, config in enumerate(model_configs, start=1)
    ]
    return [
        *report,
        (
            len(report) + 1,
            len(validation),
            Model(dev, tuned_penalties).rmse(validation),
        ),
    ]


def read_archive_lines(
    archives: Iterable[dict],
) -> tuple[list[tuple[int, str, int, str]], set[int]]:
    """Return (archive ID, member name, line number, text) per rating or movie line, and the unreadable archives' IDs."""
    lines, unreadable_ids = [], set()
    for archive in archives:
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"]))
            names = [
                name
                for name in zip_file.namelist()
                if name.split("/")[-1] in ("ratings.dat", "movies.dat")
            ]
            members = {name: zip_file.read(name) for name in names}
        except (zipfile.BadZipFile, zlib.error):
            unreadable_ids.add(archive["archive_id"])
            continue
        for name, content in members.items():
            for line_no, line in enumerate(content.splitlines(), start=1):
                lines.append(
                    (
                        archive["archive_id"],
                        name,
                        line_no,
                        line.decode(errors="replace"),
                    )
                )
    return lines, unreadable_ids


def _parse_long(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def rating_record(line: str) -> tuple[int, int, float, int] | None:
    fields = line.split("::")
    if len(fields) != 4 or not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", fields[2]):
        return None
    record = (
        _parse_long(fields[0]),
        _parse_long(fields[1]),
        float(fields[2]),
        _parse_long(fields[3]),
    )
    return record if None not in record and math.isfinite(record[2]) else None


def parse_archive_ratings(archives: Iterable[dict]) -> list[tuple]:
    """Return the archive ID, member name, line number and four parsed fields of every well-formed rating line."""
    lines = [
        line
        for line in read_archive_lines(archives)[0]
        if line[1].endswith("ratings.dat")
    ]
    return [
        (*line[:3], *record) for line in lines if (record := rating_record(line[3]))
    ]


def join_archives(archives: Sequence[dict]) -> list[dict]:
    catalog = defaultdict(list)
    for _, member, _, line in read_archive_lines(archives)[0]:
        if member.endswith("movies.dat"):
            movie, title, genres = [*line.split("::", 2), "", ""][:3]
            catalog[_parse_long(movie)].append((title, genres))
    columns = ["archive_id", "user_id", "movie_id", "rating", "ts", "title", "genres"]
    return [
        dict(zip(columns, (archive_id, *record, *entry)))
        for archive_id, _, _, *record in parse_archive_ratings(archives)
        for entry in catalog.get(record[1], [(None, None)])
    ]


def components(edges: Sequence[tuple[int, int]]) -> list[tuple[str, int, int, int]]:
    """Return each user and movie node's type and ID, with its connected component's smallest movie ID and edge count."""
    neighbours = defaultdict(list)
    for user, movie in edges:
        neighbours["user", user].append(("movie", movie))
        neighbours["movie", movie].append(("user", user))
    result, visited = [], set()
    for root in sorted(neighbours):
        if root in visited:
            continue
        visited.add(root)
        component = [root]
        for node in component:
            unvisited = set(neighbours[node]) - visited
            visited |= unvisited
            component += unvisited
        n_edges = sum(len(neighbours[node]) for node in component) // 2
        result += [(*node, root[1], n_edges) for node in component]
    return result
