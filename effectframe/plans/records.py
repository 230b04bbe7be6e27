"""Ingestion jobs: read archives, parse and reformat raw lines, and upsert records into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from effectframe.functions.records import (
    CATALOG_FIELDS,
    RATING_FIELDS,
    catalog_rejection_reason,
    parse_catalog,
    parse_ratings,
    to_tab_separated,
)
from effectframe.operators.ranking import latest_per_key
from effectframe.plans import sql_parts as sql
from effectframe.plans.inputs import RatingTables, resolve_output_dir
from effectframe.sources.archives import read_members
from effectframe.sources.tables import read_table
from effectframe.sources.text import publish_lines
from effectframe.storage.scratch import stage
from effectframe.storage.tables import Table, format_batch_label, publish
from effectframe.storage.upserts import has_upserts, read_upserted, upsert


def scan_archive_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all lines of the archives' rating and catalog members. Corrupt archives are reported in ``unreadable``."""
    lines_df = stage(read_members(read_table(spark, data_dir, "rating_archives"))).frame
    unreadable_df = lines_df.filter("reason IS NOT NULL").select(
        "archive_id", "file_name", "reason"
    )
    publish(unreadable_df, f"{resolve_output_dir(spark, output_dir)}/unreadable")
    return lines_df.filter("reason IS NULL").select(
        "archive_id", "member_name", "line_no", "line_text"
    )


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw rating line into four typed fields, with an ``ok`` flag for well-formed lines."""
    parsed_df = parse_ratings(read_table(spark, data_dir, "rating_lines"))
    return parsed_df.select("line_id", "n_fields", *RATING_FIELDS, "ok")


def _parse_number_sql(
    expr: str, pattern: str = "[+-]?[0-9]+", kind: str = "BIGINT"
) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') THEN TRY_CAST({expr} AS {kind}) END"


_DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"

PARSED_RATING_LINES_SQL = f"""
SELECT line_id, n_fields, user_id, movie_id, rating, ts,
       n_fields = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL AS ok
FROM (SELECT line_id, string_split(line_text, '::') AS pieces, len(pieces)::INTEGER AS n_fields,
             {_parse_number_sql("pieces[1]")} AS user_id,
             {_parse_number_sql("pieces[2]")} AS movie_id,
             {_parse_number_sql("pieces[3]", _DECIMAL_PATTERN, "DOUBLE")} AS stars,
             CASE WHEN isfinite(stars) THEN stars END AS rating,
             {_parse_number_sql("pieces[4]")} AS ts
      FROM rating_lines)"""


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw catalog line into id, title and genres, with an ``ok`` flag for lines with a valid id."""
    return parse_catalog(read_table(spark, data_dir, "movie_lines")).select(
        "line_id", *CATALOG_FIELDS, "ok"
    )


PARSED_MOVIE_LINES_SQL = f"""
SELECT line_id, {_parse_number_sql("pieces[1]")} AS movie_id, coalesce(pieces[2], '') AS title,
       coalesce(array_to_string(pieces[3:], '::'), '') AS genres, movie_id IS NOT NULL AS ok
FROM (SELECT line_id, string_split(line_text, '::') AS pieces FROM movie_lines)"""


def export_tab_separated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tab-delimited rating lines to ``tab_separated``, for tools that require a single-character delimiter."""
    lines_df = read_table(spark, data_dir, "rating_lines").withColumn(
        "line_text", to_tab_separated("line_text")
    )
    publish_lines(lines_df, f"{resolve_output_dir(spark, output_dir)}/tab_separated")
    return lines_df


TAB_SEPARATED_LINES_SQL = "SELECT line_id, file_name, replace(line_text, '::', chr(9)) AS line_text FROM rating_lines"


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``current_ratings``, which holds the latest rating per user and movie.

    The table is initialized from the history on the first run. Conflicts are resolved by latest ``ts``, then feed over
    history, then highest record id. Late-arriving data therefore never overwrites a newer rating, and replaying a batch
    is idempotent.
    """
    tables = RatingTables(spark, data_dir)
    merge_keys = ["user_id", "movie_id"]

    def read_records(table: str, id_column: str, origin: str) -> DataFrame:
        valid_df = tables.rated(table).dropna(subset=merge_keys)
        return valid_df.select(
            *RATING_FIELDS,
            lit(origin).alias("origin"),
            col(id_column).alias("record_id"),
        )

    precedence = ["ts", col("origin") == "feed", "record_id"]
    target_path = f"{resolve_output_dir(spark, output_dir)}/current_ratings"
    if not has_upserts(spark, target_path):
        upsert(
            read_records("ratings", "rating_id", "history"),
            target_path,
            merge_keys,
            precedence,
        )
    upsert(
        read_records("rating_feed", "event_id", "feed"),
        target_path,
        merge_keys,
        precedence,
    )
    return read_upserted(spark, target_path).drop("record_id")


CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts, origin
FROM (SELECT rating_id AS record_id, user_id, movie_id, rating, ts, 'history' AS origin FROM ratings
      UNION ALL SELECT event_id, user_id, movie_id, rating, ts, 'feed' FROM rating_feed)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, origin, record_id DESC) = 1"""


def upsert_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert raw catalog lines into ``catalog`` and report each movie as inserted, updated or unchanged.

    The catalog is initialized from ``movies`` on the first run. Lines are deduplicated by movie, keeping the last one;
    lines without a valid id are written to ``quarantine``. The latest batch's change set is stored in ``changes``, so
    replaying that batch returns the same report.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    catalog_path = f"{base_dir}/catalog"
    if not has_upserts(spark, catalog_path):
        upsert(read_table(spark, data_dir, "movies"), catalog_path, ["movie_id"])

    lines_df = read_table(spark, data_dir, "movie_lines")
    parsed_df = parse_catalog(lines_df)
    publish(
        parsed_df.filter("NOT ok").select(
            *lines_df.columns, catalog_rejection_reason().alias("reason")
        ),
        f"{base_dir}/quarantine",
    )

    incoming_df = latest_per_key(
        parsed_df.filter("ok").select(*CATALOG_FIELDS, "line_id"),
        ["movie_id"],
        ["line_id"],
    )
    existing_df = read_upserted(spark, catalog_path).select(
        "movie_id", struct("title", "genres").alias("stored")
    )
    changed_df = incoming_df.join(existing_df, "movie_id", "left").filter(
        "NOT stored <=> struct(title, genres)"
    )
    fingerprint_expr = (
        "hex(coalesce(bit_xor(xxhash64(to_json(struct(movie_id, title, genres)))), 0))"
    )
    changes = Table(spark, f"{base_dir}/changes")
    changes.replace(
        changed_df.selectExpr(
            *CATALOG_FIELDS, "if(stored IS NULL, 'inserted', 'updated') AS outcome"
        ),
        label=incoming_df.selectExpr(fingerprint_expr).first()[0],
    )
    upsert(
        changes.read().drop("outcome"),
        catalog_path,
        ["movie_id"],
        label=format_batch_label(changes.newest().version),
    )
    outcomes_df = changes.read().select("movie_id", "outcome")
    return (
        read_upserted(spark, catalog_path)
        .join(outcomes_df, "movie_id", "left")
        .fillna({"outcome": "unchanged"})
    )


MERGED_CATALOG_SQL = sql.build_query(
    f"""delivered AS (
        FROM ({PARSED_MOVIE_LINES_SQL}) WHERE ok
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1)""",
    """SELECT movie_id, if(ok, d.title, m.title) AS title, if(ok, d.genres, m.genres) AS genres,
              CASE WHEN m.movie_id IS NULL THEN 'inserted'
                   WHEN ok AND (d.title IS DISTINCT FROM m.title OR d.genres IS DISTINCT FROM m.genres) THEN 'updated'
                   ELSE 'unchanged' END AS outcome
       FROM movies m FULL JOIN delivered d USING (movie_id)""",
)
