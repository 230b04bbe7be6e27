"""Streaming jobs that ingest ratings into tables. Each returns its output table after the stream terminates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, struct

from effectframe.functions.features import is_finite
from effectframe.functions.records import RATING_FIELDS
from effectframe.operators.joins import join_lookups
from effectframe.plans import sql_parts as sql
from effectframe.plans.inputs import RatingTables, resolve_output_dir
from effectframe.sources.archives import (
    RATINGS_MEMBER,
    ArchiveFolder,
    validate_archive_ids,
    is_member,
    read_members,
)
from effectframe.sources.deliveries import QUARANTINE, check_rating_lines
from effectframe.sources.tables import (
    BATCH_BYTES_PER_CORE,
    stream_options,
    stream_table,
)
from effectframe.storage.files import Location
from effectframe.storage.scratch import scratch_scope, create_local_df, stage
from effectframe.storage.tables import Table
from effectframe.streaming.runner import (
    Pace,
    read_deduplicated_messages,
    run_stream,
    upsert_stream_to_table,
    start,
    await_any_termination,
)

_ARRIVAL_SCHEMA = "file_name string, archive_id long, size long"


class ArchiveInbox:
    """A landing directory for archives and its arrival log. Producers must move completed files into place.

    The directory is listed once per poll rather than once per micro-batch. New archives are recorded in one log
    file per micro-batch, and the stream reads this log as its source.
    """

    def __init__(self, archives: ArchiveFolder, log_dir: str, pace: Pace):
        self.spark = archives.spark
        self.archives = archives
        self.log_dir = log_dir
        self.pace = pace

    def log_arrivals(self) -> None:
        """Log new archives. Each log file is written atomically, so a restart only adds the missing entries."""
        with scratch_scope():
            listing = self.archives.list()
            if has_log := Location(self.spark, self.log_dir).is_folder():
                logged = self.spark.read.schema(_ARRIVAL_SCHEMA).parquet(self.log_dir)
                validate_archive_ids(listing.unionByName(logged))
                listing = listing.join(logged, "file_name", "left_anti")
            new_archives = stage(listing, {"bytes": "coalesce(sum(size), 0)"})
            if new_archives.n_rows or not has_log:
                batch_bytes = (
                    BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
                )
                batches = new_archives.frame.repartition(
                    max(math.ceil(new_archives.totals["bytes"] / batch_bytes), 1),
                    "archive_id",
                )
                writer = batches.write.option(
                    "maxRecordsPerFile", self.pace.files_per_batch or 0
                )
                writer.parquet(self.log_dir, "append")

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(_ARRIVAL_SCHEMA)
        return reader.options(**stream_options(self.spark, files_per_batch=1)).parquet(
            self.log_dir
        )


def watch_archive_folder(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    pace: Pace = Pace(),
    numbered: bool = False,
) -> DataFrame:
    """Append valid rating lines from each new zip file to ``ratings``, and invalid input to ``quarantine``."""
    ratings = Table(spark, f"{output_dir}/ratings")
    quarantine = Table(spark, f"{output_dir}/{QUARANTINE}")
    inbox = ArchiveInbox(
        ArchiveFolder(spark, archive_dir, numbered), f"{output_dir}/arrivals", pace
    )
    inbox.log_arrivals()

    def read_and_validate_lines(arrivals: DataFrame) -> DataFrame:
        lines = read_members(inbox.archives.open(arrivals))
        return check_rating_lines(
            lines.filter(is_member(RATINGS_MEMBER) | isnotnull("reason"))
        )

    def split_by_table(lines: DataFrame) -> dict[Table, DataFrame]:
        valid_df = lines.filter("reason IS NULL").select(
            "archive_id", "member_name", "line_no", *RATING_FIELDS
        )
        return {
            quarantine: lines.filter("reason IS NOT NULL").drop(*RATING_FIELDS),
            ratings: valid_df,
        }

    def write_batch(arrivals: DataFrame, label: str) -> None:
        for table, df in split_by_table(
            stage(read_and_validate_lines(arrivals)).frame
        ).items():
            table.append(df, label)

    for table, df in split_by_table(
        read_and_validate_lines(create_local_df(spark, [], _ARRIVAL_SCHEMA))
    ).items():
        table.create(df.schema)
    polling_kwargs = (
        {"chore": inbox.log_arrivals, "pause": pace.seconds(spark)}
        if pace.interval
        else {}
    )
    await_any_termination(
        start(inbox.stream(), f"{output_dir}/checkpoint", write_batch, pace),
        **polling_kwargs,
    )
    return ratings.read()


def stream_ingest_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append deduplicated feed messages to ``joined`` with title and genres. Quarantine those without a finite rating."""
    folder = resolve_output_dir(spark, output_dir)
    catalog = RatingTables(spark, data_dir).catalog
    joined = Table(spark, f"{folder}/joined")
    quarantine = Table(spark, f"{folder}/{QUARANTINE}")

    def write_batch(messages: DataFrame, label: str) -> None:
        has_finite_rating = is_finite("rating").eqNullSafe(True)
        quarantine.append(
            messages.filter(~has_finite_rating).withColumn(
                "reason", lit("no finite rating")
            ),
            label,
        )
        joined.append(join_lookups(messages.filter(has_finite_rating), catalog), label)

    stream = read_deduplicated_messages(spark, data_dir, pace)
    joined.create(
        stream.withColumns(
            dict.fromkeys(["title", "genres"], lit(None).cast("string"))
        ).schema
    )
    run_stream(stream, folder, write_batch, pace)
    return joined.read()


LANDED_FEED_SQL = sql.build_query(sql.FEED, "FROM feed")


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the latest rating per user and movie into ``current_ratings``. Late events never overwrite newer ones."""
    folder = resolve_output_dir(spark, output_dir)
    keys = ["user_id", "movie_id"]
    feed = stream_table(spark, data_dir, "rating_feed", pace.files_per_batch).filter(
        is_finite("rating")
    )
    # Duplicate deliveries do not affect max(), so no deduplication state is needed.
    latest = (
        feed.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.max(struct("ts", "event_id", "rating")).alias("newest"))
    )
    updates = latest.select(*keys, "newest.event_id", "newest.rating", "newest.ts")
    return upsert_stream_to_table(updates, folder, "current_ratings", keys, pace)


LATEST_FEED_RATINGS_SQL = sql.build_query(
    sql.FEED,
    """SELECT user_id, movie_id, event_id, rating, ts FROM feed WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1""",
)
