"""Batch and streaming readers for the rating service's Parquet tables, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effectframe.storage.files import Location

SCHEMAS = {
    "ratings": "rating_id long, user_id long, movie_id long, rating double, ts long",
    "movies": "movie_id long, title string, genres string",
    "probe_ratings": "probe_id long, user_id long, movie_id long, rating double, ts long",
    "rating_feed": "event_id long, user_id long, movie_id long, rating double, ts long, arrived_at timestamp",
    "score_requests": "request_id long, user_id long, movie_id long, requested_at timestamp",
    "rating_lines": "line_id long, file_name string, line_text string",
    "movie_lines": "line_id long, file_name string, line_text string",
    "rating_archives": "archive_id long, file_name string, zip_bytes binary",
}

# Approximate micro-batch input size per available core when processing a backlog.
BATCH_BYTES_PER_CORE = 32 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``, a file or folder. The schema is inferred for tables not in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int | str]:
    """Return file stream options that limit each micro-batch by file count if given, otherwise by size."""
    # By default, Spark skips late-arriving files whose modification time is a week older than the newest file's.
    options = {"maxFileAge": "36500d"}
    if files_per_batch is not None:
        return {**options, "maxFilesPerTrigger": files_per_batch}
    return {
        **options,
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism,
    }


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` as a stream of its existing and newly arriving files."""
    path = f"{data_dir}/{name}.parquet"
    if not Location(spark, path).is_folder():
        # The streaming file source accepts a single file only as a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**stream_options(spark, files_per_batch))
        .parquet(path)
    )
