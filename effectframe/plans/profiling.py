"""Jobs that enrich, validate and profile the rating history before model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from effectframe.functions.features import genre_count, is_finite, is_valid_rating
from effectframe.functions.records import RATING_FIELDS
from effectframe.models.training import aggregate_per_effect
from effectframe.operators.duplicates import flag_duplicates
from effectframe.operators.joins import Lookup, join_lookups
from effectframe.operators.sampling import share_rounded_up
from effectframe.operators.sketches import approx_quantile_bins, approx_distinct
from effectframe.plans import sql_parts as sql
from effectframe.plans.inputs import RatingTables, resolve_output_dir
from effectframe.sources.tables import read_table
from effectframe.storage.scratch import measure_size
from effectframe.storage.tables import publish

PREVIEW_ROWS = 6
HEAVY_HITTER_FRACTION = 0.01


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join ratings to the catalog, adding title and genres (null for movies missing from the catalog)."""
    tables = RatingTables(spark, data_dir)
    return join_lookups(tables.read("ratings"), tables.catalog)


ENRICHED_RATINGS_SQL = (
    "SELECT r.*, title, genres FROM ratings r LEFT JOIN movies USING (movie_id)"
)


def preview_ratings(
    spark: SparkSession, data_dir: str, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n_rows`` of ``enrich_ratings`` by id, filtering the catalog to their movies before joining."""
    preview_df = (
        read_table(spark, data_dir, "ratings").orderBy("rating_id").limit(n_rows)
    )
    movies_df = read_table(spark, data_dir, "movies").join(
        broadcast(preview_df), "movie_id", "left_semi"
    )
    return preview_df.join(broadcast(movies_df), "movie_id", "left").select(
        *preview_df.columns, "title", "genres"
    )


FIRST_RATINGS_SQL = f"{ENRICHED_RATINGS_SQL} ORDER BY rating_id LIMIT 6"


def _aggregate_per_movie(tables: RatingTables) -> DataFrame:
    """Compute the row count, finite-rating count and rating sum per rated movie, left joined to the catalog."""
    finite_rating = when(is_finite("rating"), col("rating"))
    aggs = [
        count("*").alias("n_rows"),
        count(finite_rating).alias("n_rated"),
        F.sum(finite_rating).alias("total"),
    ]
    return (
        tables.read("ratings")
        .groupBy("movie_id")
        .agg(*aggs)
        .join(tables.read("movies"), "movie_id", "left")
    )


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, exact distinct key counts and mean rating of ``enrich_ratings``, aggregating before joining."""
    tables = RatingTables(spark, data_dir)
    n_columns = len({*tables.read("ratings").columns, *tables.read("movies").columns})
    users_df = tables.read("ratings").select("user_id").distinct()
    return (
        _aggregate_per_movie(tables)
        .unionByName(users_df, allowMissingColumns=True)
        .selectExpr(
            "coalesce(sum(n_rows), 0) AS n_rows",
            f"{n_columns} AS n_columns",
            "count(user_id) AS n_users",
            "count(movie_id) AS n_movies",
            "count(DISTINCT genres) AS n_genres",
            "coalesce(sum(n_rated), 0) AS n_rated",
            "try_divide(sum(total), sum(n_rated)) AS mean_rating",
        )
    )


RATINGS_SUMMARY_SQL = f"""
SELECT count(*) AS n_rows, 7 AS n_columns, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT genres) AS n_genres, count(*) FILTER (isfinite(rating)) AS n_rated,
       avg(rating) FILTER (isfinite(rating)) AS mean_rating
FROM ({ENRICHED_RATINGS_SQL})"""


def validate_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count failures per data quality check, and write failing rows with their check names to ``failed_rows``."""
    ratings_df = read_table(spark, data_dir, "ratings")
    catalog_ids = measure_size(
        read_table(spark, data_dir, "movies").selectExpr("movie_id", "true AS listed")
    )
    df = join_lookups(
        flag_duplicates(ratings_df, RATING_FIELDS, "rating_id"),
        Lookup(("movie_id",), catalog_ids),
    )
    has_rating = is_finite("rating").eqNullSafe(True)
    checks = {
        "no_user": isnull("user_id"),
        "no_movie": isnull("movie_id"),
        "unknown_movie": isnotnull("movie_id") & isnull("listed"),
        "no_rating": ~has_rating,
        "off_scale": has_rating & ~is_valid_rating("rating"),
        "repeated": col("repeated"),
    }
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    invalid_df = df.filter(greatest(*checks.values())).select(
        *ratings_df.columns, failed_checks.alias("failed_checks")
    )
    published_df = publish(
        invalid_df, f"{resolve_output_dir(spark, output_dir)}/failed_rows"
    )
    counts_df = published_df.agg(
        *(
            count_if(array_contains("failed_checks", name)).alias(name)
            for name in checks
        )
    )
    n_rows = lit(ratings_df.count()).cast("long")
    return counts_df.unpivot([], list(checks), "check_name", "n_failed").withColumn(
        "n_rows", n_rows
    )


FAILED_CHECKS_SQL = """
SELECT check_name, n_failed, n_rows
FROM (SELECT count(*) AS n_rows,
             count(*) FILTER (user_id IS NULL) AS no_user,
             count(*) FILTER (movie_id IS NULL) AS no_movie,
             count(*) FILTER (movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
             count(*) FILTER (rating IS NULL OR NOT isfinite(rating)) AS no_rating,
             count(*) FILTER (isfinite(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS off_scale,
             count(*) FILTER (rating_id > first_id) AS repeated
      FROM (SELECT *, min(rating_id) OVER (PARTITION BY user_id, movie_id, rating, ts) AS first_id FROM ratings))
UNPIVOT (n_failed FOR check_name IN (no_user, no_movie, unknown_movie, no_rating, off_scale, repeated))"""


def ratings_by_genre_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per genre count and its deviation from the global mean."""
    movie_stats_df = _aggregate_per_movie(RatingTables(spark, data_dir)).filter(
        "n_rated > 0"
    )
    group_stats_df = movie_stats_df.groupBy(
        genre_count("genres").alias("genre_count")
    ).agg(
        F.sum("n_rated").alias("n_ratings"),
        count("movie_id").alias("n_movies"),
        F.sum("total").alias("total"),
    )
    group_mean = col("total") / col("n_ratings")
    global_window = Window.partitionBy()
    global_mean = F.sum("total").over(global_window) / F.sum("n_ratings").over(
        global_window
    )
    return group_stats_df.withColumns(
        {"mean_rating": group_mean, "bias": group_mean - global_mean}
    ).drop("total")


RATINGS_BY_GENRE_COUNT_SQL = sql.build_query(
    sql.HISTORY,
    f"""SELECT {sql.GENRE_COUNT} AS genre_count, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
               avg(rating) AS mean_rating, avg(rating) - (SELECT avg(rating) FROM history) AS bias
        FROM history GROUP BY 1""",
)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and approximate distinct user and movie counts per genres value."""
    tables = RatingTables(spark, data_dir)
    by_genres = join_lookups(tables.history(), tables.genres).groupBy("genres")
    return by_genres.agg(
        count("*").alias("n_ratings"),
        approx_distinct("user_id").alias("n_users"),
        approx_distinct("movie_id").alias("n_movies"),
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Find heavy hitters (e.g. shared accounts): movies, users and genres values with at least ``share`` of ratings.

    Counts are exact. A sketch over movies would miss genres values that are frequent through many low-frequency movies.
    """
    tables = RatingTables(spark, data_dir)
    df = tables.read("ratings")
    counts_df = aggregate_per_effect(df, tables.effects(), {"n_estimate": "count(*)"})
    return counts_df.filter(
        isnotnull("key_value")
        & (col("n_estimate") >= share_rounded_up(share)(df.count()))
    )


HEAVY_KEYS_SQL = sql.build_query(
    sql.with_genres("history", "ratings", "true"),
    " UNION ALL ".join(
        f"""SELECT '{effect}' AS effect, {key}::VARCHAR AS key_value, count(*) AS n_estimate
            FROM history WHERE {key} IS NOT NULL
            GROUP BY {key} HAVING 100 * count(*) >= (SELECT count(*) FROM history)"""
        for effect, key in sql.NAMED_KEYS.items()
    ),
)


def approx_target_quartiles(
    spark: SparkSession,
    data_dir: str,
    table: str = "lineitem",
    target: str = "l_extendedprice",
) -> DataFrame:
    """Compute near-exact quartile boundaries of a large continuous target, with the exact row count of each bin."""
    return approx_quantile_bins(
        read_table(spark, data_dir, table), target
    ).withColumnRenamed("band", "quartile")
