"""Jobs that sample and split the ratings, and that validate or repair an existing holdout set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from effectframe.functions.features import is_finite
from effectframe.functions.records import RATING_FIELDS
from effectframe.operators.coverage import drop_known, flag_covered, flag_known
from effectframe.operators.joins import join_lookups
from effectframe.operators.quantiles import Bin
from effectframe.operators.sampling import stratified_sample
from effectframe.operators.splits import (
    DEFAULT_REPEATS,
    SplitRule,
    ThreeWaySplit,
    repeated_hold_outs,
    split_three_ways,
    split_two_ways,
)
from effectframe.plans import sql_parts as sql
from effectframe.plans.inputs import (
    RATING_KEYS,
    RATING_SPLIT,
    RatingTables,
    resolve_output_dir,
)
from effectframe.sources.tables import read_table
from effectframe.storage.tables import publish


def sample_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag an exact, seeded 10% sample, stratified by rating quartile."""
    flagged_df = stratified_sample(
        read_table(spark, data_dir, "ratings"), "rating", "rating_id"
    )
    return flagged_df.select("rating_id", "stratum", "picked")


RATING_SAMPLE_SQL = sql.build_query(
    sql.HISTORY,
    sql.sample_cte("marked", "history", "sample"),
    "SELECT rating_id, stratum, picked FROM marked",
)


def partition_by_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows selected by ``sample_stratified`` and their complement to ``sample``, partitioned by ``side``."""
    ratings_df = read_table(spark, data_dir, "ratings")
    flagged_df = stratified_sample(ratings_df, "rating", "rating_id")
    output_df = flagged_df.selectExpr(
        *ratings_df.columns, "if(picked, 'sample', 'rest') AS side"
    )
    return publish(
        output_df, f"{resolve_output_dir(spark, output_dir)}/sample", ["side"]
    )


SAMPLE_AND_REST_SQL = sql.build_query(
    sql.HISTORY,
    sql.sample_cte("marked", "history", "sample"),
    "SELECT rating_id, user_id, movie_id, rating, ts, if(picked, 'sample', 'rest') AS side FROM marked",
)


def sample_continuous_target(
    spark: SparkSession,
    data_dir: str,
    table: str = "orders",
    target: str = "o_totalprice",
    id_column: str = "o_orderkey",
) -> DataFrame:
    """Flag an exact 10% stratified sample of a table with a continuous, high-cardinality target."""
    flagged_df = stratified_sample(
        read_table(spark, data_dir, table), target, id_column
    )
    return flagged_df.select(id_column, "stratum", "picked")


ORDER_SAMPLE_SQL = sql.build_query(
    "priced AS (FROM orders WHERE isfinite(o_totalprice))",
    sql.sample_cte("marked", "priced", "sample", "o_orderkey", "o_totalprice"),
    "SELECT o_orderkey, stratum, picked FROM marked",
)


def _publish_split(
    tables: RatingTables, split: DataFrame, output_dir: str | None
) -> DataFrame:
    """Publish split ratings with their catalog columns to ``splits``, and rows with no finite rating to ``set_aside``."""
    base_dir = resolve_output_dir(tables.spark, output_dir)
    publish(
        tables.read("ratings").filter(~is_finite("rating").eqNullSafe(True)),
        f"{base_dir}/set_aside",
    )
    return publish(
        join_lookups(split, tables.catalog),
        f"{base_dir}/splits",
        partition_by=["split"],
    )


def split_dev_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out a stratified 10% whose keys all occur in the dev set. Writes ``splits``, partitioned by ``split``."""
    tables = RatingTables(spark, data_dir)
    published_df = _publish_split(
        tables, split_two_ways(tables.read("ratings"), RATING_SPLIT), output_dir
    )
    return published_df.select("rating_id", "stratum", "picked", "split")


DEV_VALIDATION_SPLIT_SQL = sql.build_query(
    sql.HISTORY,
    sql.held_out("marked", "history", "validation"),
    "SELECT rating_id, stratum, picked, if(held, 'validation', 'dev') AS split FROM marked",
)


def split_train_test_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split ratings about 81/9/10, with all held-out keys seen in training. Writes ``splits``, partitioned by split."""
    tables = RatingTables(spark, data_dir)
    published_df = _publish_split(
        tables, split_three_ways(tables.read("ratings"), RATING_SPLIT), output_dir
    )
    return published_df.select(
        "rating_id", "user_id", "movie_id", "genres", "rating", "split"
    )


THREE_WAY_SPLIT_SQL = sql.build_query(
    sql.HISTORY,
    sql.three_way_split(),
    "SELECT rating_id, user_id, movie_id, genres, rating, split FROM splits",
)


def split_history(
    tables: RatingTables,
    *extra_cols: str,
    rule: SplitRule = RATING_SPLIT,
    tuning_repeats: int = 0,
    histogram: Sequence[Bin] | None = None,
) -> ThreeWaySplit:
    """Return the same split as ``split_train_test_validation``, with only the columns needed for modeling."""
    return ThreeWaySplit(
        split_three_ways(
            tables.history("rating_id", *extra_cols),
            rule,
            tuning_repeats,
            stored=True,
            histogram=histogram,
        )
    )


def split_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows sampled for each tuning holdout, flagging those that remain held out."""
    split = split_history(RatingTables(spark, data_dir), tuning_repeats=DEFAULT_REPEATS)
    holdouts = repeated_hold_outs(split.train, RATING_SPLIT)
    repeat_structs = [
        struct(
            lit(i + 1).alias("rep"),
            holdouts.picked(i).alias("picked"),
            holdouts.held(i).alias("held_out"),
        )
        for i in range(holdouts.n_draws)
    ]
    exploded_df = holdouts.rows.filter("picked_in != 0").select(
        "rating_id", inline(array(*repeat_structs))
    )
    return exploded_df.filter("picked").select("rep", "rating_id", "held_out")


TUNING_HOLD_OUTS_SQL = sql.build_query(
    sql.HISTORY,
    sql.three_way_split(),
    *(sql.held_out(f"tune{rep}", "train", f"tune{rep}") for rep in range(1, 6)),
    " UNION ALL ".join(
        f"SELECT {rep} AS rep, rating_id, held AS held_out FROM tune{rep} WHERE picked"
        for rep in range(1, 6)
    ),
)


def audit(split: ThreeWaySplit) -> DataFrame:
    """Report the size, mean rating, key coverage and number of records leaked from training for each split."""
    holdout_df = split.rows.filter("split != 'train'")
    flagged_df = flag_covered(
        flag_known(holdout_df, split.train, RATING_FIELDS), split.train, RATING_KEYS
    )
    stats_df = (
        split.train.unionByName(flagged_df, allowMissingColumns=True)
        .groupBy("split")
        .agg(
            count("*").alias("n_rows"),
            avg("rating").alias("mean_rating"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("movie_id").alias("n_movies"),
            count_if(~col("covered")).alias("n_uncovered"),
            count_if("known").alias("n_leaked"),
        )
    )
    share = (col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias("share")
    return stats_df.select("split", "n_rows", share, *stats_df.columns[2:])


def audit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``audit`` on the standard three-way split."""
    return audit(split_history(RatingTables(spark, data_dir), "ts"))


def _record_exists_sql(source: str, outer_alias: str) -> str:
    match_condition = " AND ".join(
        f"o.{name} IS NOT DISTINCT FROM {outer_alias}.{name}" for name in RATING_FIELDS
    )
    return f"EXISTS (FROM {source} o WHERE {match_condition})"


SPLIT_AUDIT_SQL = sql.build_query(
    sql.HISTORY,
    sql.three_way_split(),
    f"""SELECT split, count(*) AS n_rows, count(*) / (SELECT count(*) FROM splits) AS share, avg(rating) AS mean_rating,
               count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
               count(*) FILTER (NOT covered) AS n_uncovered, count(*) FILTER (known AND split != 'train') AS n_leaked
        FROM (SELECT *, {sql.all_keys_in("train", "s")} AS covered, {_record_exists_sql("train", "s")} AS known
              FROM splits s)
        GROUP BY split""",
)


def _probe_with_coverage(tables: RatingTables) -> DataFrame:
    return flag_covered(
        tables.read("probe_ratings"), tables.read("ratings"), RATING_KEYS
    )


_PROBE_WITH_COVERAGE = f"""
    {sql.with_genres("history", "ratings", "true")}, {sql.with_genres("probe", "probe_ratings", "true")},
    checked AS (SELECT *, {sql.all_keys_in("history", "p")} AS covered FROM probe p)"""


def keep_covered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe rows that can be scored: those whose movie, user and genres all occur in the history."""
    tables = RatingTables(spark, data_dir)
    return join_lookups(
        _probe_with_coverage(tables).filter("covered").drop("covered"), tables.genres
    )


COVERED_ROWS_SQL = sql.build_query(
    _PROBE_WITH_COVERAGE,
    "SELECT probe_id, user_id, movie_id, rating, ts, genres FROM checked WHERE covered",
)


def return_uncovered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history with probe rows that have unseen keys, which cannot be scored but are useful for training."""
    tables = RatingTables(spark, data_dir)
    uncovered_df = (
        _probe_with_coverage(tables)
        .filter("NOT covered")
        .selectExpr("'probe'", "probe_id", *RATING_FIELDS)
    )
    history_df = tables.read("ratings").selectExpr(
        "'ratings' AS origin", "rating_id AS row_id", *RATING_FIELDS
    )
    return history_df.union(uncovered_df)


REPAIRED_TRAINING_ROWS_SQL = sql.build_query(
    _PROBE_WITH_COVERAGE,
    """SELECT 'ratings' AS origin, rating_id AS row_id, user_id, movie_id, rating, ts FROM ratings
       UNION ALL SELECT 'probe', probe_id, user_id, movie_id, rating, ts FROM checked WHERE NOT covered""",
)


def drop_known_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop probe rows that also appear in the history, to prevent train/test leakage."""
    return drop_known(
        read_table(spark, data_dir, "probe_ratings"),
        read_table(spark, data_dir, "ratings"),
    )


UNKNOWN_ROWS_SQL = (
    f"FROM probe_ratings p WHERE NOT {_record_exists_sql('ratings', 'p')}"
)
