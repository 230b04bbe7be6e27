"""Shared job inputs: the standard movie rating model definition and common views of the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from effectframe.functions.features import genre_count, is_finite, utc_month
from effectframe.models.additive import Effect, EffectsModel, with_attributes
from effectframe.models.training import fit
from effectframe.operators.joins import Lookup
from effectframe.operators.splits import SplitRule
from effectframe.sources.tables import read_table
from effectframe.storage.scratch import measure_size, create_scratch_dir

# Effects of the standard model in fitting order, with the default penalties used when none are tuned.
MOVIE = Effect("movie", "movie_id", 2.0)
USER = Effect("user", "user_id", 5.0)
GENRES = Effect("genres", "genres", 1.0)
EFFECTS = (MOVIE, USER, GENRES)

KEYS = tuple(effect.key for effect in EFFECTS)

# movie_id is unique in the catalog, so movie coverage implies genres coverage and no separate check is needed.
RATING_KEYS = (MOVIE.key, USER.key)
RATING_SPLIT = SplitRule(target="rating", id_column="rating_id", keys=RATING_KEYS)

# Optional effects that are not part of the standard model.
MONTH = Effect("month", "rating_month")
GENRE_COUNT = Effect("genre_count", "genre_count")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return create_scratch_dir(spark) if output_dir is None else output_dir


def rating_month() -> Column:
    return utc_month("ts").alias(MONTH.key)


class RatingTables:
    """Accessor for the tables in a data directory. Movies missing from the catalog get a null title and genres."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def catalog(self) -> Lookup:
        return Lookup(("movie_id",), measure_size(self.read("movies")))

    @cached_property
    def genres(self) -> Lookup:
        return Lookup(
            ("movie_id",),
            measure_size(self.read("movies").select("movie_id", "genres")),
        )

    @cached_property
    def genre_counts(self) -> Lookup:
        counts_df = self.genres.table.frame.select(
            "movie_id", genre_count("genres").alias(GENRE_COUNT.key)
        )
        return Lookup(("movie_id",), self.genres.table.as_frame(counts_df))

    def effects(self, base_effects: Sequence[Effect] = EFFECTS) -> tuple[Effect, ...]:
        """Return the effects, configured to look up each movie's genres and genre count in the catalog."""
        return with_attributes(
            with_attributes(base_effects, self.genres), self.genre_counts
        )

    def rated(self, name: str) -> DataFrame:
        """Read a table, keeping only rows with a finite rating."""
        return self.read(name).filter(is_finite("rating"))

    def history(self, *extra_cols: Column | str) -> DataFrame:
        """Return the training data: ``extra_cols``, user, movie and rating of ``ratings`` rows with a finite rating."""
        return self.rated("ratings").select(
            *extra_cols, "user_id", "movie_id", "rating"
        )

    def probe(self, *extra_cols: Column | str) -> DataFrame:
        """Return the evaluation data: ``probe_ratings`` with the same filter and columns as ``history``."""
        return self.rated("probe_ratings").select(
            *extra_cols, "user_id", "movie_id", "rating"
        )

    def standard_model(self) -> EffectsModel:
        return fit(self.history(), "rating", self.effects())

    def scored_probe(self, *extra_cols: Column | str) -> DataFrame:
        """Score the probe set with the standard model: effects, ``prediction`` and ``error``, null for unseen keys."""
        scored_df = self.standard_model().transform(self.probe(*extra_cols))
        return scored_df.withColumn("error", col("rating") - col("prediction"))

    def covered_probe(self, *extra_cols: Column | str) -> DataFrame:
        """Return the rows of ``scored_probe`` that have a prediction."""
        return self.scored_probe(*extra_cols).filter("n_unseen = 0")
