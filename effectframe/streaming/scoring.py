"""Streaming jobs that score prediction requests. Unseen key values contribute 0, so every request gets a prediction."""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from effectframe.functions.features import is_finite
from effectframe.models.additive import with_penalties
from effectframe.models.store import ModelStore
from effectframe.models.training import fit
from effectframe.models.tuning import sweep_hold_outs, tuned_effects, winners
from effectframe.operators.splits import repeated_hold_outs
from effectframe.plans import sql_parts as sql
from effectframe.plans.fitting import SCORED_REQUESTS, get_or_create_model_store
from effectframe.plans.inputs import RATING_SPLIT, RatingTables, resolve_output_dir
from effectframe.sources.tables import stream_table
from effectframe.storage.scratch import scratch_scope
from effectframe.storage.tables import Table, format_batch_label
from effectframe.streaming.runner import (
    Pace,
    read_deduplicated_messages,
    start,
    await_any_termination,
)

_PREDICTION_SCHEMA = "request_id long, user_id long, movie_id long, prediction double, n_unseen int, model_version long"


class RequestScorer:
    """Appends scored requests to the ``predictions`` table. Each micro-batch uses the latest model in the store."""

    def __init__(self, tables: RatingTables, store: ModelStore, folder: str):
        self.tables = tables
        self.store = store
        self.folder = folder
        self.schema = StructType.fromDDL(_PREDICTION_SCHEMA)
        self.predictions = Table(tables.spark, f"{folder}/predictions")

    def start(self, pace: Pace) -> StreamingQuery:
        self.predictions.create(self.schema)
        requests = stream_table(
            self.tables.spark,
            self.tables.data_dir,
            "score_requests",
            pace.files_per_batch,
        )
        return start(
            requests.drop("requested_at"),
            f"{self.folder}/request_checkpoint",
            self._answer,
            pace,
        )

    def _answer(self, requests: DataFrame, label: str) -> None:
        version = self.store.newest()
        scored = (
            self.store.load(version)
            .with_attributes(self.tables.genres)
            .transform(requests, fallback=True)
        )
        predictions = scored.withColumn(
            "model_version", lit(version.version).cast("long")
        )
        self.predictions.append(predictions.select(*self.schema.names), label)


@dataclass(frozen=True)
class Schedule:
    """Minimum intervals, in seconds, between refits and between penalty tuning runs. Both use all training rows."""

    refit_every: float = 600
    retune_every: float = 86_400


class Retrainer:
    """Accumulates historical and feed ratings in ``training_rows``, and publishes new models on a schedule.

    A micro-batch only appends its own rows, so its cost does not grow with the history.
    """

    def __init__(
        self,
        tables: RatingTables,
        store: ModelStore,
        folder: str,
        schedule: Schedule = Schedule(),
    ):
        self.tables = tables
        self.store = store
        self.folder = folder
        self.schedule = schedule
        self.training_rows = Table(tables.spark, f"{folder}/training_rows")
        self._refitted = self._retuned = -math.inf

    def start(self, pace: Pace) -> StreamingQuery:
        """Start consuming the feed. The first run publishes the default model up front, so scoring need not wait."""
        if self.store.newest() is None:
            self._collect(self.tables.rated("ratings"), "rating_id", "history")
            with scratch_scope():
                self.store.save(
                    fit(self.training_rows.read(), "rating", self.tables.effects()),
                    self._label(),
                )
        messages = read_deduplicated_messages(
            self.tables.spark, self.tables.data_dir, pace
        ).filter(is_finite("rating"))
        return start(
            messages, f"{self.folder}/feed_checkpoint", self._collect_messages, pace
        )

    def update(self) -> None:
        """Refit on all rows and publish, if there is new data and a refit is due. A run's first refit also retunes."""
        label, now = self._label(), time.monotonic()
        if now - self._refitted < self.schedule.refit_every or self.store.has(label):
            return
        training_df = self.training_rows.read()
        effects = self.tables.effects()
        with scratch_scope():
            if now - self._retuned >= self.schedule.retune_every:
                tuning_curves = sweep_hold_outs(
                    repeated_hold_outs(training_df, RATING_SPLIT), "rating", effects
                )
                effects, self._retuned = (
                    tuned_effects(winners(tuning_curves), effects),
                    now,
                )
            else:
                effects = with_penalties(
                    effects, [effect.penalty for effect in self.store.load().effects]
                )
            self.store.save(fit(training_df, "rating", effects), label)
        self._refitted = now

    def _label(self) -> str:
        return format_batch_label(self.training_rows.newest().version)

    def _collect(self, ratings: DataFrame, id_column: str, label: str) -> None:
        # The two sources assign IDs independently, so prefix each ID with its column name to avoid collisions.
        rating_id_sql = f"concat('{id_column}:', {id_column}) AS rating_id"
        self.training_rows.append(
            ratings.selectExpr(rating_id_sql, "user_id", "movie_id", "rating"), label
        )

    def _collect_messages(self, messages: DataFrame, label: str) -> None:
        if not messages.isEmpty():
            self._collect(messages, "event_id", label)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score each request once with the saved ``model``. ``n_unseen`` counts the request's keys not seen in training."""
    tables = RatingTables(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    scorer = RequestScorer(tables, get_or_create_model_store(tables, folder), folder)
    await_any_termination(scorer.start(pace))
    return scorer.predictions.read().select("request_id", "prediction", "n_unseen")


REQUEST_PREDICTIONS_SQL = sql.build_query(
    SCORED_REQUESTS,
    """SELECT request_id, fallback AS prediction,
              (movie_id_n IS NULL)::INTEGER + (user_id_n IS NULL)::INTEGER + (genres_n IS NULL)::INTEGER AS n_unseen
       FROM scored""",
)


def stream_retrain_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Retune and refit as ratings arrive, and score each request once with the latest committed model version.

    With a trigger interval, both streams run concurrently and neither blocks on training. Without one, the job ingests
    the whole backlog, retunes once, and then scores. Each prediction records its ``model_version``.
    """
    tables = RatingTables(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    store = ModelStore(spark, f"{folder}/model")
    scorer = RequestScorer(tables, store, folder)
    retrainer = Retrainer(tables, store, folder, schedule)
    ingest_query = retrainer.start(pace)
    try:
        if pace.interval is None:
            await_any_termination(ingest_query)
            retrainer.update()
            await_any_termination(scorer.start(pace))
        else:
            await_any_termination(
                ingest_query, scorer.start(pace), chore=retrainer.update
            )
    finally:
        ingest_query.stop()
    return scorer.predictions.read()
