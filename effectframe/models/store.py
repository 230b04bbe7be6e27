"""Model persistence and incremental refresh. Versions are published atomically, so readers never see a mix of two."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.types import StructType

from effectframe.functions.features import is_finite
from effectframe.functions.sql_text import double, quoted
from effectframe.models.additive import (
    Effect,
    EffectsModel,
    FittedEffect,
    unique_column_name,
    key_columns,
)
from effectframe.models.training import fit
from effectframe.operators.joins import Lookup, semi_join
from effectframe.storage.scratch import (
    SizedDataFrame,
    scratch_scope,
    stage,
    write_measured,
)
from effectframe.storage.tables import (
    Commit,
    Table,
    VersionedFolder,
    format_batch_label,
    parse_batch_number,
)


class ModelStore(VersionedFolder):
    """Versioned model storage. Each version has one Parquet table per effect and a manifest with the scalar values."""

    def save(self, model: EffectsModel, label: str = "") -> bool:
        """Publish ``model`` as the next version. Return False if a version with this label already exists."""

        def write_effects(commit: Commit) -> dict[str, Any]:
            entries = []
            for index, effect in enumerate(model.effects):
                folder = f"effect-{index}"
                table = write_measured(effect.table(), f"{commit.path}/{folder}")
                entries.append(
                    {
                        "name": effect.name,
                        "key": effect.key,
                        "penalty": effect.penalty,
                        "folder": folder,
                        "n_rows": table.n_rows,
                        "n_bytes": table.n_bytes,
                        "schema": table.frame.schema.jsonValue(),
                    }
                )
            return {"mu": model.mu, "n": model.n, "effects": entries}

        return self.commit(write_effects, label)

    def load(self, commit: Commit | None = None) -> EffectsModel:
        """Load the given version, or the latest by default. The training data is not required."""
        commit = commit or self.current()[-1]
        manifest = self.manifest(commit)
        effects = tuple(
            self._load_effect(commit, entry) for entry in manifest["effects"]
        )
        return EffectsModel(manifest["mu"], manifest["n"], effects)

    def _load_effect(self, commit: Commit, entry: dict[str, Any]) -> FittedEffect:
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        table = SizedDataFrame(
            reader.parquet(f"{commit.path}/{entry['folder']}"),
            entry["n_rows"],
            entry["n_bytes"],
        )
        key = entry["key"]
        count_col = unique_column_name()
        residual_sum_col = unique_column_name()
        source = Lookup(
            (key,),
            table.project(
                quoted(key), f"n AS {count_col}", f"residual_sum AS {residual_sum_col}"
            ),
        )
        return Effect(entry["name"], key, entry["penalty"]).fitted(
            source, count_col, residual_sum_col
        )


class RefreshableModel:
    """A stored model that ingests batches incrementally and stays equivalent to a full refit on all of them.

    A single new rating shifts the mean and therefore every effect, so the effects alone cannot be updated exactly. The
    store also keeps the count and mean target of each combination of key values (a cell). These are sufficient
    statistics for fitting, so the source data of earlier batches is never reread. The first effect is updated from its
    stored sums and the new rows; each later effect requires a scan of the cells.
    """

    def __init__(
        self, spark: SparkSession, path: str, target: str, effects: Sequence[Effect]
    ):
        self.target, self.effects = target, effects
        self.cells = Table(spark, f"{path}/cells")
        self.versions = ModelStore(spark, f"{path}/model")

    def start_from(self, df: DataFrame) -> None:
        """Ingest the initial batch, unless the store already has one."""
        if self.cells.newest() is None:
            self.cells.append(self._as_cells(df, lit(None)).withColumn("_load", lit(1)))
        self._catch_up()

    def apply(self, df: DataFrame, id_column: str) -> None:
        """Ingest the records whose IDs are not already stored.

        Rows that share an ID are assumed to be exact duplicates. Each record is counted exactly once, even if it is
        redelivered within or across batches, because its ID and target are stored in the same write.
        """
        with scratch_scope():
            record_cols = dict.fromkeys(
                [id_column, *key_columns(self.effects), self.target]
            )
            incoming = stage(
                self._as_cells(
                    df.select(*map(quoted, record_cols)).distinct(),
                    col(quoted(id_column)),
                )
            )
            new_cells, latest_commit = incoming, self.cells.newest()
            if latest_commit:
                existing_ids_df = semi_join(
                    self.cells.read().select("_id").dropna(), incoming, ["_id"]
                )
                new_cells = stage(
                    incoming.frame.join(existing_ids_df, "_id", "left_anti")
                )
            if new_cells.n_rows or not latest_commit:
                self.cells.append(
                    new_cells.frame.withColumn(
                        "_load", lit(latest_commit.version + 1 if latest_commit else 1)
                    )
                )
        self._catch_up()

    def load(self) -> EffectsModel:
        return self.versions.load()

    def _as_cells(self, df: DataFrame, record_id: Column) -> DataFrame:
        group_keys = record_id.cast("string").alias("_id"), *map(
            quoted, key_columns(self.effects)
        )
        grouped = df.filter(is_finite(self.target)).groupBy(*group_keys)
        return grouped.agg(
            count("*").alias("_n"), avg(quoted(self.target)).alias("_mean")
        )

    def _catch_up(self) -> None:
        """Refit on all stored batches and publish, if the model is stale after a new batch or an interrupted run."""
        label = format_batch_label(self.cells.newest().version)
        if self.versions.has(label):
            return
        with scratch_scope():
            cells_df = self.cells.read()
            effects = list(self.effects)
            if (
                effects
                and not effects[0].via
                and (model_commit := self.versions.newest())
            ):
                new_cells_df = cells_df.filter(
                    col("_load") > parse_batch_number(model_commit.label)
                )
                effects[0] = _update_first_effect(
                    new_cells_df, self.versions.load(model_commit), effects[0]
                )
            self.versions.save(
                fit(cells_df, "_mean", effects, count_column="_n"), label
            )


def _update_first_effect(
    new_cells_df: DataFrame, model: EffectsModel, effect: Effect
) -> FittedEffect:
    """Return the model's first effect, incrementally updated with ``new_cells_df``."""
    key = quoted(effect.key)
    count_col = unique_column_name()
    sum_col = unique_column_name()
    previous_df = (
        model[effect.name]
        .table()
        .selectExpr(key, "n", f"residual_sum + n * {double(model.mu)} AS total")
    )
    grouped = previous_df.union(
        new_cells_df.selectExpr(key, "_n", "_n * _mean")
    ).groupBy(key)
    sums_df = grouped.agg(F.sum("n").alias(count_col), F.sum("total").alias(sum_col))
    table = stage(sums_df, {"mu": f"sum({sum_col}) / sum({count_col})"})
    return effect.fitted(
        Lookup((effect.key,), table),
        count_col,
        f"({sum_col} - {count_col} * {double(table.totals['mu'])})",
    )
