"""Aggregate by several keys independently. Map-side partial aggregation keeps hot keys from causing skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from effectframe.functions.sql_text import quoted
from effectframe.operators.joins import Lookup
from effectframe.storage.scratch import SizedDataFrame, row_bytes_sql, stage


def build_aggregate_lookups(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Column,
    name: str,
    having: str = "true",
) -> dict[str, Lookup]:
    """Return one lookup table per key with ``aggregate`` per key value, indexed by the name of the column it adds.

    All tables are computed in a single scan. The ``having`` condition refers to the aggregate as ``name``.
    """
    columns = [quoted(key) for key in keys]
    key_index_sql = " + ".join(
        f"{index} * (1 - grouping({column}))" for index, column in enumerate(columns)
    )
    grouped = df.groupingSets([[column] for column in columns], *columns)
    aggregated_df = grouped.agg(
        aggregate.alias(name), expr(f"{key_index_sql} AS _part")
    ).filter(having)
    size_metrics = {}
    for index, column in enumerate(columns):
        row_bytes = row_bytes_sql(aggregated_df.select(column, name).schema)
        size_metrics[f"n_rows_{index}"] = f"count_if(_part = {index})"
        size_metrics[f"n_bytes_{index}"] = (
            f"coalesce(sum(if(_part = {index}, {row_bytes}, 0)), 0)"
        )
    staged = stage(aggregated_df, size_metrics)

    lookups = {}
    for index, key in enumerate(keys):
        lookup_df = staged.frame.filter(f"_part = {index}").selectExpr(
            quoted(key), f"{name} AS {name}_{index}"
        )
        size = staged.totals[f"n_rows_{index}"], staged.totals[f"n_bytes_{index}"]
        lookups[f"{name}_{index}"] = Lookup((key,), SizedDataFrame(lookup_df, *size))
    return lookups
