"""Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from effectframe.functions.sql_text import quoted


def named(column: str) -> Column:
    return col(quoted(column))


def text_or_empty(column: str) -> Column:
    """Cast the column to a string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(named(column).cast("string")), lit(""))


def select_id_and_text(
    docs: DataFrame, id_column: str, text_column: str, id_name: str = "doc_id"
) -> DataFrame:
    """Select the integer ID and ``text`` of each row. Null text becomes empty; rows with a null ID are dropped."""
    df = docs.select(
        named(id_column).cast("long").alias(id_name),
        text_or_empty(text_column).alias("text"),
    )
    return df.filter(col(id_name).isNotNull())


class PassthroughColumns:
    """Temporarily renames the caller's columns so they cannot collide with an operator's internal columns."""

    def __init__(self, df: DataFrame, **inputs: Column):
        self._names = {
            f"_carried_{position}": name for position, name in enumerate(df.columns)
        }
        self.frame = df.select("*", *inputs.values()).toDF(*self._names, *inputs)

    def restore(self, df: DataFrame, *outputs: str) -> DataFrame:
        """Restore the caller's columns and append ``outputs``, which replace any columns with the same name."""
        restored_cols = [
            col(temp_name).alias(name)
            for temp_name, name in self._names.items()
            if name.lower() not in outputs
        ]
        return df.select(*restored_cols, *outputs)
