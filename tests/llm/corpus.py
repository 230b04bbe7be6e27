"""Test data and helpers for the corpus tests. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from effectframe.storage.scratch import create_local_df
from tests.llm.plain import generate_words

LONG_TEXT = " ".join(generate_words(99, 200_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ÀÉ İ \u212a\u00a0ß 🎬 e\u0301\x00",
    "a b c a b c",
    "a b c a b c",
    "x" * 70_000,
    LONG_TEXT,
]

# Column names that collide with the operators' intermediate columns.
COLLIDING_COLUMNS = (
    "id",
    "words",
    "tokens",
    "rank",
    "draw",
    "block",
    "length_",
    "place",
    "label",
    "_salt",
    "_position",
    "_carried_0",
    "a.b",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def write_table(data_dir: object, name: str, df: DataFrame) -> str:
    df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def assert_native_plan(plan: str) -> None:
    assert not any(
        node in plan
        for node in (
            "Python",
            "Arrow",
            "Pandas",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )
