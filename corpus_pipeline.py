"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes a SparkSession, the previous stage's output and the table directory. Every stage except the last
preserves its input schema, including extra columns. The first stage drops null and empty texts; later stages would
keep them and pack them as empty documents. Texts are never truncated. Deduplication keeps the smallest id among
identical texts, and one row per duplicate id. Rows with a null id are kept until packing drops them. Every stage
accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from effectframe.llm.decontamination import drop_contaminated, find_leaks
from effectframe.llm.jaccard import drop_near_duplicates
from effectframe.llm.jobs import (
    SEQUENCE_LENGTH,
    document_pieces,
    quality_model_from_labels,
)
from effectframe.llm.packing import pack_pieces
from effectframe.llm.pii import redact_pii
from effectframe.llm.quality import filter_by_quality
from effectframe.sources.tables import read_table
from effectframe.storage.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by the quality model trained on ``labels``."""
    return filter_by_quality(
        docs, quality_model_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a ``benchmark`` item."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column is present."""
    redacted_df = redact_pii(docs)
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    return pack_pieces(document_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    staged = None
    for _, stage_fn in STAGES:
        previous = staged
        staged = stage(stage_fn(spark, docs, sf_dir))
        if previous:
            previous.release()
        docs = staged.frame
    return docs
