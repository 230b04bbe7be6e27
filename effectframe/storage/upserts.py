"""Copy-on-write upserts for partitioned Parquet. Writes keep the latest row per key, so reads are plain scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import IntegerType, StructField, StructType

from effectframe.functions.sql_text import quoted
from effectframe.operators.ranking import latest_per_key
from effectframe.storage.scratch import scratch_scope, stage
from effectframe.storage.tables import PARTITION_COLUMN, PartitionedTables

DEFAULT_PARTITIONS = 16

_TABLE_NAME = "rows"


def upsert(
    batch_df: DataFrame,
    path: str,
    keys: Sequence[str],
    precedence: Sequence[Column | str] = (),
    label: str = "",
    n_partitions: int = DEFAULT_PARTITIONS,
) -> bool:
    """Merge ``batch_df`` into the table at ``path``, rewriting only the partitions that contain its keys.

    For each key, keep the stored or incoming row with the highest ``precedence``. Nulls sort lowest and ties go to an
    incoming row. If the previous upsert had the same label, do nothing and return False.

    :param n_partitions: number of hash partitions on the first key, fixed when the table is created. It does not limit
        the number of tasks or output files of a write.
    """
    table = PartitionedTables(batch_df.sparkSession, path)
    if label and table.has(label):
        return False
    if table_exists := table.newest() is not None:
        n_partitions = (
            table.read(_TABLE_NAME, ()).schema[PARTITION_COLUMN].metadata["count"]
        )
    partition_id = pmod(F.hash(col(quoted(keys[0])).cast("string")), lit(n_partitions))
    with scratch_scope():
        if table_exists:
            staged_batch = stage(
                batch_df.withColumn(PARTITION_COLUMN, partition_id),
                {"touched": f"collect_set({PARTITION_COLUMN})"},
            )
            affected_partitions = set(staged_batch.totals["touched"])
            stored_df = table.read(_TABLE_NAME, affected_partitions).withColumn(
                "_is_new", lit(False)
            )
            candidates_df = (
                staged_batch.frame.withColumn("_is_new", lit(True))
                .unionByName(stored_df)
                .drop(PARTITION_COLUMN)
            )
        else:
            affected_partitions, candidates_df = set(
                range(n_partitions)
            ), batch_df.withColumn("_is_new", lit(True))
        # Write directly from the deduplication tasks. Repartitioning by partition ID would shuffle the table again.
        latest_df = latest_per_key(candidates_df, keys, [*precedence, "_is_new"]).drop(
            "_is_new"
        )
        output_df = latest_df.select(
            "*", partition_id.alias(PARTITION_COLUMN, metadata={"count": n_partitions})
        )
        return table.overwrite({_TABLE_NAME: output_df}, affected_partitions, label)


def create_upsert_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    n_partitions: int = DEFAULT_PARTITIONS,
) -> None:
    """Create an empty table with the given schema if it has no commits yet."""
    if not has_upserts(spark, path):
        partition_field = StructField(
            PARTITION_COLUMN, IntegerType(), metadata={"count": n_partitions}
        )
        empty_df = spark.read.schema(StructType([*schema, partition_field])).parquet()
        PartitionedTables(spark, path).overwrite({_TABLE_NAME: empty_df}, ())


def has_upserts(spark: SparkSession, path: str) -> bool:
    return PartitionedTables(spark, path).newest() is not None


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """Read the table as of the last committed upsert. This is safe while another upsert is running."""
    return PartitionedTables(spark, path).read(_TABLE_NAME).drop(PARTITION_COLUMN)
