import zlib
from collections import Counter

import pyarrow.parquet as pq

from effectframe.llm import jobs
from effectframe.llm.numbering import rank_in_groups, deterministic_uniform
from effectframe.llm.sharding import assign_shards, write_shards
from effectframe.storage.scratch import create_local_df
from tests import brute_force
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    assert_native_plan,
    documents,
    with_colliding_columns,
    write_table,
)


def create_mixture_df(spark, n_rows):
    source_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL ELSE string(id % 5) END AS source"
    return spark.range(n_rows).selectExpr("id AS doc_id", source_expr)


def test_shards_are_stratified_by_source_regardless_of_partitioning(spark, settings):
    rows = assign_shards(
        with_colliding_columns(create_mixture_df(spark, 4013)), 40
    ).collect()
    assert_colliding_columns_preserved(rows)
    totals = Counter(row.source for row in rows)
    shards = brute_force.group_by(rows, "shard")
    assert sorted(shards) == list(range(40)) and {
        len(shard) for shard in shards.values()
    } == {100, 101}
    for shard in shards.values():
        assert sorted(row.slot for row in shard) == list(range(len(shard)))
        counts = Counter(row.source for row in shard)
        assert all(
            abs(counts[source] - total / 40) < 2 for source, total in totals.items()
        )

    settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rerun_df = assign_shards(create_mixture_df(spark, 4013).repartition(5), 40).select(
        "doc_id", "shard", "slot"
    )
    assert_rows_equal(rerun_df, [(row.doc_id, row.shard, row.slot) for row in rows])


def test_skewed_group_is_ranked_across_multiple_partitions(spark, settings):
    settings(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    df = (
        spark.range(16_000)
        .selectExpr("id", "'all' AS source")
        .withColumn("draw", deterministic_uniform(0, "id"))
    )
    ranked = (
        rank_in_groups(df, "source", "draw", ["id"])
        .selectExpr("draw", "rank", "spark_partition_id() AS task")
        .collect()
    )
    assert [row.rank for row in sorted(ranked)] == list(range(16_000))
    assert max(Counter(row.task for row in ranked).values()) < 3000


def test_shard_manifest_handles_edge_case_texts(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_TEXTS).selectExpr("*", "string(NULL) AS source")
    manifest = jobs.shard_documents(spark, write_table(tmp_path, "documents", docs))
    assert_native_plan(get_physical_plan(manifest))
    encoded = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    expected = [
        (i, len(data) + 16, zlib.crc32(data), "rows", 0, None)
        for i, data in enumerate(encoded)
    ]
    assert_rows_equal(
        manifest.select("doc_id", "size", "text_crc32", "law", "slot", "grown_shard"),
        expected,
    )


def test_null_and_duplicate_ids_get_distinct_slots(spark, tmp_path):
    df = create_local_df(
        spark,
        [(None, "a"), (None, "a"), (1, None), (1, None)],
        "doc_id long, source string",
    )
    assert_rows_equal(
        assign_shards(df, 2).select("shard", "slot"), [(0, 0), (0, 1), (1, 0), (1, 1)]
    )
    assert assign_shards(df.limit(0), 2).isEmpty()
    assert_rows_equal(
        write_shards(df, str(tmp_path), 2).select(*df.columns), df.collect()
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    written_df = write_shards(
        create_mixture_df(spark, 90).selectExpr("*", "string(doc_id) AS text"),
        str(tmp_path),
        3,
        seed=5,
    )
    assert_rows_equal(
        written_df.select("doc_id", "text"), [(i, str(i)) for i in range(90)]
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"*/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


def test_shard_assignment_matches_in_memory_reference(spark):
    docs = create_mixture_df(spark, 2017)
    assignments_df = assign_shards(docs, 40, seed=3).select("doc_id", "shard", "slot")
    assert_rows_equal(
        assignments_df, plain.assign_shard_slots(dict(docs.collect()), 40, seed=3)
    )
