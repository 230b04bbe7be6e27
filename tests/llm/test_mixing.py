import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count_if, lit

from effectframe.llm import jobs, mixing
from effectframe.llm.mixing import MixConfig, mix_sources, weights_by_name, write_mix
from effectframe.llm.splitting_tree import sample_hypergeometric, permute
from effectframe.storage.scratch import create_local_df
from tests import brute_force
from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, with_colliding_columns, write_table

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {"web": 2, "books": 3, "tiny": 5, None: 1, "blank": 1, "spam": 0}
RECIPE = MixConfig(share=1.25, max_epochs=2.5, block_words=8, blocks_per_shard=25)


def make_traceable_documents():
    """Generate synthetic documents in which each word encodes its document ID and position."""
    sources = (
        ["web"] * 300 + ["books"] * 120 + ["tiny"] * 2 + [None] * 40 + ["spam"] * 20
    )
    rows = [
        (i, source, " ".join(f"{i}.{n}" for n in range(i % 37)))
        for i, source in enumerate(sources)
    ]
    return [*rows, (-1, "blank", " \n")]


def test_samples_follow_multivariate_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([5, 0, 3, 2])
    observed = Counter(
        tuple(sample_hypergeometric(counts, 4, rng).tolist()) for _ in range(20_000)
    )
    for sample, frequency in observed.items():
        probability = math.prod(map(math.comb, counts, sample)) / math.comb(10, 4)
        assert sum(sample) == 4 and frequency / 20_000 == pytest.approx(
            probability, abs=4 * math.sqrt(probability / 20_000)
        )
    assert [sample_hypergeometric(counts, n, rng).tolist() for n in (0, 10)] == [
        [0] * 4,
        counts.tolist(),
    ]

    large_sample = sample_hypergeometric(np.array([3 * 10**10, 10**10, 1]), 10**10, rng)
    assert large_sample.sum() == 10**10 and large_sample[0] == pytest.approx(
        7.5e9, rel=1e-4
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000])
def test_each_key_produces_valid_permutation(size):
    orders = [
        permute(
            np.arange(size + 1), np.full(size + 1, size), np.full(size + 1, key)
        ).tolist()
        for key in (-1, 7)
    ]
    assert all(
        sorted(order) == [*range(size + 1)] and order[-1] == size for order in orders
    )
    assert size < 16 or orders[0] != orders[1]


def test_written_shards_match_source_quotas(spark, tmp_path, either_join, monkeypatch):
    monkeypatch.setattr(mixing, "SOURCES_PER_BUNDLE", 4)
    rows = make_traceable_documents()
    docs = with_colliding_columns(create_local_df(spark, rows, SCHEMA))
    mix = mix_sources(docs, weights_by_name(WEIGHTS), RECIPE)
    sizes = {
        name: sum(len(text.split()) for _, source, text in rows if source == name)
        for name in WEIGHTS
    }
    targets = plain.compute_mix_targets(
        sizes, WEIGHTS, Fraction(RECIPE.share), Fraction(RECIPE.max_epochs)
    )
    assert_rows_equal(mix.sources.select("source", "target"), targets.items())

    pieces = write_mix(docs, mix, str(tmp_path)).collect()
    word_counts = Counter(word for piece in pieces for word in piece.text.split())
    assert all(
        p.text.split() == [f"{p.doc_id}.{p.start + n}" for n in range(p.length)]
        for p in pieces
    )
    sampled_per_doc = [
        (doc_id, sum(word_counts[word] for word in text.split()))
        for doc_id, _, text in rows
    ]
    assert_rows_equal(mix.documents.select("doc_id", "taken"), sampled_per_doc)
    for name, target in targets.items():
        counts = [
            word_counts[word]
            for _, source, text in rows
            if source == name
            for word in text.split()
        ]
        assert abs(sum(counts) - target) <= 0.5
        assert all(
            math.floor(target / len(counts)) <= count <= math.ceil(target / len(counts))
            for count in counts
        )

    shards = [
        brute_force.group_by(shard_pieces, "slot")
        for shard_pieces in brute_force.group_by(pieces, "shard").values()
    ]
    assert len(shards) == mix.n_shards > 30 and {len(blocks) for blocks in shards} <= {
        24,
        25,
    }
    for blocks in shards:
        assert sorted(blocks) == [*range(len(blocks))]
        for block in blocks.values():
            offsets = sorted(
                piece.offset + n for piece in block for n in range(piece.length)
            )
            assert (
                offsets == [*range(len(offsets))]
                and len(offsets) <= 8
                and len({p.source for p in block}) == 1
            )


def test_shard_statistics_match_global_shuffle(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id % 4 = 0, 'a', 'b') AS source", "repeat('w ', 5) AS text"
    )
    mix = mix_sources(
        docs, col("source_size"), MixConfig(block_words=1, blocks_per_shard=40)
    )
    source_a_counts = (
        mix.pieces.groupBy("shard")
        .agg(count_if(col("source") == "a"))
        .toArrow()
        .column(1)
        .to_numpy()
    )
    assert (len(source_a_counts), source_a_counts.mean()) == (500, 10)
    assert source_a_counts.var() == pytest.approx(40 * 0.25 * 0.75, rel=0.2)
    assert mix.pieces.filter("source = 'a'").agg(avg("slot")).first()[
        0
    ] == pytest.approx(19.5, abs=0.7)


def test_mix_depends_on_seed_but_not_partitioning(spark, monkeypatch, settings):
    docs = create_local_df(spark, make_traceable_documents(), SCHEMA)
    baseline_df = mix_sources(docs, weights_by_name(WEIGHTS), RECIPE).pieces
    monkeypatch.setattr(mixing, "LEVELS_PER_ROUND", 2)
    settings({"spark.sql.shuffle.partitions": "5"})
    assert_tables_equal(
        mix_sources(docs.repartition(7), weights_by_name(WEIGHTS), RECIPE).pieces,
        baseline_df,
    )
    reseeded_df = mix_sources(
        docs, weights_by_name(WEIGHTS), MixConfig(1.25, 2.5, 8, 25, seed=1)
    ).pieces
    assert reseeded_df.intersect(baseline_df).count() < baseline_df.count() / 10


def test_job_meets_targets_with_edge_case_and_duplicate_rows(
    spark, sample_dir, tmp_path
):
    sample_rows = [
        (doc["doc_id"], doc["source"], doc["text"])
        for doc in brute_force.table(sample_dir, "documents")
    ]
    rows = [
        *sample_rows,
        *((None, None, text) for text in EDGE_CASE_TEXTS),
        *[(-1, "🎬", "a b c")] * 500,
        (-2, "～", ""),
    ]
    data_dir = write_table(
        tmp_path,
        "documents",
        with_colliding_columns(create_local_df(spark, rows, SCHEMA)),
    )
    names = [*sorted({source for _, source, _ in rows} - {None}), None]
    sizes = {
        name: sum(
            len(plain.split_words(text)) for _, source, text in rows if source == name
        )
        for name in names
    }
    targets = plain.compute_mix_targets(
        sizes,
        {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)},
        Fraction(3, 2),
        2,
    )

    mixed_df = jobs.mix_documents(spark, data_dir)
    expected = [
        (doc_id, len(plain.split_words(text)), sizes[source], targets[source])
        for doc_id, source, text in rows
    ]
    assert_rows_equal(
        mixed_df.select("doc_id", "size", "source_size", "target"), expected
    )
    assert_rows_equal(
        mixed_df.groupBy("source").sum("taken"),
        [(name, math.floor(targets[name] + 0.5)) for name in names],
    )
    assert mixed_df.filter("taken NOT BETWEEN 0 AND 2 * size").isEmpty()


@pytest.mark.parametrize(("weight", "taken"), [(None, 0), (math.nan, 0), (1.0, 6)])
def test_target_is_capped_when_data_is_insufficient(spark, weight, taken):
    mix = mix_sources(
        create_local_df(spark, [(1, "a", "x y z")], SCHEMA),
        lit(weight),
        MixConfig(share=9, max_epochs=2),
    )
    assert_rows_equal(mix.documents.select("target", "taken"), [(taken, taken)])


def test_empty_table_returns_empty_mix(spark):
    mix = mix_sources(create_local_df(spark, [], SCHEMA), lit(1))
    assert mix.n_shards == 0 and mix.documents.isEmpty() and mix.pieces.isEmpty()
