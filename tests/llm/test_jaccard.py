import random

import pyarrow as pa
import pytest

from effectframe.llm import cluster_lists, jaccard, jobs, tiling
from effectframe.llm.arrays import WordSplitter
from effectframe.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from effectframe.llm.shingles import SimilarityConfig
from effectframe.storage.scratch import create_local_df
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
    write_table,
)
from tests.llm.plain import generate_words


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.random()}"
        ] * rng.randint(0, 1)
    return words


def generate_near_threshold_texts():
    """Generate texts of varying length on both sides of the similarity threshold.

    Includes clusters of edited copies, a chain of overlapping texts, and many texts that share one passage.
    """
    rng = random.Random(6)
    shared_passage = generate_words(0, 100)
    chain = generate_words(1, 400)
    edited_copies = [
        apply_random_edits(generate_words(n, n), rng.randint(0, 1 + n // 25), rng)
        for n in range(2, 130, 2)
        for _ in range(5)
    ]
    boundary_cases = [
        generate_words(500 + n, 5 * n + 5)[:length]
        for n in range(1, 25)
        for length in (4 * n + 4, 5 * n + 4 + n % 2)
    ]
    shared_prefix_docs = [
        shared_passage + generate_words(1000 + i, i % 40) for i in range(120)
    ]
    return [
        " ".join(words)
        for words in (
            *edited_copies,
            *boundary_cases,
            *shared_prefix_docs,
            *(chain[i : i + 100] for i in range(0, 300, 10)),
        )
    ]


def test_word_hashes_and_ids_map_one_to_one_to_distinct_words():
    words = [
        "a" * n + suffix for n in range(26) for suffix in ("a", "b", "\x00", "é")
    ] * 2
    splitter = WordSplitter(
        pa.array(["ignored", " ".join(words[:9]), "", " " + "  ".join(words[9:])])[1:],
        b" ",
    )
    assert splitter.counts.tolist() == [9, 0, len(words) - 9]
    for codes in (splitter.hashes(), splitter.numbers()):
        assert (
            len(set(zip(words, codes, strict=True)))
            == len(set(words))
            == len(set(codes))
        )


def test_groups_match_all_pairs_reference(
    spark, sample_dir, tmp_path, either_join, monkeypatch
):
    monkeypatch.setattr(tiling, "BLOCK_BYTES", 16 * tiling.MIN_TEXT_BYTES)
    monkeypatch.setattr(jaccard, "RECORDS_AT_ONCE", 20_000)
    sample_texts = [doc["text"] for doc in brute_force.table(sample_dir, "documents")]
    texts = [
        *generate_near_threshold_texts(),
        *sample_texts,
        *EDGE_CASE_TEXTS,
        "",
        "ONE",
        "à",
        "À",
        LONG_TEXT[:-50_000],
    ]
    random.Random(7).shuffle(texts)
    data_dir = write_table(
        tmp_path, "documents", with_colliding_columns(documents(spark, texts))
    )
    groups_df = jobs.group_near_duplicates(spark, data_dir).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows_equal(groups_df, plain.find_duplicate_groups(dict(enumerate(texts))))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=2, percent=55)], ids=str
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, similarity):
    texts = generate_near_threshold_texts()
    first_id_by_shingles = {}
    for doc_id, text in enumerate(texts):
        first_id_by_shingles.setdefault(
            plain.shingle_set(text, similarity.width), doc_id
        )
    expected = plain.links(
        {doc_id: shingles for shingles, doc_id in first_id_by_shingles.items()},
        similarity.percent,
    )
    assert_rows_equal(similar_pairs(documents(spark, texts), similarity), expected)


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator that counts pairwise text comparisons."""
    n_comparisons = spark.sparkContext.accumulator(0)
    original_verify = jaccard.verified_links

    def count_and_verify(tile, *args):
        n_left = int(tile["on_left"].to_numpy().sum())
        n_comparisons.add(n_left * (tile.num_rows - n_left))
        return original_verify(tile, *args)

    monkeypatch.setattr(jaccard, "verified_links", count_and_verify)
    return n_comparisons


def make_templated_text(page_id, n_unique_words):
    return " ".join(
        [*generate_words(0, 170), *(f"own{page_id}.{i}" for i in range(n_unique_words))]
    )


@pytest.mark.parametrize("n_pages", [500, 1000, 2000])
def test_comparisons_scale_linearly_for_templated_pages(spark, compared, n_pages):
    groups_df = near_duplicate_groups(
        documents(
            spark, [make_templated_text(page_id, 30) for page_id in range(n_pages)]
        )
    )
    assert groups_df.filter("doc_id = component_id").count() == n_pages
    assert compared.value <= n_pages


def test_tile_pruning_preserves_matches_among_templated_pages(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(tiling, "BLOCK_BYTES", 32 * tiling.MIN_TEXT_BYTES)
    # Two pages match if their non-template words total at most 41 or are nearly identical.
    texts = [
        make_templated_text(page_id, 19 + page_id % 23) for page_id in range(600)
    ] + [make_templated_text(20, 38), make_templated_text(21, 39)]
    groups_df = near_duplicate_groups(documents(spark, texts)).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows_equal(groups_df, plain.find_duplicate_groups(dict(enumerate(texts))))
    assert compared.value < len(texts) ** 2 / 8


@pytest.mark.parametrize(("n_pages", "family_size"), [(1500, 2), (3000, 2), (6000, 30)])
def test_comparisons_scale_linearly_for_templated_pages_with_near_duplicates(
    spark, compared, n_pages, family_size
):
    texts = [
        f"{make_templated_text(doc_id // family_size, 30)} visit{doc_id}"
        for doc_id in range(n_pages)
    ]
    groups_df = near_duplicate_groups(documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        groups_df,
        [(doc_id, doc_id - doc_id % family_size) for doc_id in range(n_pages)],
    )
    assert compared.value <= 2 * n_pages


def test_finds_matches_across_clusters_of_templated_pages(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(tiling, "BLOCK_BYTES", 32 * tiling.MIN_TEXT_BYTES)
    monkeypatch.setattr(jaccard, "RECORDS_AT_ONCE", 20_000)
    monkeypatch.setattr(cluster_lists, "FEW_CLUSTERS", 1)
    # Only the shortest page in a cluster can match another cluster, and some of those matches are right at the threshold.
    texts = [
        make_templated_text(page_id, 19 + page_id % 9 + n_extra)
        for page_id in range(120)
        for n_extra in (0, 5, 11)
    ]
    texts += generate_near_threshold_texts()
    groups_df = near_duplicate_groups(documents(spark, texts)).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows_equal(groups_df, plain.find_duplicate_groups(dict(enumerate(texts))))


def test_comparisons_scale_linearly_for_large_near_duplicate_group(spark, compared):
    rng = random.Random(8)
    original = generate_words(0, 200)
    texts = [
        " ".join(
            apply_random_edits(original, 2, rng)
            if i % 3 == 0
            else generate_words(i, 200)
        )
        for i in range(3000)
    ]
    deduped_rows = (
        drop_near_duplicates(with_colliding_columns(documents(spark, texts)))
        .drop("text")
        .collect()
    )
    assert sorted(row.doc_id for row in deduped_rows) == [
        i for i in range(3000) if i % 3 or not i
    ]
    assert_colliding_columns_preserved(deduped_rows)
    assert 0 < compared.value < 5000


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    df = create_local_df(
        spark,
        [(5, "a"), (5, "a"), (-3, "A"), (None, "a"), (9, None)],
        "doc_id long, text string",
    )
    columns = ["doc_id", "n_shingles", "component_id"]
    assert_rows_equal(
        near_duplicate_groups(df).select(*columns),
        [(5, 1, -3), (5, 1, -3), (-3, 1, -3), (9, 0, 9)],
    )
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_deduplicates_rows_with_same_id(spark):
    rows = [
        *[(1, "a", "y"), (1, "a", "x")] * 50,
        (2, "A", "x"),
        (2, "A", "x"),
        (3, None, "x"),
        *[(None, "a", "x")] * 2,
    ]
    deduped_df = drop_near_duplicates(
        create_local_df(spark, rows, "doc_id long, text string, `a.b` string")
    )
    assert sorted(map(tuple, deduped_df.collect()), key=str) == [
        (1, "a", "y"),
        (3, None, "x"),
        *[(None, "a", "x")] * 2,
    ]
