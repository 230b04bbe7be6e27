import os
import random

import pytest

from effectframe.llm import jobs
from effectframe.llm.quality import (
    METRIC_COLUMNS,
    QualityModel,
    QualityRules,
    fit_quality_model,
    evaluate_quality,
    filter_by_quality,
)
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

NEUTRAL_MODEL = QualityModel((0,))


def test_metrics_match_reference_on_edge_case_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(
            rng.choices(["a", "b", "é", " ", " ", "\n", "\r\n", "\u00a0", "<#"], k=n)
        )
        for n in range(0, 600, 5)
    ]
    boundary_texts = [
        " ".join(["a"] * 25 + plain.generate_words(0, n)) for n in (24, 25, 26)
    ] + [" ".join(["a"] * 26 + plain.generate_words(0, 25))]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *boundary_texts, "a " * 50_000]
    rows = (
        evaluate_quality(with_colliding_columns(documents(spark, texts)), NEUTRAL_MODEL)
        .drop("text")
        .collect()
    )
    metrics_by_doc = {
        row.doc_id: tuple(row[name] for name in (*METRIC_COLUMNS, "base_failed"))
        for row in rows
    }
    assert metrics_by_doc == dict(enumerate(map(plain.quality_measures, texts)))
    assert all(row.kept != row.base_failed for row in rows)
    assert_colliding_columns_preserved(rows)


def test_filter_drops_noisy_and_keeps_clean_held_out_documents(spark):
    def make_noisy_text(seed):
        return "### ".join(plain.generate_words(seed, 100))

    clean = [" ".join(plain.generate_words(seed, 100)) for seed in range(300)]
    model = fit_quality_model(
        documents(spark, [*clean[:200], *map(make_noisy_text, range(300, 320)), None]),
        documents(spark, clean[:60]),
    )
    holdout_df = documents(
        spark, [*clean[200:], *map(make_noisy_text, range(400, 420))]
    ).selectExpr("*", "'mine' AS kept")
    assert_rows_equal(
        filter_by_quality(holdout_df, model),
        [(i, text, "mine") for i, text in enumerate(clean[200:])],
    )


@pytest.mark.parametrize("place", [0, 2, 8], ids=["before", "inside", "after"])
def test_detects_noise_at_any_position_in_word(spark, place):
    # Generate synthetic low-quality text by deliberately corrupting clean prose.
    def make_noisy_text(seed):
        return " ".join(
            f"{word[:place]}###{word[place:]}"
            for word in plain.generate_words(seed, 100)
        )

    clean = [" ".join(plain.generate_words(seed, 100)) for seed in range(2050)]
    model = fit_quality_model(
        documents(spark, [*clean[:2000], *map(make_noisy_text, range(3000, 3100))]),
        documents(spark, clean[:1000]),
    )
    holdout_df = documents(
        spark, [*clean[2000:], *map(make_noisy_text, range(4000, 4020))]
    )
    assert_rows_equal(
        filter_by_quality(holdout_df, model).select("doc_id"), zip(range(50))
    )


def test_score_is_length_normalized_and_threshold_is_inclusive(spark):
    docs = documents(spark, [" ".join(plain.generate_words(0, n)) for n in (50, 500)])
    for log_ratio, expected_kept in ((-500, True), (-501, False)):
        scored_df = evaluate_quality(
            docs, QualityModel((log_ratio,) * 7), QualityRules(min_score=-0.5)
        )
        assert_rows_equal(
            scored_df.select("kept", "quality_score"),
            [(expected_kept, log_ratio / 1000)] * 2,
        )


def test_model_is_neutral_when_trusted_or_raw_corpus_is_empty(spark):
    docs = documents(spark, ["a b"])
    empty_df = documents(spark, [])
    assert (
        fit_quality_model(docs, empty_df, 8)
        == fit_quality_model(empty_df, docs, 8)
        == QualityModel((0,) * 8)
    )
    assert evaluate_quality(empty_df, NEUTRAL_MODEL).isEmpty()


def test_report_matches_reference_without_shuffles_or_python_udfs(spark, sample_dir):
    report = jobs.report_quality(spark, sample_dir)
    assert_native_plan(plan := get_physical_plan(report))
    assert "Exchange" not in plan
    texts = {
        doc["doc_id"]: doc["text"] for doc in brute_force.table(sample_dir, "documents")
    }
    trusted_ids = {
        row["doc_id"]
        for row in brute_force.table(sample_dir, "labels")
        if row["quality"] and not row["toxic"]
    }
    expected = []
    for doc_id, score in plain.compute_quality_scores(texts, trusted_ids).items():
        *metrics, failed = plain.quality_measures(texts[doc_id])
        expected.append((doc_id, *metrics, failed, not failed and score >= -0.5, score))
    assert_rows_equal(report, expected)


def test_predictions_match_held_out_labels(spark, tmp_path):
    input_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    write_table(
        tmp_path, "documents", spark.read.parquet(f"{input_dir}/documents.parquet")
    )
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    report = jobs.report_quality(
        spark, write_table(tmp_path, "labels", labels.filter("doc_id % 2 = 0"))
    )
    holdout_df = report.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    assert_rows_equal(
        holdout_df.select("quality", "kept").distinct(), [(0, False), (1, True)]
    )
