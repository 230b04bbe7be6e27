import random

import pytest

from effectframe.llm import jobs
from effectframe.llm.license_notices import (
    BASE_PHRASES,
    STANDARD_NOTICES,
    LicenseNotice,
)
from effectframe.llm.licenses import scan_licenses
from effectframe.storage.scratch import create_local_df
from tests import brute_force
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    with_colliding_columns,
    write_table,
)


def test_base_phrase_positions_match_reference(spark, sample_dir, tmp_path):
    rng = random.Random(2)
    fragments = [
        "CC",
        "by",
        "-nc",
        "cc by nc",
        "under the",
        "MIT license",
        "Apache License,",
        "version 2",
        "é",
        "_",
    ]
    random_texts = [
        rng.choice([" ", "\n", ""]).join(rng.choices(fragments, k=n))
        for n in range(150)
    ]
    sample_texts = [doc["text"] for doc in brute_force.table(sample_dir, "documents")]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *sample_texts,
        "cc by nc " * 3000,
        EDGE_CASE_TEXTS[-1] + " cc by nc",
        "under the MİT license",
    ]
    report_df = jobs.report_licenses(
        spark,
        write_table(
            tmp_path, "documents", with_colliding_columns(documents(spark, texts))
        ),
    )
    assert_native_plan(get_physical_plan(report_df))
    rows = report_df.collect()
    assert {row.doc_id: row[1:6] for row in rows} == dict(
        enumerate(map(plain.license_places, texts))
    )
    assert all(
        set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in rows
    )


def test_merges_matches_on_nearby_diagonals_into_one_span(spark):
    notice_words = [f"w{i}" for i in range(20)]
    edited_words = [
        *notice_words[:6],
        "added",
        "words",
        *notice_words[6:13],
        *notice_words[14:],
    ]
    gapped_words = [*notice_words[:10], *["filler"] * 30, *notice_words[10:]]
    texts = [
        " ".join(["lead"] * 5 + words)
        for words in (edited_words, gapped_words, notice_words[:10], notice_words * 2)
    ]
    matches_by_doc = dict(
        scan_licenses(
            documents(spark, texts), [LicenseNotice("own", " ".join(notice_words))]
        )
        .select("doc_id", "matches")
        .collect()
    )
    assert matches_by_doc == {
        0: [(5, 26, 0, "own", 19 / 21)],
        1: [],
        2: [],
        3: [(5, 25, 0, "own", 1), (25, 45, 0, "own", 1)],
    }


def test_each_standard_notice_matches_only_its_own_label(spark):
    scanned_df = scan_licenses(
        documents(spark, [notice.text.upper() for notice in STANDARD_NOTICES])
    )
    labels = {
        row.doc_id: {match.label for match in row.matches}
        for row in scanned_df.collect()
    }
    assert labels == {
        index: {notice.label} for index, notice in enumerate(STANDARD_NOTICES)
    }


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    df = create_local_df(
        spark,
        [(1, "cc by nc"), (1, "cc by nc"), (None, "cc by nc")],
        "doc_id long, text string",
    )
    assert_rows_equal(
        scan_licenses(df).selectExpr("doc_id", "n_words", "size(matches)"), [(1, 3, 1)]
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(df, [LicenseNotice("short", "two words")])


def test_labels_and_scores_match_all_pairs_trigram_reference(spark, tmp_path):
    rng = random.Random(4)
    notices = (*BASE_PHRASES, *STANDARD_NOTICES)

    def generate_edited_text(edit_rate):
        """Concatenate two random notices and apply random word-level edits."""
        words = " ".join(notice.text for notice in rng.sample(notices, 2)).split()
        return " ".join(
            (
                rng.choice(["", "other", f"{word} more"])
                if rng.random() < edit_rate
                else word
            )
            for word in words
        )

    texts = [
        generate_edited_text(edit_rate)
        for edit_rate in (0, 0.05, 0.1, 0.2)
        for _ in range(60)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        matches = [
            (notice.label, score)
            for notice in notices
            for score in plain.compute_notice_scores(
                text, notice.text, notice.decisive, notice.verbatim
            )
        ]
        expected.append(
            (
                doc_id,
                ",".join(sorted(dict(matches))),
                max((score for _, score in matches), default=0),
            )
        )
    assert sum(0 < score < 1 for *_, score in expected) > 10
    report_df = jobs.report_licenses(
        spark, write_table(tmp_path, "documents", documents(spark, texts))
    )
    assert_rows_equal(report_df.select("doc_id", "labels", "score"), expected)
