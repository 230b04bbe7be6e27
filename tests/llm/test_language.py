import math
import pickle
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from effectframe.llm import character_models, jobs, language
from effectframe.llm.character_models import (
    ALPHABET_SIZE,
    CharacterModel,
    iter_ngram_blocks,
    ngram_probabilities,
)
from effectframe.llm.language import fit_language_identifier, identify_languages
from effectframe.storage.scratch import create_local_df
from tests import brute_force
from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.llm.corpus import (
    LONG_TEXT,
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
    write_table,
)
from tests.llm.plain import generate_words, xxhash64

# Synthetic languages. The first two are closely related.
SYLLABLES = {
    "aa": "ka lo mi ne ru sa ti vo ze du pa ge",
    "ab": "ka lo mi ne ru sa to vi zu de pe ga",
    "cy": "ка ло ми не ру са",
}
SCHEMA = "lang string, text string"


def count_ngrams(texts, order):
    blocks = iter_ngram_blocks(texts, order)
    return Counter(
        "".join(map(chr, ngram))
        for ngrams, occurrences, _ in blocks
        for ngram in ngrams[occurrences]
    )


def encode_ngrams(ngrams):
    return np.array([[*map(ord, ngram)] for ngram in ngrams], np.uint32)


def kneser_ney(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    n_singletons, n_doubletons = (list(counts.values()).count(n) for n in (1, 2))
    discount = (n_singletons + 3) / (n_singletons + 2 * n_doubletons + 4)
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    return (
        (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        )
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_ngrams_ignore_case_non_letters_and_block_boundaries(monkeypatch):
    monkeypatch.setattr(character_models, "GRAMS_PER_BLOCK", 4)
    assert count_ngrams(["Ab, 12 É!", "", "42", " a"], 3) == Counter(
        ["  a", " ab", "ab ", "b é", " é ", "  a", " a "]
    )


def test_probabilities_match_kneser_ney_reference_and_sum_to_one():
    counts = count_ngrams([" ".join(generate_words(0, 60))], 3)
    model = CharacterModel(encode_ngrams(counts), np.array([*counts.values()]))
    query_ngrams = [*count_ngrams([" ".join(generate_words(1, 20)) + " xyz"], 3)]
    assert ngram_probabilities([model], encode_ngrams(query_ngrams))[
        0
    ] == pytest.approx([kneser_ney(counts, ngram) for ngram in query_ngrams], rel=1e-5)
    assert ngram_probabilities(
        [model], encode_ngrams(f"ka{chr(code)}" for code in range(ALPHABET_SIZE))
    ).sum() == pytest.approx(1)


def test_classifies_held_out_texts_and_rejects_unknown_languages(spark):
    train_rows = [
        (lang, " ".join(generate_words(seed, 80, syllables)))
        for lang, syllables in SYLLABLES.items()
        for seed in range(300)
    ]
    identifier = fit_language_identifier(
        with_colliding_columns(
            create_local_df(spark, [*train_rows, (None, "x"), ("no", None)], SCHEMA)
        )
    )
    assert identifier.languages == tuple(SYLLABLES)

    held_out = [
        (lang, " ".join(generate_words(seed, 12, syllables)))
        for lang, syllables in SYLLABLES.items()
        for seed in range(900, 930)
    ]
    unknown_lang_text = " ".join(generate_words(0, 60, "wy xq uf obb"))
    cases = [
        *held_out,
        ("aa", LONG_TEXT),
        *(("und", text) for text in (None, "", "12 🎬 \u0301", unknown_lang_text)),
    ]
    rows = sorted(
        identify_languages(
            with_colliding_columns(documents(spark, [text for _, text in cases])),
            identifier,
        ).collect()
    )
    assert [row.language for row in rows] == [lang for lang, _ in cases]
    assert [(row.best_language, row.confidence) for row in rows[-4:-1]] == [
        ("und", 0)
    ] * 3
    assert rows[-1].best_language in SYLLABLES and all(
        0 <= row.confidence <= 1 for row in rows
    )
    assert_colliding_columns_preserved(rows)


def test_breaks_ties_alphabetically(spark):
    text = " ".join(generate_words(0, 500))
    identifier = fit_language_identifier(
        create_local_df(spark, [("b", text), ("a", text)], SCHEMA)
    )
    assert_rows_equal(
        identify_languages(documents(spark, [text]), identifier).select(
            "best_language", "confidence"
        ),
        [("a", 0.5)],
    )
    assert identify_languages(documents(spark, []), identifier).isEmpty()


def test_predictions_and_scores_match_reference_models_fit_on_sampled_texts(
    spark, either_join
):
    texts = {
        lang: [" ".join(generate_words(seed, 12, syllables)) for seed in range(30)]
        for lang, syllables in SYLLABLES.items()
    }
    train_df = create_local_df(
        spark, [(lang, text) for lang in texts for text in texts[lang]] * 2, SCHEMA
    )
    identifier = fit_language_identifier(train_df, order=3, max_texts=8, seed=5)
    sampled_texts = {
        lang: sorted(texts[lang], key=lambda text: xxhash64(5, text) ^ 2**63)[:8]
        for lang in texts
    }

    def extract_trigrams(text):
        return [f"  {text} "[i : i + 3] for i in range(len(text) + 1)]

    @cache
    def neg_log_prob(lang, ngram):
        return -math.log(
            kneser_ney(
                Counter(
                    observed
                    for text in sampled_texts[lang]
                    for observed in extract_trigrams(text)
                ),
                ngram,
            )
        )

    test_texts = [
        " ".join(generate_words(99, n, syllables))
        for syllables in SYLLABLES.values()
        for n in (1, 2, 9)
    ] + ["kalo"]
    expected = []
    for doc_id, text in enumerate(test_texts):
        entropies = {
            lang: np.mean(
                [neg_log_prob(lang, ngram) for ngram in extract_trigrams(text)]
            )
            for lang in texts
        }
        best_lang, evidence_weight = (
            min(entropies, key=entropies.get),
            len(extract_trigrams(text)) ** identifier.evidence_power,
        )
        normalizer = sum(
            math.exp(evidence_weight * (entropies[best_lang] - entropy))
            for entropy in entropies.values()
        )
        expected.append(
            (
                doc_id,
                best_lang,
                pytest.approx(entropies[best_lang], rel=1e-5),
                pytest.approx(1 / normalizer, rel=1e-4),
            )
        )
    actual = sorted(
        identify_languages(documents(spark, test_texts), identifier).collect()
    )
    assert [
        (row.doc_id, row.best_language, row.cross_entropy, row.confidence)
        for row in actual
    ] == expected


def test_model_size_is_bounded_for_large_alphabets(spark, monkeypatch):
    def build_corpus(n_texts):
        """Build a synthetic corpus from an alphabet of thousands of characters, so n-grams rarely repeat."""
        rng = random.Random(n_texts)
        alphabet = [chr(0x4E00 + code) for code in range(4000)]
        texts = [
            "".join(rng.choices(alphabet, k=100 if i else 50_000))
            for i in range(n_texts)
        ]
        return create_local_df(spark, [("zh", text) for text in texts], SCHEMA)

    model_sizes = [
        len(
            pickle.dumps(
                fit_language_identifier(build_corpus(n), max_characters=10_000)
            )
        )
        for n in (200, 3000)
    ]
    assert (
        model_sizes[1] == pytest.approx(model_sizes[0], rel=0.01)
        and model_sizes[1] < 100 * 10_000
    )
    monkeypatch.setattr(language, "MAX_COUNT_BYTES", 100_000)
    with pytest.raises(ValueError, match="max_texts"):
        fit_language_identifier(build_corpus(200))


def test_low_resource_language_still_rejects_unknown_languages(spark):
    text_counts = {"aa": 200, "cy": 6, "ab": 1}
    train_rows = [
        (lang, " ".join(generate_words(seed, 300, SYLLABLES[lang])))
        for lang in text_counts
        for seed in range(text_counts[lang])
    ]
    identifier = fit_language_identifier(create_local_df(spark, train_rows, SCHEMA))
    assert all(0 < margin < math.inf for margin in identifier.margins)
    test_df = documents(
        spark,
        [
            " ".join(generate_words(900, 100, syllables))
            for syllables in (SYLLABLES["cy"], "ак ол им ен ур")
        ],
    )
    assert_rows_equal(
        identify_languages(test_df, identifier).select("doc_id", "language"),
        [(0, "cy"), (1, "und")],
    )


def test_empty_training_set_labels_all_texts_undetermined(spark):
    predictions_df = identify_languages(
        documents(spark, ["word", None]),
        fit_language_identifier(create_local_df(spark, [], SCHEMA)),
    )
    assert_rows_equal(
        predictions_df.select("best_language", "confidence", "rejected"),
        [("und", 0, True)] * 2,
    )


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    predictions = jobs.predict_languages(spark, sample_dir).toArrow()
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in brute_force.table(sample_dir, "documents")
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in predictions.to_pylist()
                if row["held_out"]
            ]
        )
        > 0.95
    )

    corrupted_label_expr = "if(crc32(string(doc_id)) % 3 = 1, 'xx', lang) AS lang"
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").selectExpr(
        "doc_id", "text", corrupted_label_expr
    )
    assert_tables_equal(
        jobs.predict_languages(spark, write_table(tmp_path, "documents", docs_df)),
        predictions,
    )
