"""Quality filtering using repetition rules and a hashed n-gram likelihood ratio against trusted text.

Two multinomial distributions over hashed n-grams are fitted, one on trusted text and one on the full raw corpus
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A document's score is the mean
log-likelihood ratio of its n-grams. Only DataFrame functions are used, and evaluation requires no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from effectframe.functions.features import with_columns_computed_once
from effectframe.llm.columns import PassthroughColumns, text_or_empty

WHITESPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

# Each word yields three n-grams: the unigram, the bigram ending at it, and the word with its letters removed. The last
# one captures leftover markup regardless of which word it is attached to or where in the word it appears.
NGRAMS_PER_WORD = 3
LETTERS_PATTERN = r"[\pL\pM]+"

# Log ratios are stored as integer thousandths of a nat, so sums are exact and rounding error cannot affect filtering.
UNITS_PER_NAT = 1000

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet: minimum word count, maximum percentage of repeated words and minimum score.

    The raw corpus also contains the high-quality text, so good documents score near zero rather than well above it.
    The default drops documents whose typical n-gram is less than 60% as frequent in trusted text as in the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.5


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket values of log(trusted frequency / raw frequency), scaled by ``UNITS_PER_NAT``."""

    log_ratios: tuple[int, ...]


def fit_quality_model(
    raw_df: DataFrame,
    trusted_df: DataFrame,
    n_buckets: int = 1 << 14,
    prior: float = 5.0,
    text_column: str = "text",
) -> QualityModel:
    """Fit a model from the n-gram counts of both DataFrames. Each task shuffles at most ``n_buckets`` counts.

    ``prior`` is added to both the observed and the expected trusted count of each bucket, which smooths the ratio of
    sparse buckets toward one. Null texts are ignored and duplicate rows are all counted. If either DataFrame has no
    words, all ratios are one and the model rejects nothing.
    """

    def count_ngrams(docs: DataFrame) -> list[int]:
        tokenized_df = with_columns_computed_once(
            docs.select(text_or_empty(text_column).alias("text")),
            words=_words(col("text")),
        )
        exploded_df = tokenized_df.select(
            "words", posexplode("words").alias("place", "word")
        )
        buckets = _ngram_buckets(col("words"), col("word"), col("place"), n_buckets)
        ngrams_df = exploded_df.select(explode(array(*buckets)).alias("bucket"))
        counts = dict(ngrams_df.groupBy("bucket").count().collect())
        return [counts.get(bucket, 0) for bucket in range(n_buckets)]

    raw_counts = count_ngrams(raw_df)
    trusted_counts = count_ngrams(trusted_df)
    if not any(raw_counts):
        return QualityModel((0,) * n_buckets)
    scale = sum(trusted_counts) / sum(raw_counts)
    ratios = (
        (n_trusted + prior) / (scale * n_raw + prior)
        for n_trusted, n_raw in zip(trusted_counts, raw_counts, strict=True)
    )
    return QualityModel(
        tuple(round(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios)
    )


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add quality metrics and pass/fail flags computed over each full text. Words are split on ASCII whitespace.

    - ``n_words``: word count; ``word_chars``: code points in words; ``n_symbols``: characters in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once, including its first occurrence.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: not ``base_failed``, and ``quality_score`` (nats per n-gram) is at or above the threshold.

    Null or empty texts get zero for every metric and fail. Identical texts produce identical results, and an empty
    input produces an empty output. Runtime is O(n log n) in text length. Existing columns with the same names as the
    output columns are overwritten.
    """
    passthrough = PassthroughColumns(docs, text=text_or_empty(text_column))
    text, words = col("text"), col("words")
    tokenized_df = with_columns_computed_once(passthrough.frame, words=_words(text))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    metrics_df = with_columns_computed_once(
        with_columns_computed_once(_with_repeat_candidates(tokenized_df), lines=lines),
        n_words=size(words).cast("long"),
        word_chars=length(concat_ws("", words)).cast("long"),
        n_symbols=regexp_count(text, lit(f"[{SYMBOLS}]")).cast("long"),
        n_dup_lines=(size("lines") - size(array_distinct("lines"))).cast("long"),
        n_repeat_words=_count_repeated_words(col("suspects")).cast("long"),
        quality_score=_quality_score(words, model),
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    evaluated_df = metrics_df.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | too_repetitive
    ).withColumn(
        "kept", ~col("base_failed") & (col("quality_score") >= rules.min_score)
    )
    return passthrough.restore(
        evaluated_df, *METRIC_COLUMNS, "base_failed", "kept", "quality_score"
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, with only their original columns."""
    passthrough = PassthroughColumns(docs, text=text_or_empty(text_column))
    return passthrough.restore(
        evaluate_quality(passthrough.frame, model, rules).filter("kept")
    )


def _words(text: Column) -> Column:
    return array_remove(split(text, f"[{WHITESPACE}]"), "")


def _ngram_buckets(
    words: Column, word: Column, pos: Column, n_buckets: int
) -> list[Column]:
    """Return the hash buckets of a word's n-grams. The leading literals salt the hash by n-gram type."""
    non_letters = regexp_replace(word, LETTERS_PATTERN, "")
    hashes = (
        F.hash(word),
        F.hash(lit(1), get(words, pos - 1), word),
        F.hash(lit(2), non_letters),
    )
    return [pmod(value, lit(n_buckets)) for value in hashes]


def _quality_score(words: Column, model: QualityModel) -> Column:
    log_ratios = from_json(lit(json.dumps(model.log_ratios)), "array<long>")

    def score_word(word: Column, pos: Column) -> Column:
        return reduce(
            add,
            (
                get(log_ratios, bucket)
                for bucket in _ngram_buckets(words, word, pos, len(model.log_ratios))
            ),
        )

    total = aggregate(
        transform(words, score_word), lit(0).cast("long"), lambda acc, x: acc + x
    )
    return total / (
        float(NGRAMS_PER_WORD * UNITS_PER_NAT) * greatest(size(words), lit(1))
    )


def _with_repeat_candidates(df: DataFrame) -> DataFrame:
    """Add ``suspects``, the sorted (text, position) pairs of the trigrams whose hash occurs more than once.

    Sorting hashes with the position packed into the low 32 bits is much cheaper than sorting every trigram's text.
    """
    words = col("words")

    def pack_key(word: Column, pos: Column) -> Column:
        return (
            shiftleft(
                F.hash(word, get(words, pos + 1), get(words, pos + 2)).cast("long"), 32
            )
            + pos
        )

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *(get(words, pos + i) for i in range(3))).alias("text"),
            pos.alias("place"),
        )

    # The last two windows have fewer than three words, so their text cannot match any other window.
    keyed_df = with_columns_computed_once(
        df, keys=sort_array(transform(words, pack_key))
    )
    candidates = _filter_duplicate_keys(
        col("keys"), lambda packed: shiftright(packed, 32)
    )
    return with_columns_computed_once(
        keyed_df, suspects=sort_array(transform(candidates, unpack_trigram))
    )


def _count_repeated_words(candidates: Column) -> Column:
    repeated = _filter_duplicate_keys(candidates, lambda trigram: trigram["text"])
    covered_positions = transform(
        repeated, lambda trigram: array(*(trigram["place"] + i for i in range(3)))
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicate_keys(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""
    return F.filter(
        sorted_array,
        lambda item, i: (key(item) == key(get(sorted_array, i - 1)))
        | (key(item) == key(get(sorted_array, i + 1))),
    )
