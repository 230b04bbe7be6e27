"""Fuzzy license notice detection by diagonal voting, using only built-in DataFrame functions.

Every word k-gram of a text is hashed and joined to the notice k-grams. A hit at word ``p`` of the text and word ``q``
of a notice votes for the diagonal ``p - q``, the offset at which that notice would start. Inserting or deleting a word
shifts later votes to an adjacent diagonal, so nearby diagonals are merged. Only hits are shuffled, never the texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    greatest,
    lag,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from effectframe.functions.features import with_columns_computed_once
from effectframe.llm.columns import select_id_and_text
from effectframe.llm.license_notices import (
    BASE_PHRASES,
    STANDARD_NOTICES,
    LicenseNotice,
)
from effectframe.storage.scratch import create_literal_df

# Words are runs of ASCII alphanumerics and non-ASCII characters. One translate lowercases and maps the rest to spaces.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_FOLD_FROM = string.ascii_uppercase + _SEPARATORS
_FOLD_TO = string.ascii_lowercase + " " * len(_SEPARATORS)

# Limit the number of notice k-grams because they are broadcast.
MAX_NOTICE_NGRAMS = 200_000

_NOTICE_COLUMNS = (
    "notice",
    "label",
    "verbatim",
    "notice_words",
    "decisive_from",
    "decisive_to",
)
_NGRAMS_SCHEMA = (
    "notice int, label string, verbatim boolean, notice_words int, decisive_from int, decisive_to int, "
    "notice_place int, gram array<string>"
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = (*BASE_PHRASES, *STANDARD_NOTICES),
    k: int = 3,
    max_shift: int = 4,
    min_score: float = 0.7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and ``matches``, the verified spans in text order.

    A match has ``start`` and ``end`` (zero-based word offsets, end exclusive), ``notice`` (its index in ``notices``),
    ``label`` and ``score``: the number of matched notice words divided by the notice length or the span length,
    whichever is greater. Diagonals at most ``max_shift`` apart are merged. Overlapping matches are all reported.

    Null or empty texts have no words and no matches; long texts are never truncated. Rows with a null id are dropped,
    duplicate rows give one result, other columns are ignored, and empty input gives empty output.
    """
    ngrams = [
        ngram
        for index, notice in enumerate(notices)
        for ngram in _iter_notice_ngrams(index, notice, k)
    ]
    if len(ngrams) > MAX_NOTICE_NGRAMS:
        raise ValueError(
            f"The notices have {len(ngrams)} k-grams; scan for at most {MAX_NOTICE_NGRAMS} at a time."
        )
    hits = _find_ngram_hits(
        select_id_and_text(docs, id_column, text_column),
        create_literal_df(docs.sparkSession, ngrams, _NGRAMS_SCHEMA),
        k,
    )
    spans = _merge_diagonals(
        _count_diagonal_votes(hits.repartition("doc_id"), k), max_shift
    )

    notice_length = col("notice_words")
    score = size("found") / greatest(notice_length, col("end") - col("start"))
    is_fuzzy_match = col("decided") & (score >= min_score)
    is_verified = when(
        col("verbatim"), col("votes") == notice_length - k + 1
    ).otherwise(is_fuzzy_match)
    match = when(
        is_verified, struct("start", "end", "notice", "label", score.alias("score"))
    )
    return spans.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        sort_array(collect_list(match)).alias("matches"),
    )


def _iter_notice_ngrams(index: int, notice: LicenseNotice, k: int) -> Iterator[tuple]:
    translation_table = str.maketrans(_FOLD_FROM, _FOLD_TO)
    words, required_words = (
        list(filter(None, text.translate(translation_table).split(" ")))
        for text in (notice.text, notice.decisive)
    )
    starts = [
        pos
        for pos in range(len(words))
        if words[pos : pos + len(required_words)] == required_words
    ]
    if len(words) < k or not starts:
        raise ValueError(
            f"A notice needs at least {k} words and must contain its decisive ones: {notice}."
        )
    metadata = (
        index,
        notice.label,
        notice.verbatim,
        len(words),
        starts[0],
        starts[0] + len(required_words),
    )
    for pos in range(len(words) - k + 1):
        yield *metadata, pos, words[pos : pos + k]


def _find_ngram_hits(texts: DataFrame, notice_ngrams: DataFrame, k: int) -> DataFrame:
    """Return the k-grams that texts share with notices. Each text keeps its first-word row even without a hit."""
    words = array_remove(split(translate("text", _FOLD_FROM, _FOLD_TO), " "), "")
    exploded = with_columns_computed_once(texts, words=words).select(
        "doc_id", "words", posexplode_outer("words").alias("place", "word")
    )
    text_ngram = [get("words", col("place") + i) for i in range(k)]
    notice_ngram = [get("gram", i) for i in range(k)]
    verified_position = when(array(*text_ngram) == col("gram"), col("notice_place"))
    return (
        exploded.join(
            broadcast(notice_ngrams),
            xxhash64(*text_ngram) == xxhash64(*notice_ngram),
            "left",
        )
        .filter("notice IS NOT NULL OR coalesce(place, 0) = 0")
        .select(
            "doc_id",
            size("words").alias("n_words"),
            "place",
            verified_position.alias("notice_place"),
            *_NOTICE_COLUMNS,
        )
    )


def _count_diagonal_votes(hits: DataFrame, k: int) -> DataFrame:
    """Aggregate hits per diagonal into a vote count, a text span, and the matched notice word positions (``found``).

    ``decided`` is true if those cover the notice's whole ``decisive`` phrase, which is then contiguous in the text.
    """
    notice_positions = collect_set("notice_place")
    diagonal = (col("place") - col("notice_place")).alias("diagonal")
    diagonals = hits.groupBy("doc_id", "n_words", *_NOTICE_COLUMNS, diagonal).agg(
        size(notice_positions).alias("votes"),
        F.min("place").alias("start"),
        (F.max("place") + k).alias("end"),
        array_distinct(
            flatten(transform(notice_positions, lambda pos: sequence(pos, pos + k - 1)))
        ).alias("found"),
    )
    required_start = col("decisive_from")
    required_end = col("decisive_to")
    required_matches = F.filter(
        "found", lambda pos: (pos >= required_start) & (pos < required_end)
    )
    return diagonals.withColumn(
        "decided", size(required_matches) == required_end - required_start
    )


def _merge_diagonals(diagonals: DataFrame, max_shift: int) -> DataFrame:
    window = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    is_same_band = ~col("verbatim") & (
        col("diagonal") - lag("diagonal").over(window) <= max_shift
    )
    with_band_starts = diagonals.withColumn("opens", when(is_same_band, 0).otherwise(1))
    with_band_ids = with_band_starts.withColumn("band", F.sum("opens").over(window))
    return with_band_ids.groupBy("doc_id", "n_words", *_NOTICE_COLUMNS, "band").agg(
        F.sum("votes").alias("votes"),
        bool_or("decided").alias("decided"),
        F.min("start").cast("long").alias("start"),
        F.max("end").cast("long").alias("end"),
        array_distinct(flatten(collect_list("found"))).alias("found"),
    )
