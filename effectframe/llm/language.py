"""Language identification by lowest cross-entropy under character n-gram models, with rejection of uncertain texts.

The models are fitted on a bounded, seeded sample of full labelled texts, without pruning any n-grams. Part of the
sample is first held out and scored by models fitted on the rest, to calibrate both the confidence and the cross-entropy
threshold above which a text is rejected.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    count,
    exp,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    row_number,
    sqrt,
    when,
    xxhash64,
)

from effectframe.functions.features import with_columns_computed_once
from effectframe.llm.arrays import (
    row_slices,
    rows_as_binary,
    slice_batches,
    texts_to_bytes,
)
from effectframe.llm.character_models import (
    CharacterModel,
    cross_entropies,
    iter_ngram_blocks,
)
from effectframe.llm.columns import PassthroughColumns, named, text_or_empty
from effectframe.operators.joins import Lookup, join_lookups, semi_join
from effectframe.operators.ranking import top_k_per_group
from effectframe.shipping import register_pickle_by_value
from effectframe.storage.scratch import scratch_scope, stage

register_pickle_by_value(__name__)

UNDETERMINED = "und"

MIN_CONFIDENCE = 0.5

# Hold out every nth sampled text of a language for calibration, starting with the second.
CALIBRATION_MODULUS = 5

# Each language's variance is shrunk towards the pooled variance, with a prior weight of this many texts.
POOLING_PRIOR_TEXTS = 10

# Limit on the measured size of the n-gram counts collected to the driver. The models sent to tasks are about as large.
MAX_COUNT_BYTES = 512 << 20

# Characters are not independent, so a text of n characters has an effective length of n raised to one of these powers.
EVIDENCE_EXPONENTS = tuple(step / 10 for step in range(3, 11))

# Text length, in characters, at which the cross-entropy variance is twice that of a very long text.
NOISE_LENGTH_SCALE = 1000

COUNT_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """Each language's character model, mean cross-entropy on its own texts, and rejection margin above that mean."""

    order: int
    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    usual: tuple[float, ...]
    margins: tuple[float, ...]
    evidence_power: float


def fit_language_identifier(
    labelled_df: DataFrame,
    order: int = 4,
    max_texts: int = 1000,
    max_characters: int = 5_000_000,
    seed: int = 0,
    false_rejection_rate: float = 0.01,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageIdentifier:
    """Fit an identifier on a sample of the labelled texts that contain a letter, deduplicated within each language.

    :param max_texts: maximum number of texts per language, sampled by a hash of the ``seed`` and the text.
    :param max_characters: character budget that stops sampling early for long texts. It is split evenly across
        languages, but each gets at least one text. N-grams cannot outnumber characters, so this bounds the model size
        for any script.
    :param false_rejection_rate: fraction of a language's texts that may exceed its margin, by Cantelli's inequality.
    """
    texts = labelled_df.select(
        named(label_column).cast("string").alias("label"),
        text_or_empty(text_column).alias("text"),
    )
    with scratch_scope():
        sample = _sample(
            texts.dropna().filter(col("text").rlike(r"\pL")),
            max_texts,
            max_characters,
            seed,
        )
        counts = _collect_ngram_counts(sample, order)
        languages = tuple(sorted(counts["label"].unique().to_pylist()))
        if not languages:
            return LanguageIdentifier(order, (), (), (), (), 1.0)

        def build_models(count_column: str) -> tuple[CharacterModel, ...]:
            tables = (
                counts.filter(
                    (pc.field("label") == name) & (pc.field(count_column) > 0)
                )
                for name in languages
            )
            return tuple(
                CharacterModel(
                    _to_code_points(table, order), table[count_column].to_numpy()
                )
                for table in tables
            )

        held_out_df = _with_entropies(
            sample.filter("calibrates"), build_models("n_rest"), order
        )
        return LanguageIdentifier(
            order,
            languages,
            build_models("n_all"),
            *_calibrate(held_out_df, languages, false_rejection_rate),
        )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language of each full text to ``docs``, without a shuffle.

    ``best_language`` has the lowest ``cross_entropy``, in nats per character; ties are broken alphabetically.
    ``confidence`` is its calibrated probability. ``language`` equals ``best_language``, or ``und`` if the text is
    ``rejected`` because its cross-entropy is too high for that language or its confidence is too low.

    Texts that are null or contain no letters get ``und`` in both columns with confidence 0, as do all texts if the
    identifier has no languages. Identical texts get identical results, and empty input gives empty output. Existing
    columns with the same names as the added ones are overwritten.
    """
    passthrough = PassthroughColumns(docs, text=text_or_empty(text_column))
    scored = _with_entropies(passthrough.frame, identifier.models, identifier.order)
    min_entropy = when(col("length") > 0, array_min("entropies"))
    best_index = array_position("entropies", min_entropy).cast("int") - 1

    def lookup_best(values: Sequence, data_type: str) -> Column:
        return get(array(*map(lit, values)).cast(f"array<{data_type}>"), best_index)

    threshold = lookup_best(identifier.usual, "double") + lookup_best(
        identifier.margins, "double"
    ) * sqrt(_length_noise_factor())
    confidence = when(
        min_entropy.isNotNull(),
        exp(-_negative_log_probability(min_entropy, identifier.evidence_power)),
    ).otherwise(0.0)
    predictions = with_columns_computed_once(
        scored,
        best_language=coalesce(
            lookup_best(identifier.languages, "string"), lit(UNDETERMINED)
        ),
        cross_entropy=min_entropy,
        confidence=confidence,
        rejected=min_entropy.isNull()
        | (min_entropy > threshold)
        | (confidence < MIN_CONFIDENCE),
    ).withColumn(
        "language", when(col("rejected"), UNDETERMINED).otherwise(col("best_language"))
    )
    return passthrough.restore(
        predictions,
        "language",
        "best_language",
        "cross_entropy",
        "confidence",
        "rejected",
    )


def _sample(
    texts: DataFrame, max_texts: int, max_characters: int, seed: int
) -> DataFrame:
    """Sample texts using only their hashes and lengths, and return ``label``, ``text`` and ``calibrates``."""
    join_keys = ("label", "draw")
    hashed = texts.withColumn("draw", xxhash64(lit(seed), "text"))
    distinct = stage(
        hashed.select(*join_keys, length("text").alias("length")).distinct()
    ).frame

    # Hashes are uniform, so the smallest fall well below this cutoff. Prefilter so no task ranks an entire language.
    with_counts = join_lookups(
        distinct,
        Lookup(("label",), stage(distinct.groupBy("label").count())),
        spread_by=("draw",),
    )
    candidates = with_counts.filter(
        col("draw") / 2.0**64 + 0.5 <= (2 * max_texts + 100) / col("count")
    )
    top_k = stage(
        top_k_per_group(candidates, ["label"], ["draw"], max_texts),
        {"n_languages": "count_if(place = 1)"},
    )
    char_budget = max_characters / max(top_k.totals["n_languages"], 1)

    # Rank long texts last so that they do not exhaust the language's budget before shorter ones are included.
    window = Window.partitionBy("label").orderBy(
        col("length") > char_budget / 10, "draw"
    )
    ranked = top_k.frame.withColumns(
        {"turn": row_number().over(window), "used": F.sum("length").over(window)}
    )
    within_budget = ranked.filter((col("turn") == 1) | (col("used") <= char_budget))
    selected = stage(
        within_budget.select(
            *join_keys, (col("turn") % CALIBRATION_MODULUS == 2).alias("calibrates")
        )
    )
    sample = join_lookups(
        semi_join(hashed, selected, join_keys).distinct(),
        Lookup(join_keys, selected),
        unique_by=join_keys,
    )
    return stage(sample.select("label", "text", "calibrates")).frame


def _collect_ngram_counts(sample: DataFrame, order: int) -> pa.Table:
    """Collect n-gram counts per label, over all texts (``n_all``) and excluding calibration texts (``n_rest``)."""
    partial_counts = sample.mapInArrow(
        lambda batches: _count_batch_ngrams(batches, order),
        "label string, gram binary, n long, n_rest long",
    )
    counts = stage(
        partial_counts.groupBy("label", "gram").agg(
            F.sum("n").alias("n_all"), F.sum("n_rest").alias("n_rest")
        )
    )
    if counts.n_bytes > MAX_COUNT_BYTES:
        raise ValueError(
            f"The sample's n-grams take {counts.n_bytes} bytes. Lower max_texts or max_characters."
        )
    return counts.frame.toArrow()


def _count_batch_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, COUNT_BATCH_BYTES):
        groups = defaultdict(list)
        for label, text, is_held_out in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            groups[label, is_held_out].append(text)
        for (label, is_held_out), texts in groups.items():
            for ngrams, occurrences, _ in iter_ngram_blocks(texts, order):
                counts = np.bincount(occurrences)
                keys = [
                    pa.repeat(label, len(ngrams)),
                    rows_as_binary(ngrams).cast(pa.binary()),
                ]
                yield pa.record_batch(
                    [*keys, counts, counts * (not is_held_out)],
                    ["label", "gram", "n", "n_rest"],
                )


def _to_code_points(table: pa.Table, width: int) -> np.ndarray:
    data, _ = texts_to_bytes(table["gram"].combine_chunks())
    return data.view(np.uint32).reshape(len(table), width)


def _with_entropies(
    df: DataFrame, models: Sequence[CharacterModel], order: int
) -> DataFrame:
    """Add the ``entropies`` of ``text`` under each model, and the ``length`` that they are averaged over."""

    @arrow_udf("struct<entropies: array<double>, length: long>")
    def score(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            cross_entropies(models, texts[chunk].to_pylist(), order)
            for chunk in row_slices(texts)
        ]
        entropies, lengths = map(np.concatenate, zip(*chunk_scores, strict=True))
        entropy_lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * len(models), entropies.ravel()
        )
        return pa.StructArray.from_arrays(
            [entropy_lists, lengths], ["entropies", "length"]
        )

    return with_columns_computed_once(df, scores=score("text")).select("*", "scores.*")


def _length_noise_factor() -> Column:
    return 1 + NOISE_LENGTH_SCALE / greatest("length", lit(1))


def _negative_log_probability(entropy: Column, exponent: float) -> Column:
    """Return the negative log probability of the language with this cross-entropy, by a softmax over all languages."""
    effective_length = F.pow("length", exponent)
    min_entropy = array_min("entropies")
    normalizer = aggregate(
        "entropies",
        lit(0.0),
        lambda acc, x: acc + exp(effective_length * (min_entropy - x)),
    )
    return effective_length * (entropy - min_entropy) + log(normalizer)


def _calibrate(
    held_out_df: DataFrame, languages: Sequence[str], false_rejection_rate: float
) -> tuple[tuple[float, ...], tuple[float, ...], float]:
    """Return the mean cross-entropies, the rejection margins, and the evidence exponent that minimizes log loss."""
    label_entropy = get(
        "entropies",
        array_position(array(*map(lit, languages)), col("label")).cast("int") - 1,
    )
    moments = array(
        *(
            F.sum(F.pow(label_entropy, degree) / _length_noise_factor())
            for degree in range(3)
        )
    )
    # Clip each text's loss at a probability of 1e-6, so that a few mislabelled texts cannot determine the exponent.
    losses = array(
        *(
            F.sum(
                least(
                    _negative_log_probability(label_entropy, exponent),
                    lit(math.log(1e6)),
                )
            )
            for exponent in EVIDENCE_EXPONENTS
        )
    )
    summaries = sorted(
        held_out_df.filter("length > 0")
        .groupBy("label")
        .agg(count("*"), moments, losses)
        .collect()
    )
    total_loss = sum(
        (loss for *_, loss in summaries), np.zeros(len(EVIDENCE_EXPONENTS))
    )
    stats = {
        label: (
            n_texts,
            first_moment / weight,
            max(second_moment - first_moment**2 / weight, 0),
        )
        for label, n_texts, (weight, first_moment, second_moment), _ in summaries
    }
    return (
        *_estimate_margins(stats, languages, false_rejection_rate),
        EVIDENCE_EXPONENTS[total_loss.round(6).argmin()],
    )


def _estimate_margins(
    stats: dict[str, tuple[int, float, float]],
    languages: Sequence[str],
    false_rejection_rate: float,
) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Return each language's mean cross-entropy and margin from its calibration (count, mean, sum of squares).

    Languages with fewer texts are shrunk more towards the pooled variance, and get wider margins to reflect the
    uncertainty in their mean. A language with a single text has none to hold out and falls back to the highest mean of
    the others. If no language has two calibration texts, the variance cannot be estimated and the margins are infinite,
    so no text is rejected for its cross-entropy.
    """
    dof = sum(n_texts - 1 for n_texts, _, _ in stats.values())
    pooled_variance = (
        sum(sum_squares for _, _, sum_squares in stats.values()) / dof
        if dof
        else math.inf
    )
    fallback_stats = 1, max((mean for _, mean, _ in stats.values()), default=0.0), 0.0
    means, margins = [], []
    for n_texts, mean, sum_squares in (
        stats.get(language, fallback_stats) for language in languages
    ):
        variance = (
            (sum_squares + POOLING_PRIOR_TEXTS * pooled_variance)
            / (n_texts - 1 + POOLING_PRIOR_TEXTS)
            * (1 + 1 / n_texts)
        )
        means.append(round(mean, 6))
        margins.append(round(math.sqrt(variance * (1 / false_rejection_rate - 1)), 6))
    return tuple(means), tuple(margins)
