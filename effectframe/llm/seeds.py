"""Executor-side functions that generate seeds (join keys between passages and benchmark items) and select rare ones.

An alignment score only increases where a matched word follows another, either directly or after one edited word. A seed
is therefore three words with at most one word skipped between neighbours, and its hash depends only on those three
words. Any edit across which an alignment can still gain score leaves the seed intact.

All pruning uses the same upper bound. If only some words of a text can match, no alignment can score higher than the
text's maximum-scoring span, where each of those words earns a match score and every other word incurs a gap penalty.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from effectframe.llm.alignment import GAP, MATCH
from effectframe.llm.arrays import (
    GOLDEN,
    MIX_1,
    WordSplitter,
    counts_to_offsets,
    slice_batches,
    window_hashes,
)
from effectframe.llm.parcels import group_by_key
from effectframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Allowed offsets of a seed's second and third words, relative to the first.
SEED_SHAPES = ((1, 2), (1, 3), (2, 3), (2, 4))

# Keep hits that could reach this fraction of the leak threshold. The margin allows for matched words outside any seed.
PREFILTER_FRACTION = 0.6

# If a seed occurs in at most this many items or at most this many passages, its join output is linear in size.
LOW_FREQUENCY_THRESHOLD = 8

ITEM_SEEDS_SCHEMA = "item long, seed long, whole_words long, least_score double"
HITS_SCHEMA = "doc_id long, place long, seed long, reach long"
RARE_SEEDS_SCHEMA = "seed long, words long, first_place long, last_place long, item long, n_words long, needed double"

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a passage as a leak of a benchmark item.

    Measured in words, an alignment scores +1 per match and -0.5 per substitution, insertion or deletion. It is a leak
    if the score reaches both ``min_similarity`` times the item's length and ``min_words`` (or the full length of a
    shorter item), or if it reaches ``sure_words``.
    """

    min_similarity: float = 0.4
    min_words: int = 8
    sure_words: int = 13

    def __post_init__(self) -> None:
        if not (
            0 <= self.min_similarity <= 1 and 2 <= self.min_words <= self.sure_words
        ):
            raise ValueError(
                f"The similarity is a share, and 2 <= min_words <= sure_words, unlike in {self}."
            )

    def least_score(self, n_words: int) -> float:
        return MATCH * min(
            max(self.min_similarity * n_words, min(n_words, self.min_words)),
            self.sure_words,
        )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes, ignoring case and punctuation, and each text's offsets into it."""
    splitter = WordSplitter(
        pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")),
        _SEPARATORS,
    )
    return splitter.hashes(), counts_to_offsets(splitter.counts)


def best_span_scores(positions: np.ndarray) -> np.ndarray:
    """Given the sorted, distinct positions of matchable words, return the score of the best span containing each."""
    prefix_scores = (MATCH - GAP) * np.arange(len(positions)) + GAP * positions
    return (
        np.maximum.accumulate(prefix_scores[::-1])[::-1]
        - np.minimum.accumulate(prefix_scores)
        + MATCH
    )


def generate_item_seeds(
    batches: Iterator[pa.RecordBatch], rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    """Yield each item's distinct seeds. ``whole_words`` is the item's length if it requires an exact match, else 0."""
    for batch in slice_batches(batches):
        words, offsets = hash_words(batch["text"])
        seeds = [
            np.unique(_compute_item_seeds(item_words, rule)[0])
            for item_words in np.split(words, offsets[1:-1])
        ]
        counts, lengths = [*map(len, seeds)], np.diff(offsets)
        min_scores = np.array([*map(rule.least_score, lengths)], float)
        item_metadata = (
            batch["item"].to_numpy(),
            lengths * (lengths <= rule.min_words),
            min_scores,
        )
        item_ids, *other_columns = (
            np.repeat(values, counts) for values in item_metadata
        )
        yield pa.record_batch(
            [item_ids, np.concatenate(seeds), *other_columns],
            ["item", "seed", "whole_words", "least_score"],
        )


def find_seed_hits(
    batches: Iterator[pa.RecordBatch],
    bitmap: np.ndarray,
    exact_match_lengths: Iterable[int],
    rule: LeakRule,
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds of each text that pass the Bloom filter ``bitmap``, dropping hits too sparse to form a leak.

    A hit's ``reach`` is the score of the best span containing it, assuming all hits in the text belong to one item.
    """
    score_cap = MATCH * rule.sure_words

    def probe_bitmap(
        seeds: np.ndarray, last_word_offset: int, offsets: np.ndarray
    ) -> np.ndarray:
        slots = bitmap[(seeds >> 12) & (len(bitmap) - 1)]
        positions = np.flatnonzero(slots >> (seeds & 63) & 1)
        positions = positions[slots[positions] >> (seeds[positions] >> 6 & 63) & 1 == 1]
        return positions[
            positions + last_word_offset
            < offsets[np.searchsorted(offsets, positions, "right")]
        ]

    for batch in slice_batches(batches):
        words, offsets = hash_words(batch["text"])
        matches = [
            (seeds, shape, probe_bitmap(seeds, shape[-1], offsets))
            for seeds, shape in _iter_spaced_seeds(words)
        ]
        seeds = np.concatenate([seeds[positions] for seeds, _, positions in matches])
        word_positions = np.concatenate(
            [positions[:, None] + shape for _, shape, positions in matches]
        )

        # Shift the texts far enough apart that the gap penalty rules out spans crossing a text boundary.
        covered = np.unique(word_positions)
        scores = best_span_scores(
            covered + np.searchsorted(offsets, covered, "right") * MATCH * len(words)
        )
        score_bounds = scores[np.searchsorted(covered, word_positions[:, 0])].clip(
            max=score_cap
        )
        hits = [
            np.array([word_positions[:, 0], seeds, score_bounds])[
                :, score_bounds >= PREFILTER_FRACTION * MATCH * rule.min_words
            ]
        ]
        for width in exact_match_lengths:
            windows = window_hashes(words, width).view(np.int64)
            exact_positions = probe_bitmap(windows, width - 1, offsets)
            hits.append(
                np.array(
                    [
                        exact_positions,
                        windows[exact_positions],
                        np.full(len(exact_positions), score_cap),
                    ]
                )
            )
        positions, seeds, score_bounds = np.hstack(hits)
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        columns = [
            batch["doc_id"].take(row_indices),
            positions - offsets[row_indices],
            seeds,
            score_bounds,
        ]
        yield pa.record_batch(columns, ["doc_id", "place", "seed", "reach"])


def select_rare_seeds(
    batches: Iterator[pa.RecordBatch], rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    """Select the rare seeds needed to detect a leak from each item's ``counted`` seeds (those found in the corpus).

    ``words`` is a bitmask of the positions, modulo 64, of the seed's words that are not in any common seed. A passage
    must match ``needed`` such words to close the gap between the common seeds' combined score and the leak threshold.
    """
    for batch in slice_batches(batches):
        words, offsets = hash_words(batch["text"])
        items = zip(
            batch["item"].to_pylist(),
            np.split(words, offsets[1:-1]),
            batch["counted"],
            strict=True,
        )
        yield pa.concat_batches(
            [
                _select_item_rare_seeds(item_id, item_words, seed_counts.values, rule)
                for item_id, item_words, seed_counts in items
            ]
        )


def _select_item_rare_seeds(
    item_id: int, words: np.ndarray, seed_counts: pa.StructArray, rule: LeakRule
) -> pa.RecordBatch:
    """Prune an item's seeds, most frequent first, while the pruned seeds alone score below the leak threshold.

    Hot keys (seeds in many items and many passages) would cause a many-to-many join, so they are pruned first, up to
    the full threshold. Other seeds add only a few rows per hit or item, which does not justify loosening the bound by
    more than half.
    """
    distinct_seeds, n_hits, n_items = (
        seed_counts.field(name).to_numpy() for name in ("seed", "n_hits", "n_items")
    )
    is_hot_key = np.minimum(n_hits, n_items) > LOW_FREQUENCY_THRESHOLD
    ranked_seeds = distinct_seeds[
        np.lexsort([distinct_seeds, -n_hits.astype(float) * n_items, ~is_hot_key])
    ]
    seeds, word_positions = _compute_item_seeds(words, rule)
    ranks = (
        pc.index_in(seeds, pa.array(ranked_seeds))
        .fill_null(len(ranked_seeds))
        .to_numpy()
    )

    def score_top_seeds(n_seeds: int) -> int:
        return best_span_scores(np.unique(word_positions[ranks < n_seeds])).max(
            initial=0
        )

    def count_prunable(threshold: float) -> int:
        return (
            bisect_left(range(len(ranked_seeds) + 1), threshold, key=score_top_seeds)
            - 1
        )

    min_score = rule.least_score(len(words))
    n_common = max(
        min(count_prunable(min_score), np.count_nonzero(is_hot_key)),
        count_prunable(min_score / 2),
    )
    is_rare = (ranks >= n_common) & (ranks < len(ranked_seeds))
    order, group_starts, _ = group_by_key(seeds[is_rare])
    positions = word_positions[is_rare][order]
    bits = (
        np.isin(positions, word_positions[ranks < n_common], invert=True).astype(
            np.int64
        )
        << positions % 64
    )
    columns = {
        "seed": seeds[is_rare][order[group_starts]],
        "words": np.bitwise_or.reduceat(
            np.bitwise_or.reduce(bits, axis=1), group_starts
        ),
        "first_place": np.minimum.reduceat(positions[:, 0], group_starts),
        "last_place": np.maximum.reduceat(positions[:, 0], group_starts),
    }
    item_metadata = {
        "item": item_id,
        "n_words": len(words),
        "needed": (min_score - score_top_seeds(n_common)) / (MATCH - GAP),
    }
    return pa.record_batch(
        {
            **columns,
            **{
                name: np.full(len(group_starts), value)
                for name, value in item_metadata.items()
            },
        }
    )


def _iter_spaced_seeds(
    words: np.ndarray,
) -> Iterator[tuple[np.ndarray, tuple[int, ...]]]:
    """For each seed shape, yield the seed hashes starting at each word and the shape's relative word offsets."""
    first_hashes = words * MIX_1
    second_hashes = words * GOLDEN
    for second_offset, third_offset in SEED_SHAPES:
        n_seeds = max(len(words) - third_offset, 0)
        seeds = (
            first_hashes[:n_seeds]
            + second_hashes[second_offset : second_offset + n_seeds]
            + words[third_offset:]
        )
        yield seeds.view(np.int64), (0, second_offset, third_offset)


def _compute_item_seeds(
    words: np.ndarray, rule: LeakRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return an item's seeds and their word positions. An item that requires an exact match has a single seed."""
    if 0 < len(words) <= rule.min_words:
        return (
            window_hashes(words, len(words)).view(np.int64),
            np.arange(len(words))[None],
        )
    seeds_by_shape = [
        (seeds, np.arange(len(seeds))[:, None] + shape)
        for seeds, shape in _iter_spaced_seeds(words)
    ]
    return tuple(map(np.concatenate, zip(*seeds_by_shape, strict=True)))
