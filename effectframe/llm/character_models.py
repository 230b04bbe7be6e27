"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), stored as sorted arrays of n-gram hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from effectframe.llm.arrays import GOLDEN, counts_to_offsets, mix64, window_hashes
from effectframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Unigrams back off to a uniform distribution over this many characters, so no character has zero probability.
ALPHABET_SIZE = 1 << 16

GRAMS_PER_BLOCK = 1 << 20
_SPACE = ord(" ")


class HashTable:
    """Lookup table from n-gram hashes to floats, using binary search over the sorted hashes."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, missing: float):
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.values = np.append(values[order], missing).astype(np.float32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes)
        return np.where(
            self.hashes[indices] == hashes, self.values[indices], self.values[-1]
        )


class CharacterModel:
    """Character model for one language, estimated from distinct n-grams (rows of code points) and their counts.

    Each level stores the discounted probabilities of its n-grams and the backoff weight of each context. Lower orders
    use continuation counts (the number of distinct left extensions of an n-gram) instead of raw frequencies.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self.levels: list[tuple[HashTable, HashTable]] = []
        while ngrams.shape[1]:
            n_singletons = np.count_nonzero(counts == 1)
            n_doubletons = np.count_nonzero(counts == 2)
            discount = (n_singletons + 3) / (n_singletons + 2 * n_doubletons + 4)
            context_hashes, context_idx = np.unique(
                _hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            discounted_probs = (counts - discount) / np.bincount(context_idx, counts)[
                context_idx
            ]
            prob_table = HashTable(_hash_rows(ngrams), discounted_probs, missing=0)
            backoff_table = HashTable(
                context_hashes,
                1 - np.bincount(context_idx, discounted_probs),
                missing=1,
            )
            self.levels.insert(0, (prob_table, backoff_table))
            _, unique_idx, counts = np.unique(
                _hash_rows(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[unique_idx, 1:]


def ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return P(last character | preceding characters) for each model and n-gram."""
    probs = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for level in range(ngrams.shape[1]):
        hashes, unique_idx, inverse_idx = np.unique(
            _hash_rows(ngrams[:, -1 - level :]), return_index=True, return_inverse=True
        )
        context_hashes = _hash_rows(ngrams[unique_idx, -1 - level : -1])
        for model_probs, model in zip(probs, models, strict=True):
            prob_table, backoff_table = model.levels[level]
            model_probs[:] = (
                prob_table.get(hashes)[inverse_idx]
                + backoff_table.get(context_hashes)[inverse_idx] * model_probs
            )
    return probs


def cross_entropies(
    models: Sequence[CharacterModel], texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cross-entropy in nats per character for each text and model, and each text's normalized length.

    A text with no letters has length 0.
    """
    totals = np.zeros((len(models), len(texts)))
    lengths = np.zeros(len(texts), np.int64)
    for ngrams, inverse_idx, counts_per_text in iter_ngram_blocks(texts, order):
        nonempty_idx = np.flatnonzero(counts_per_text)
        text_starts = counts_to_offsets(counts_per_text)[nonempty_idx]
        for total, surprisal in zip(
            totals, -np.log(ngram_probabilities(models, ngrams)), strict=True
        ):
            total[nonempty_idx] += np.add.reduceat(surprisal[inverse_idx], text_starts)
        lengths += counts_per_text
    return (totals / np.maximum(lengths, 1)).T, lengths


def iter_ngram_blocks(
    texts: list[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the texts' n-grams in blocks of (distinct n-grams, index of each occurrence into them, count per text)."""
    code_points, is_ngram_start, counts_per_text = _normalize_texts(texts, order)
    text_offsets = counts_to_offsets(counts_per_text)
    n_processed = 0
    for block_start in range(0, len(code_points), GRAMS_PER_BLOCK):
        block = code_points[block_start : block_start + GRAMS_PER_BLOCK + order - 1]
        positions = np.flatnonzero(
            is_ngram_start[block_start : block_start + GRAMS_PER_BLOCK]
        )
        if len(positions):
            encoded = pa.array(
                window_hashes(block, order)[positions]
            ).dictionary_encode()
            inverse_idx = encoded.indices.to_numpy().astype(np.intp)
            unique_positions = np.empty(len(encoded.dictionary), int)
            unique_positions[inverse_idx] = positions
            block_counts = np.diff(
                text_offsets.clip(n_processed, n_processed + len(positions))
            )
            yield block[
                unique_positions[:, None] + np.arange(order)
            ], inverse_idx, block_counts
            n_processed += len(positions)


def _normalize_texts(
    texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase letters and marks, collapse each run of other characters to one space, and left-pad with spaces.

    Return the code points, a mask of n-gram start positions, and the n-gram count per text.
    """
    padding = " " * (order - 1)
    raw_code_points = np.frombuffer(
        "".join(f"{padding}{text} " for text in texts).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    char_counts = np.bincount(raw_code_points)
    char_map = np.full(len(char_counts), _SPACE, np.uint32)
    is_letter = np.zeros(len(char_counts), bool)
    for code_point in np.flatnonzero(char_counts).tolist():
        category = unicodedata.category(chr(code_point))
        is_letter[code_point] = category.startswith("L")
        if category[0] in "LM":
            char_map[code_point] = ord(chr(code_point).lower()[0])
    code_points = char_map[raw_code_points]

    padded_lengths = np.array([len(text) + order for text in texts])
    text_starts = counts_to_offsets(padded_lengths)[:-1]
    is_space = code_points == _SPACE
    is_ngram_end = ~(is_space & np.roll(is_space, 1)) & np.repeat(
        np.logical_or.reduceat(is_letter[raw_code_points], text_starts), padded_lengths
    )
    keep_mask = is_ngram_end.copy()
    keep_mask[text_starts[:, None] + np.arange(order - 1)] = True
    return (
        code_points[keep_mask],
        is_ngram_end[keep_mask][order - 1 :],
        np.add.reduceat(is_ngram_end, text_starts, dtype=np.int64),
    )


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = hashes * GOLDEN + column
    return mix64(hashes)
