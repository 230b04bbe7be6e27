"""Smith-Waterman local alignment of two word sequences."""

from __future__ import annotations

import numpy as np

from effectframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MATCH, MISMATCH, GAP = 2, -1, -1


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end (exclusive) offsets in ``passage``."""
    score, query_end, end = _find_best_cell(query, passage)
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:end][::-1])
    return score, end - length, end


class Aligner:
    """Memoized version of ``align`` that reuses one result for all pairs with the same pattern of shared words.

    Words found in only one sequence all score the same and never start or end an alignment. Queries that differ only
    in such words, such as questions about the same reading passage, therefore share a cache entry.
    """

    def __init__(self) -> None:
        self._known: dict[tuple[bytes, bytes], tuple[int, int, int]] = {}

    def align(self, query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
        common_words = np.intersect1d(query, passage)
        if not len(common_words):
            return 0, 0, 0
        (_, query), (offset, passage) = _encode_common_span(
            query, common_words, -1
        ), _encode_common_span(passage, common_words, -2)
        cache_key = query.tobytes(), passage.tobytes()
        if cache_key not in self._known:
            self._known[cache_key] = align(query, passage)
        score, start, end = self._known[cache_key]
        return score, offset + start, offset + end


def _encode_common_span(
    words: np.ndarray, common_words: np.ndarray, sentinel: int
) -> tuple[int, np.ndarray]:
    """Return the start offset and encoding of the span from the first common word to the last.

    Each word is encoded as its index in ``common_words``, which must be sorted, or as ``sentinel`` if it is absent.
    """
    indices = np.searchsorted(common_words, words)
    is_common = common_words.take(indices, mode="clip") == words
    first, last = np.flatnonzero(is_common)[[0, -1]].tolist()
    return first, np.where(is_common, indices, sentinel)[first : last + 1].astype(
        np.int32
    )


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return (score, row, column) of the first maximum in the scoring matrix, keeping only one row in memory."""
    row = np.zeros(len(passage) + 1, np.int64)
    gap_penalties = GAP * np.arange(len(passage) + 1)
    best = (0, 0, 0)
    for query_end, word in enumerate(query, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH),
            np.maximum(row[1:] + GAP, 0),
        )
        # The gap penalty is linear, so a cumulative maximum resolves all horizontal gaps in one pass.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), query_end, end)
    return best
