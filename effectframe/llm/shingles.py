"""Task-level operations on word shingle sets: segmentation, signatures and exact intersection sizes.

Shingles are hash-partitioned into segments, and the segment count depends on the size band. A pair of sets belongs to
the band of the smaller set, so each set is segmented for its own band and for every lower band that could hold a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from effectframe.llm.arrays import (
    GOLDEN,
    WordSplitter,
    counts_to_offsets,
    mix64,
    rows_as_binary,
    expand_run_lengths,
    slice_batches,
    window_hashes,
)
from effectframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum set size in each band.
BAND_UPPER_BOUNDS = np.ceil(4 * 1.6 ** np.arange(44)).astype(np.int64)

# Use more segments than the pigeonhole principle requires, so that a set can skip its most frequent subsets.
SEGMENT_COUNT_FACTOR = 1.2
EXTRA_SEGMENTS = 4

MAX_MATRIX_CELLS = 4 << 20

_WHITESPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words yields a single
    shingle. A text with no words yields none and never matches.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"A shingle needs a word and the percentage is from 1 to 100, unlike in {self}."
            )


class ShingleSets:
    """The hashed shingle sets of a batch, with one placement per (set, band) pair.

    A placement's ``reach`` is the maximum size of the symmetric difference between its set and a match in that band.
    """

    def __init__(self, batch: pa.RecordBatch, similarity: SimilarityConfig):
        words = _words(batch["text"])
        padded, starts, counts = _shingle_layout(
            words.hashes(), words.counts, similarity.width
        )
        hashes = window_hashes(padded, similarity.width)[starts]
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        self.hashes = hashes[is_first[:-1]]
        self.bounds = counts_to_offsets(is_first)[offsets]
        self.doc_ids, self.sizes = batch["doc_id"].to_numpy(), np.diff(self.bounds)

        percent = similarity.percent
        distance_percent = 100 - similarity.percent
        own_band, min_band = np.searchsorted(
            BAND_UPPER_BOUNDS, [self.sizes, -(-self.sizes * percent // 100)]
        )
        self.n_bands = np.where(self.sizes > 0, own_band - min_band + 1, 0)
        self.row, band_offset = expand_run_lengths(self.n_bands)
        self.band = own_band[self.row] - band_offset
        size = self.sizes[self.row]
        upper_bound = BAND_UPPER_BOUNDS[self.band]
        self.reach = np.where(
            band_offset == 0,
            distance_percent * size // percent,
            distance_percent * (size + upper_bound) // (100 + percent),
        )
        self.n_segments = (
            np.ceil(
                SEGMENT_COUNT_FACTOR * distance_percent * upper_bound / percent
            ).astype(np.int64)
            + EXTRA_SEGMENTS
        )


class Segments:
    """The segments of every placement. Signatures are sums of hashes, so a member can be removed by subtraction."""

    def __init__(self, sets: ShingleSets):
        placement_idx, member_idx = expand_run_lengths(sets.sizes[sets.row])
        self.members = sets.hashes[sets.bounds[sets.row][placement_idx] + member_idx]
        local_segment_idx = (
            (self.members >> 33).view(np.int64) * sets.n_segments[placement_idx]
        ) >> 31
        self.segment_of_member = (
            counts_to_offsets(sets.n_segments)[placement_idx] + local_segment_idx
        )
        self.placement, self.number = expand_run_lengths(sets.n_segments)
        self.sizes = np.bincount(self.segment_of_member, minlength=len(self.number))
        hash_sums = np.diff(
            np.append(np.uint64(0), np.cumsum(self.members))[
                counts_to_offsets(self.sizes)
            ]
        )
        segment_keys = self.number * len(BAND_UPPER_BOUNDS) + sets.band[self.placement]
        self.signatures = hash_sums + mix64(segment_keys.view(np.uint64) + GOLDEN)

    def deletions(self) -> np.ndarray:
        """Return, for each member, the signature of its segment with that member removed."""
        return self.signatures[self.segment_of_member] - self.members


SETS_SCHEMA = "doc_id long, n_shingles long, digest binary, n_segments long, bands array<long>, reaches array<long>"
LINKS_SCHEMA = "a long, b long, n_common long, n_union long"


def summarize_shingle_sets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each text's shingle set size, 128-bit digest, segment count, bands and per-band ``reach``."""
    for batch in slice_batches(batches):
        sets = ShingleSets(batch, similarity)
        digests = [
            xxhash.xxh3_128_digest(sets.hashes[start:end].tobytes())
            for start, end in pairwise(sets.bounds)
        ]
        list_columns = [
            pa.ListArray.from_arrays(counts_to_offsets(sets.n_bands), values)
            for values in (sets.band, sets.reach)
        ]
        n_segments = np.diff(
            counts_to_offsets(sets.n_segments)[counts_to_offsets(sets.n_bands)]
        )
        column_names = [
            "doc_id",
            "n_shingles",
            "digest",
            "n_segments",
            "bands",
            "reaches",
        ]
        yield pa.record_batch(
            [sets.doc_ids, sets.sizes, digests, n_segments, *list_columns], column_names
        )


def verified_links(
    tile: pa.Table, similarity: SimilarityConfig, every_link: bool
) -> pa.Table:
    """Return the matching pairs ``a < b`` between a tile's ``on_left`` texts and its remaining texts.

    If ``every_link`` is false, return only enough pairs to preserve the connected components. Shingles are compared by
    their words rather than by hash.
    """
    doc_ids = tile["doc_id"].to_numpy()
    on_left = tile["on_left"].to_numpy()
    left = np.flatnonzero(on_left)
    right = np.flatnonzero(~on_left)
    sizes, intersection = _compute_intersection_sizes(
        tile["text"].combine_chunks(), left, right, similarity.width
    )
    union = sizes[left, None] + sizes[right] - intersection
    is_match = 100 * intersection >= similarity.percent * union
    rows, columns = np.nonzero(is_match) if every_link else _spanning_forest(is_match)
    left_ids = doc_ids[left[rows]]
    right_ids = doc_ids[right[columns]]
    endpoints = {
        "a": np.minimum(left_ids, right_ids),
        "b": np.maximum(left_ids, right_ids),
    }
    return pa.table(
        {
            **endpoints,
            "n_common": intersection[rows, columns],
            "n_union": union[rows, columns],
        }
    ).filter(left_ids != right_ids)


def _words(texts: pa.Array) -> WordSplitter:
    return WordSplitter(pc.ascii_lower(texts), _WHITESPACE)


def _shingle_layout(
    words: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words (short texts zero-padded to one shingle), shingle start offsets and per-text shingle counts."""
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    n_shingles = np.maximum(counts + padding - width + 1, 0)
    skipped = counts_to_offsets(counts + padding - n_shingles)[:-1]
    starts = np.arange(n_shingles.sum()) + np.repeat(skipped, n_shingles)
    return (
        np.insert(words, np.repeat(np.cumsum(counts), padding), 0),
        starts,
        n_shingles,
    )


def _compute_intersection_sizes(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's set size and the left-by-right intersection sizes, by multiplying membership matrices."""
    words, n_texts = _words(texts), len(texts)
    padded, starts, counts = _shingle_layout(words.numbers(), words.counts, width)
    shingle_ids = (
        rows_as_binary(padded[starts[:, None] + np.arange(width)])
        .dictionary_encode()
        .indices.to_numpy()
    )
    pair_keys = np.sort(
        shingle_ids.astype(np.int64) * n_texts + np.repeat(np.arange(n_texts), counts)
    )
    shingle_idx, text_idx = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], n_texts
    )
    sizes = np.bincount(text_idx, minlength=n_texts)
    doc_freq = np.bincount(shingle_idx)

    is_shared = doc_freq[shingle_idx] > 1
    column_idx = np.cumsum(doc_freq > 1)[shingle_idx[is_shared]] - 1
    text_idx = text_idx[is_shared]
    n_columns = np.count_nonzero(doc_freq > 1)
    chunk_size = max(MAX_MATRIX_CELLS // n_texts, 1)
    intersection = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(column_idx, [start, start + chunk_size]))
        membership = np.zeros((n_texts, min(chunk_size, n_columns - start)), np.float32)
        membership[text_idx[chunk], column_idx[chunk] - start] = 1
        intersection += (membership[left] @ membership[right].T).astype(np.int64)
    return sizes, intersection


def _spanning_forest(adjacency: np.ndarray) -> np.ndarray:
    """Return the row and column indices of the edges in a spanning forest of a bipartite graph."""
    neighbours = (adjacency, adjacency.T)
    unvisited = (adjacency.any(axis=1), adjacency.any(axis=0))
    edges = []
    for root in np.flatnonzero(unvisited[0]).tolist():
        stack = [(0, root)] if unvisited[0][root] else []
        unvisited[0][root] = False
        while stack:
            side, node = stack.pop()
            for neighbour in np.flatnonzero(
                neighbours[side][node] & unvisited[1 - side]
            ).tolist():
                unvisited[1 - side][neighbour] = False
                stack.append((1 - side, neighbour))
                edges.append((neighbour, node) if side else (node, neighbour))
    return np.array(edges, np.intp).reshape(-1, 2).T
