"""Executor-side functions that prefilter and index segment subsets and allocate each set's probes by cost.

Records are pre-aggregated by signature before every shuffle, so even a hot key shared by a third of all sets emits only
one record per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from effectframe.llm.arrays import GOLDEN, mix64, expand_run_lengths, slice_batches
from effectframe.llm.parcels import (
    RECORDS_AT_ONCE,
    hash_to_bucket,
    group_by_key,
    pack_records,
    build_records,
    unpack_records,
)
from effectframe.llm.shingles import Segments, ShingleSets, SimilarityConfig
from effectframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SINGLETON_COUNTS_SCHEMA = "doc_id long, band long, n_lone long"
INDEX_SCHEMA = "doc_id long, signature long, side long, probed boolean, standing long"

# Number of leading segments that vote on which set to try first. This affects only processing order, not the result.
VOTING_SEGMENTS = 32

_SUBSET_DTYPE = np.dtype([("signature", "<u8"), ("doc_id", "<i8"), ("band", "i1")])
_SINGLETON_COUNT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("band", "i1"), ("n_lone", "<i4")]
)
_POSTING_LIST_DTYPE = np.dtype(
    [("signature", "<u8"), ("block", "<i4"), ("n_whole", "<u4"), ("n_cut", "<u4")]
)

# Sentinel band value for a subset that occurs under more than one id.
_SHARED_SENTINEL = -1


def segment_subsets(sets: ShingleSets) -> np.ndarray:
    """Return a record for each non-empty segment subset of ``sets``."""
    segments = Segments(sets)
    signatures = segments.signatures[segments.sizes > 0]
    placement = segments.placement[segments.sizes > 0]
    return build_records(
        _SUBSET_DTYPE,
        signatures,
        sets.doc_ids[sets.row][placement],
        sets.band[placement],
    )


def single_shingles(sets: ShingleSets) -> np.ndarray:
    """Return each shingle of ``sets`` as a single-element subset in band 0."""
    return build_records(
        _SUBSET_DTYPE, sets.hashes, np.repeat(sets.doc_ids, sets.sizes), 0
    )


def family_shingles(sets: ShingleSets) -> np.ndarray:
    """For sets keyed by family id, return each shingle twice: unchanged in band 0 and salted with that id in band 1.

    Salted shingles are unique to their family, so the singletons in band 1 are exactly the family's distinct shingles.
    """
    family_ids = np.repeat(sets.doc_ids, sets.sizes)
    salted_hashes = sets.hashes + mix64(family_ids.view(np.uint64) + GOLDEN)
    return np.concatenate(
        [
            single_shingles(sets),
            build_records(_SUBSET_DTYPE, salted_hashes, family_ids, 1),
        ]
    )


def pack_subsets(
    batches: Iterator[pa.RecordBatch],
    extract_subsets: Callable[[ShingleSets], np.ndarray],
    similarity: SimilarityConfig,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Apply ``extract_subsets`` to the texts' shingle sets and yield packed records, bucketed by signature."""

    def flush(pending: list[np.ndarray]) -> list[pa.RecordBatch]:
        subsets = _merge_subsets(np.concatenate(pending))
        return pack_records(
            subsets, hash_to_bucket(subsets["signature"], n_buckets)
        ).to_batches()

    pending = []
    for batch in slice_batches(batches):
        pending.append(extract_subsets(ShingleSets(batch, similarity)))
        if sum(map(len, pending)) >= RECORDS_AT_ONCE:
            yield from flush(pending)
            pending = []
    if pending:
        yield from flush(pending)


def count_singleton_subsets(parcels: pa.Table, n_buckets: int) -> pa.Table:
    """Count the subsets in this bucket that are unique to each set, and return packed counts bucketed by id."""
    subsets = _merge_subsets(unpack_records(parcels, _SUBSET_DTYPE))
    is_singleton = subsets["band"] != _SHARED_SENTINEL
    counts = _sum_singleton_counts(
        subsets["doc_id"][is_singleton],
        subsets["band"][is_singleton],
        np.ones(np.count_nonzero(is_singleton), np.int64),
    )
    doc_ids, bands, n_singletons = (column.to_numpy() for column in counts.columns)
    return pack_records(
        build_records(_SINGLETON_COUNT_DTYPE, doc_ids, bands, n_singletons),
        hash_to_bucket(mix64(doc_ids.view(np.uint64)), n_buckets),
    )


def lone_totals(parcels: pa.Table) -> pa.Table:
    counts = unpack_records(parcels, _SINGLETON_COUNT_DTYPE)
    return _sum_singleton_counts(
        *(counts[name].astype(np.int64) for name in _SINGLETON_COUNT_DTYPE.names)
    )


def count_posting_list_entries(
    block: pa.Table, similarity: SimilarityConfig, n_buckets: int
) -> pa.Table:
    """Return packed per-signature counts of a block's full subsets and their deletion variants (one shingle removed)."""
    batch_segments = [
        Segments(ShingleSets(batch, similarity))
        for batch in slice_batches(block.to_batches())
    ]
    full_signatures = np.concatenate(
        [segments.signatures for segments in batch_segments]
    )
    signatures = np.concatenate(
        [full_signatures, *(segments.deletions() for segments in batch_segments)]
    )
    order, group_starts, counts = group_by_key(signatures)
    n_full = np.add.reduceat(order < len(full_signatures), group_starts, dtype=np.int64)
    posting_counts = build_records(
        _POSTING_LIST_DTYPE,
        signatures[order[group_starts]],
        block["block"][0].as_py(),
        n_full,
        counts - n_full,
    )
    return pack_records(
        posting_counts, hash_to_bucket(posting_counts["signature"], n_buckets)
    )


def list_lengths(parcels: pa.Table) -> pa.Table:
    """Return packed global posting list lengths, bucketed by block, for signatures that can yield a candidate pair."""
    posting_counts = unpack_records(parcels, _POSTING_LIST_DTYPE)
    order, group_starts, n_blocks = group_by_key(posting_counts["signature"])
    n_full, n_deletions = (
        np.add.reduceat(posting_counts[name][order], group_starts, dtype=np.int64)
        for name in ("n_whole", "n_cut")
    )
    has_candidates = (n_full > 0) & (n_full + n_deletions > 1)
    global_counts = posting_counts.take(order[np.repeat(has_candidates, n_blocks)])
    for name, totals in (("n_whole", n_full), ("n_cut", n_deletions)):
        global_counts[name] = np.repeat(
            totals[has_candidates].clip(max=2**32 - 1), n_blocks[has_candidates]
        )
    return pack_records(global_counts, global_counts["block"])


def allocate_probes(
    block: pa.Table, parcels: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Return one index row per set in the block and posting list it can be found in, flagging where the set probes.

    Step 1 matches full subsets against full subsets. Step 2 matches full subsets against deletion variants and vice
    versa. A set is indexed in posting list ``signature + side`` and, if ``probed``, looks up ``signature - side``. On
    voting rows, ``standing`` measures how widely the set's voting subsets are shared.
    """
    posting_counts = unpack_records(parcels, _POSTING_LIST_DTYPE)
    posting_counts = np.append(
        posting_counts.take(np.argsort(posting_counts["signature"])),
        np.zeros(1, _POSTING_LIST_DTYPE),
    )
    known_signatures = posting_counts["signature"].copy()
    n_full = posting_counts["n_whole"].astype(int)
    n_deletions = posting_counts["n_cut"].astype(int)

    def lookup(signatures: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(known_signatures[:-1], signatures)
        return np.where(known_signatures[positions] == signatures, positions, -1)

    index_tables = []
    for batch in slice_batches(block.to_batches()):
        sets = ShingleSets(batch, similarity)
        segments = Segments(sets)
        all_segment_ids = np.arange(len(segments.number))
        deletions = segments.deletions()
        full_indices = lookup(segments.signatures)
        subset_hits = n_full[lookup(deletions)]
        exact_hits = np.maximum(n_full[full_indices] - 1, 0)
        superset_hits = n_deletions[full_indices]
        step2_hits = superset_hits + np.bincount(
            segments.segment_of_member, subset_hits, len(all_segment_ids)
        )
        use_step1, use_step2 = _select_cheapest_steps(
            sets, segments, exact_hits, step2_hits
        )

        votes = exact_hits * (
            (segments.sizes > 0) & (segments.number < VOTING_SEGMENTS)
        )
        vote_totals = np.bincount(segments.placement, votes).astype(int)[
            segments.placement
        ] * (votes > 0)
        for side, signatures, hits, segment_ids, probed in (
            (0, segments.signatures, exact_hits, all_segment_ids, use_step1),
            (1, segments.signatures, superset_hits, all_segment_ids, use_step2),
            (-1, deletions, subset_hits, segments.segment_of_member, use_step2),
        ):
            segment_ids = segment_ids[hits > 0]
            columns = {
                "doc_id": sets.doc_ids[sets.row][segments.placement[segment_ids]],
                "signature": signatures[hits > 0].view(np.int64) >> 1,
                "side": np.full(len(segment_ids), side),
                "probed": probed[segment_ids],
                "standing": vote_totals[segment_ids] * (side == 0),
            }
            index_tables.append(pa.table(columns))
    return pa.concat_tables(index_tables)


def _select_cheapest_steps(
    sets: ShingleSets,
    segments: Segments,
    step1_hits: np.ndarray,
    step2_hits: np.ndarray,
) -> np.ndarray:
    """Return masks of whether each segment's steps 1 and 2 are among the ``reach + 1`` cheapest in its placement.

    Step 2 depends on step 1, so its cost includes both. The stable sort breaks ties in favour of step 1.
    """
    order = np.lexsort(
        [
            np.concatenate([step1_hits, step1_hits + step2_hits]),
            np.tile(segments.placement, 2),
        ]
    )
    placement, rank = expand_run_lengths(2 * sets.n_segments)
    is_selected = np.empty(len(order), bool)
    is_selected[order] = rank <= sets.reach[placement]
    return is_selected.reshape(2, -1)


def _merge_subsets(subsets: np.ndarray) -> np.ndarray:
    order, group_starts, counts = group_by_key(subsets["signature"])
    distinct = subsets.take(order[group_starts])
    is_other_doc = subsets["doc_id"][order] != np.repeat(distinct["doc_id"], counts)
    distinct["band"][
        np.logical_or.reduceat(
            is_other_doc | (subsets["band"][order] == _SHARED_SENTINEL), group_starts
        )
    ] = _SHARED_SENTINEL
    return distinct


def _sum_singleton_counts(
    doc_ids: np.ndarray, bands: np.ndarray, counts: np.ndarray
) -> pa.Table:
    grouped = pa.table({"doc_id": doc_ids, "band": bands, "n": counts}).group_by(
        ["doc_id", "band"], False
    )
    return (
        grouped.aggregate([("n", "sum")])
        .rename_columns({"n_sum": "n_lone"})
        .select(list(_SINGLETON_COUNT_DTYPE.names))
    )
