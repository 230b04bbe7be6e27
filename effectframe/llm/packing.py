"""Pack tokenized pieces into as few fixed-size training sequences as possible.

Spark aggregates the pieces into a length histogram, and ``packing_plan`` turns it into packing patterns. Each piece's
sequence is then computed from its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    collect_list,
    concat,
    expr,
    least,
    lit,
    sort_array,
    struct,
)

from effectframe.llm.columns import PassthroughColumns, named
from effectframe.llm.numbering import rank_in_groups, deterministic_uniform
from effectframe.llm.packing_plan import Pattern, plan_packing
from effectframe.storage.scratch import create_local_df, stage_result

_SLOTS_SCHEMA = "slot_length long, first_rank long, n_slots long, first_sequence long, each long, first_offset long"


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id", "piece"),
    length_column: str = "length",
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Pieces of equal length are assigned to slots in order of a seeded hash of their key, so the result does not depend
    on input order or partitioning. Rows with null or duplicate keys each get their own slot. Pieces with a null or
    non-positive length use no space and get nulls; a piece longer than ``capacity`` raises ``ValueError``. Empty input
    produces empty output. Existing columns with the output names are overwritten.
    """
    key = struct(*map(named, key_columns))
    passthrough = PassthroughColumns(
        pieces_df, key=key, length=named(length_column).cast("long")
    )
    staged_df = stage_result(
        pieces_df.sparkSession,
        lambda: passthrough.frame.withColumn(
            "draw", deterministic_uniform(seed, "key")
        ),
    ).frame
    histogram_df = (
        staged_df.filter("length > 0")
        .groupBy(least("length", lit(capacity + 1)))
        .count()
    )
    plan = plan_packing(dict(histogram_df.collect()), capacity)

    # Safe to broadcast: the plan's size is bounded by the capacity and the planner's fixed number of steps.
    slots_df = broadcast(
        create_local_df(pieces_df.sparkSession, _iter_slot_ranges(plan), _SLOTS_SCHEMA)
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < first_rank + n_slots"
    )
    ranked_df = rank_in_groups(staged_df, "length", "draw", ["key"])
    packed_df = ranked_df.join(slots_df, join_condition, "left").withColumns(
        {
            "sequence_id": expr("first_sequence + (rank - first_rank) div each"),
            "offset": expr("first_offset + (rank - first_rank) % each * length"),
        }
    )
    return passthrough.restore(packed_df, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' ``doc_ids``, ``lengths`` and concatenated ``ids``, in offset order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id",
        expr("pieces.doc_id AS doc_ids"),
        expr("pieces.length AS lengths"),
        ids,
    )


def _iter_slot_ranges(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of ranks that fills the slots for each length in each pattern."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            yield length, next_rank[
                length
            ], per_sequence * n_sequences, first_sequence, per_sequence, offset
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
