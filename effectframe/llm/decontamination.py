"""Detect benchmark items in training text, including edited or paraphrased copies.

1. A single corpus scan keeps the spaced word trigrams (seeds) that may occur in an item, where they are dense enough.
2. Each item ranks its seeds by frequency and excludes the most frequent, as long as the excluded seeds alone cannot
   reach the match threshold. Boilerplate phrases therefore produce no join matches, while a copy always retains a rare
   seed however often it occurs.
3. Passages are joined to items on the rare seeds, unless too little of the surrounding text can match. A passage is
   scored by Smith-Waterman alignment if its hits on nearby diagonals, plus the common seeds, could reach the threshold.

No step misses a copy whose seed-covered words reach the threshold. The only words not covered by a seed are those
matched singly or in pairs, with two or more edits on both sides. Neither the corpus nor the benchmark has to fit in
memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from effectframe.llm.alignment import MATCH, Aligner
from effectframe.llm.arrays import slice_batches
from effectframe.llm.columns import PassthroughColumns, select_id_and_text, named
from effectframe.llm.seeds import (
    LOW_FREQUENCY_THRESHOLD,
    HITS_SCHEMA,
    ITEM_SEEDS_SCHEMA,
    RARE_SEEDS_SCHEMA,
    PREFILTER_FRACTION,
    LeakRule,
    generate_item_seeds,
    select_rare_seeds,
    find_seed_hits,
    hash_words,
)
from effectframe.operators.joins import Lookup, join_lookups, anti_join
from effectframe.shipping import register_pickle_by_value
from effectframe.storage.scratch import SizedDataFrame, stage, stage_result

register_pickle_by_value(__name__)

# Tasks prefilter seeds with a Bloom filter of the benchmark's seeds. Its size is capped; the join drops false positives.
BITS_PER_SEED = 256
MAX_BITMAP_BITS = 1 << 27

# Approximate total number of item words aligned against a document in one block.
BLOCK_WORDS = 1 << 15

_LEAKS_SCHEMA = (
    "doc_id long, item_id long, start long, end long, score long, n_words long"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SizedDataFrame:
    """Return one row per passage in ``docs`` that copies a ``benchmark`` item (``item_id``, ``text``).

    Each row has ``doc_id``, ``item_id``, ``start`` and ``end`` (zero-based word offsets, end exclusive), the
    alignment's ``net_words``, and ``similarity``, which is ``net_words`` divided by the item's word count.
    Ties between a passage's best-scoring alignments are broken by earliest end in the item, then earliest end in the
    text, then shortest length.

    Null text is treated as empty and matches nothing; all other text is searched in full. Even a one-word item matches
    wherever it appears verbatim, so filter out trivially short items first. Rows with a null ID are dropped, duplicate
    rows count once, and other columns are ignored. If either input is empty, the result is empty.
    """

    def compute_leaks() -> DataFrame:
        texts = select_id_and_text(docs, id_column, text_column)
        distinct_items = select_id_and_text(
            benchmark, "item_id", "text", "item_id"
        ).distinct()
        items = stage(distinct_items.withColumn("item", xxhash64("item_id", "text")))
        seeds = stage(
            items.frame.mapInArrow(
                lambda batches: generate_item_seeds(batches, rule), ITEM_SEEDS_SCHEMA
            ),
            {"whole_words": "collect_set(nullif(whole_words, 0))"},
        )
        bitmap = _build_seed_bitmap(seeds)
        whole_words = list(seeds.totals["whole_words"])
        hits = stage(
            texts.mapInArrow(
                lambda batches: find_seed_hits(batches, bitmap, whole_words, rule),
                HITS_SCHEMA,
            )
        ).frame
        seed_counts = _count_seeds(seeds.frame, hits)
        passages = stage(
            _find_candidate_passages(
                hits,
                seed_counts,
                _select_rare_seeds(items.frame, seeds.frame, seed_counts, rule),
            )
        ).frame

        matches = _split_passages_into_blocks(texts, passages, items).mapInArrow(
            lambda batches: _align_passages(batches, rule), _LEAKS_SCHEMA
        )
        net_words = col("score") / MATCH
        score_cols = net_words.alias("net_words"), (net_words / col("n_words")).alias(
            "similarity"
        )
        return matches.select(
            "doc_id", "item_id", "start", "end", *score_cols
        ).distinct()

    return stage_result(docs.sparkSession, compute_leaks)


def flag_contaminated(
    docs: DataFrame, leaks: SizedDataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids`` and the maximum ``similarity`` (0 if none) to ``docs``.

    All rows are returned; rows with a null ID are never flagged. Existing columns with these names are replaced.
    """
    passthrough = PassthroughColumns(docs, doc_id=named(id_column).cast("long"))
    leaks_by_doc = leaks.frame.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    flagged_df = join_lookups(
        passthrough.frame,
        Lookup(("doc_id",), stage(leaks_by_doc)),
        unique_by=("doc_id",),
    ).withColumns(
        {
            "contaminated": col("item_ids").isNotNull(),
            "item_ids": coalesce("item_ids", array()),
            "similarity": coalesce("similarity", lit(0.0)),
        }
    )
    return passthrough.restore(flagged_df, "contaminated", "item_ids", "similarity")


def drop_contaminated(
    docs: DataFrame, leaks: SizedDataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the rows of ``docs`` that have no leaks, preserving the input columns."""
    passthrough = PassthroughColumns(docs, doc_id=named(id_column).cast("long"))
    return passthrough.restore(anti_join(passthrough.frame, leaks, ["doc_id"]))


def _build_seed_bitmap(seeds: SizedDataFrame) -> np.ndarray:
    n_longs = (
        min(1 << (max(seeds.n_rows, 1) * BITS_PER_SEED).bit_length(), MAX_BITMAP_BITS)
        // 64
    )
    slot = expr(f"shiftright(seed, 12) & {n_longs - 1} AS slot")
    bit_mask = expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    populated_slots = (
        seeds.frame.groupBy(slot).agg(bit_or(bit_mask).alias("bits")).toArrow()
    )
    bitmap = np.zeros(n_longs, np.int64)
    bitmap[populated_slots["slot"].to_numpy()] = populated_slots["bits"].to_numpy()
    return bitmap


def _count_seeds(seeds: DataFrame, hits: DataFrame) -> Lookup:
    """Compute each seed's corpus frequency, benchmark frequency, and the minimum ``reach`` required of its hits.

    Seeds that are frequent on both sides would cause a large many-to-many join, so their threshold is not relaxed.
    """
    corpus_counts = hits.groupBy("seed").agg(count("*").alias("n_hits"))
    item_counts = seeds.groupBy("seed").agg(
        count("*").alias("n_items"), F.min("least_score").alias("least_score")
    )
    score_fraction = when(
        least("n_hits", "n_items") > LOW_FREQUENCY_THRESHOLD, 1.0
    ).otherwise(PREFILTER_FRACTION)
    seed_counts = item_counts.join(corpus_counts, "seed").withColumn(
        "least_reach", score_fraction * col("least_score")
    )
    return Lookup(("seed",), stage(seed_counts.drop("least_score")))


def _select_rare_seeds(
    items: DataFrame, seeds: DataFrame, seed_counts: Lookup, rule: LeakRule
) -> SizedDataFrame:
    matched_seeds = join_lookups(seeds, seed_counts, spread_by=("item",)).filter(
        "n_hits > 0"
    )
    counts_by_item = matched_seeds.groupBy("item").agg(
        collect_list(struct("seed", "n_hits", "n_items")).alias("counted")
    )
    return stage(
        items.join(counts_by_item, "item").mapInArrow(
            lambda batches: select_rare_seeds(batches, rule), RARE_SEEDS_SCHEMA
        )
    )


def _find_candidate_passages(
    hits: DataFrame, seed_counts: Lookup, rare_seeds: SizedDataFrame
) -> DataFrame:
    """Return the word ranges where an item's seeds hit nearby diagonals, padded on both sides to allow for edits."""
    group_keys = ("doc_id", "item", "n_words", "needed")
    padding = expr("n_words div 2 + 2")
    diagonal_window = Window.partitionBy("doc_id", "item").orderBy("diagonal")
    is_new_passage = when(
        col("diagonal") - lag("diagonal").over(diagonal_window) <= padding, 0
    ).otherwise(1)
    candidate_hits = join_lookups(
        hits, seed_counts, spread_by=("doc_id", "place")
    ).filter("reach >= least_reach")
    return (
        join_lookups(
            candidate_hits, Lookup(("seed",), rare_seeds), spread_by=("doc_id", "place")
        )
        .filter("item IS NOT NULL")
        .groupBy(*group_keys, expr("place - first_place AS diagonal"))
        .agg(bit_or("words").alias("words"), expr("min(place - last_place) AS first"))
        .withColumn("opens", is_new_passage)
        .withColumn("passage", F.sum("opens").over(diagonal_window))
        .groupBy(*group_keys, "passage")
        .agg(
            bit_or("words").alias("words"),
            F.min("first").alias("first"),
            F.max("diagonal").alias("last"),
        )
        .filter("bit_count(words) * ceil(n_words / 64) >= needed")
        .withColumns(
            {
                "start": greatest(col("first") - padding, lit(0)),
                "end": expr("last + n_words") + padding,
            }
        )
        .select("doc_id", "item", "n_words", "start", "end")
    )


def _split_passages_into_blocks(
    texts: DataFrame, passages: DataFrame, items: SizedDataFrame
) -> DataFrame:
    """Return one row per document and block of passages, so a document containing a whole benchmark spans many tasks."""
    block_counts = passages.groupBy("doc_id").agg(
        ceil(F.sum("n_words") / BLOCK_WORDS).alias("n_blocks")
    )
    block_count_lookup = Lookup(("doc_id",), stage(block_counts))
    passages_with_items = join_lookups(
        passages,
        block_count_lookup,
        Lookup(("item",), items),
        spread_by=("doc_id", "item", "start"),
    )
    blocks = passages_with_items.groupBy(
        "doc_id", pmod(xxhash64("item", "start"), "n_blocks").alias("block")
    ).agg(collect_list(struct("item_id", "text", "start", "end")).alias("passages"))
    candidate_docs = join_lookups(
        texts, block_count_lookup, unique_by=("doc_id",)
    ).filter("n_blocks > 0")
    return candidate_docs.withColumn(
        "block", expr("explode(sequence(0, n_blocks - 1))")
    ).join(blocks, ["doc_id", "block"])


def _align_passages(
    batches: Iterator[pa.RecordBatch], rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        passages = batch["passages"].flatten()
        row_indices = pc.list_parent_indices(batch["passages"])
        words, offsets = hash_words(batch["text"])
        item_words, item_offsets = hash_words(passages.field("text"))
        spans = zip(
            row_indices.to_pylist(),
            passages.field("start").to_pylist(),
            passages.field("end").to_pylist(),
            strict=True,
        )
        alignments, aligner = [], Aligner()
        for item, (row, span_start, span_end) in zip(
            np.split(item_words, item_offsets[1:-1]), spans, strict=True
        ):
            score, start, end = aligner.align(
                item, words[offsets[row] : offsets[row + 1]][span_start:span_end]
            )
            alignments.append((span_start + start, span_start + end, score, len(item)))
        columns = [
            batch["doc_id"].take(row_indices),
            passages.field("item_id"),
            *np.array(alignments, np.int64).T,
        ]
        aligned_batch = pa.record_batch(
            columns, ["doc_id", "item_id", "start", "end", "score", "n_words"]
        )
        yield aligned_batch.filter(
            [score >= rule.least_score(n_words) for _, _, score, n_words in alignments]
        )
