"""Mix sources by target weight into shuffled shards that meet each source's word quota exactly.

1. Each source gets a target proportional to its weight, capped at a number of epochs. The excess is redistributed.
2. A source's documents are shuffled, concatenated and split into blocks. Its quota is filled by drawing blocks without
   replacement, using a new permutation per epoch, so no block repeats until all have been drawn.
3. A multivariate hypergeometric splitting tree assigns disjoint ranges of each source's draws to the shards.
4. The draws are shuffled within each shard.

The shards resemble slices of a global shuffle without performing one. Only sizes are shuffled until ``write_mix``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    inline,
    least,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from effectframe.functions.features import with_columns_computed_once, is_finite
from effectframe.llm.arrays import WordSplitter, slice_batches
from effectframe.llm.columns import named, text_or_empty
from effectframe.llm.numbering import offsets_in_groups, deterministic_uniform
from effectframe.llm.splitting_tree import NODES_SCHEMA, permute, split_node
from effectframe.operators.joins import Lookup, join_lookups, shuffle_partitions
from effectframe.operators.ranking import explode_range, add_global_row_number
from effectframe.storage.scratch import SizedDataFrame, stage
from effectframe.storage.tables import publish

# Upper bounds on the sources and tree levels that one task splits, regardless of their total numbers.
SOURCES_PER_BUNDLE = 4096
LEVELS_PER_ROUND = 8

_WHITESPACE = b" \t\n\v\f\r"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The budget is ``share`` times the corpus word count, with at most ``ceil(max_epochs)`` uses per word."""

    share: float = 1.0
    max_epochs: float = 4.0
    block_words: int = 1024
    blocks_per_shard: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        in_range = 0 <= self.share < math.inf and 0 <= self.max_epochs < math.inf
        if not in_range or min(self.block_words, self.blocks_per_shard) < 1:
            raise ValueError(
                f"Share and epochs are finite and not negative, and sizes positive, unlike in {self}."
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. All sizes are word counts.

    :param sources: ``source``, ``source_size``, ``weight``, ``target`` and ``quota`` (the target in whole words).
    :param documents: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` (including repeats).
    :param pieces: document spans (``start``, ``length``) and their placement: ``shard``, the block's ``slot`` in the
        shard, and the ``offset`` in the block. ``epoch`` is the number of times the span was sampled before.
    """

    n_shards: int
    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Build a ``weight`` expression for ``mix_sources`` from a mapping, using ``default`` for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(default))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    config: MixConfig = MixConfig(),
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> MixPlan:
    """Plan a mix that is deterministic given the rows, weights and config. Shard sizes differ by at most one block.

    :param weight: an expression over ``source``, ``source_size`` and ``ordinal`` (the source's zero-based index in code
        point order, nulls last). ``F.sqrt("source_size")`` samples at temperature 2. Sources without a positive, finite
        weight are excluded. If the rest cannot fill the budget within ``max_epochs``, the mix is smaller.

    Words are delimited by ASCII whitespace. Null or empty texts are listed with ``taken`` of 0, and long texts span
    multiple blocks. Null is a valid source and id. Duplicate rows are counted and listed separately. Other columns are
    ignored, and an empty table produces an empty mix.
    """
    word_counts_df = _count_words(_texts(docs, id_column, source_column, text_column))
    deduped_df = word_counts_df.groupBy(*word_counts_df.columns).agg(
        count("*").alias("copies")
    )
    unique_docs = stage(deduped_df, {"most_copies": "coalesce(max(copies), 1)"})
    sources = _compute_quotas(unique_docs.frame, weight, config)
    n_draws = sources.totals["n_draws"]
    n_shards = -(-n_draws // config.blocks_per_shard)
    draws_df = _sample_blocks(
        _allocate_draws_to_shards(sources.frame, n_shards, config.seed),
        sources,
        n_shards,
        config,
    )

    source_lookup = Lookup(
        ("source",), sources.project("source", "ordinal", "source_size", "target")
    )
    overlaps_df = _compute_document_overlaps(
        _lay_out(unique_docs, source_lookup, config.seed), draws_df, config.block_words
    )
    doc_columns = ["doc_id", "source", "size", "source_size", "target"]
    usage_df = overlaps_df.groupBy("text_hash", "copy", *doc_columns).agg(
        F.sum("length").alias("taken")
    )
    piece_columns = (
        "shard",
        "slot",
        "offset",
        "doc_id",
        "source",
        "text_hash",
        "first_word",
        "epoch",
        "start",
        "length",
    )
    return MixPlan(
        n_shards,
        sources.frame.select("source", "source_size", "weight", "target", "quota"),
        usage_df.select(*doc_columns, "taken"),
        overlaps_df.filter("length > 0").select(*piece_columns),
    )


def write_mix(
    docs: DataFrame,
    plan: MixPlan,
    path: str,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Publish the pieces with their ``text``, partitioned by shard and in reading order, and return the stored table.

    Whitespace after each word is preserved. Each text is split into words once, regardless of its number of pieces.
    """
    join_keys = ("doc_id", "text_hash")
    span_columns = ["shard", "slot", "offset", "epoch", "start", "length"]
    texts = stage(
        _texts(docs, id_column, source_column, text_column)
        .select(*join_keys, "text")
        .dropDuplicates(list(join_keys))
    )
    spans_df = plan.pieces.groupBy(*join_keys, "source", "first_word").agg(
        collect_list(struct(*span_columns)).alias("cuts")
    )
    words_df = with_columns_computed_once(
        join_lookups(spans_df, Lookup(join_keys, texts), spread_by=("first_word",)),
        words=regexp_extract_all("text", lit(_WORD_PATTERN + _WHITESPACE_PATTERN), 0),
    )

    def with_text(span: Column) -> Column:
        words = F.slice(
            "words", span["start"].cast("int") + 1, span["length"].cast("int")
        )
        return span.withField("text", array_join(words, ""))

    pieces_df = words_df.select(
        "doc_id", "source", inline(transform("cuts", with_text))
    )
    return publish(
        pieces_df.repartition("shard").sortWithinPartitions("shard", "slot", "offset"),
        path,
        ["shard"],
    )


def _texts(
    docs: DataFrame, id_column: str, source_column: str, text_column: str
) -> DataFrame:
    texts_df = docs.select(
        named(id_column), named(source_column), text_or_empty(text_column)
    )
    return texts_df.toDF("doc_id", "source", "text").withColumn(
        "text_hash", xxhash64("text")
    )


def _count_words(texts_df: DataFrame) -> DataFrame:
    """Replace ``text`` with its word count, ``size``. Words are counted on the raw bytes without being materialized."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.drop_columns("text").append_column(
                "size", pa.array(WordSplitter(batch["text"], _WHITESPACE).counts)
            )

    return texts_df.mapInArrow(
        count_batches,
        StructType([*texts_df.drop("text").schema, StructField("size", LongType())]),
    )


def _compute_quotas(df: DataFrame, weight: Column, config: MixConfig) -> SizedDataFrame:
    """Compute each source's target, its ``quota`` in whole words, and the number of block draws needed to fill it."""
    sizes = stage(
        df.groupBy("source").agg(expr("sum(size * copies) AS source_size")),
        {"all": "sum(source_size)"},
    )
    numbered_df = add_global_row_number(
        sizes.frame, [asc_nulls_last("source")], "ordinal"
    ).frame
    valid_weight = when(
        is_finite("weight") & (col("weight") > 0), col("weight")
    ).otherwise(0.0)
    weighted_df = stage(
        numbered_df.withColumn("weight", weight.cast("double")).withColumn(
            "weight", valid_weight
        )
    ).frame

    max_words = col("source_size") * float(config.max_epochs)
    water_level = _solve_water_filling(
        weighted_df.filter("weight > 0"),
        max_words,
        config.share * (sizes.totals["all"] or 0),
    )
    target = when(
        col("weight") > 0, least(col("weight") * water_level, max_words)
    ).otherwise(0.0)
    size = "greatest(source_size, 1)"
    block = config.block_words
    n_draws = f"(quota div {size}) * (({size} + {block - 1}) div {block}) + (quota % {size} + {block - 1}) div {block}"
    quotas_df = weighted_df.withColumns(
        {"target": target, "quota": least(floor(target + 0.5), floor(max_words))}
    )
    return stage(
        quotas_df.withColumn("n_draws", expr(n_draws)),
        {"n_draws": "coalesce(sum(n_draws), 0)"},
    )


def _solve_water_filling(sources_df: DataFrame, most: Column, budget: float) -> float:
    """Find the words per unit of weight that exhaust ``budget`` when each source is capped at ``most`` words."""
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = most <= col("weight") * level
        aggregates = (
            count_if(is_capped),
            F.sum(when(is_capped, most)),
            F.sum(when(~is_capped, col("weight"))),
        )
        n_capped, capped_words, uncapped_weight = sources_df.agg(*aggregates).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return level
        level = max(level, (budget - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _allocate_draws_to_shards(
    sources_df: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Return the leaves of the splitting tree: the range of each source's draws assigned to each shard."""
    active_df = sources_df.filter("n_draws > 0").withColumn(
        "bundle", expr(f"ordinal div {SOURCES_PER_BUNDLE}")
    )
    bundles_df = active_df.groupBy("bundle").agg(F.sum("n_draws").alias("total"))
    ranges_df = bundles_df.withColumn(
        "end", F.sum("total").over(Window.orderBy("bundle"))
    )
    nodes_df = active_df.join(ranges_df, "bundle").selectExpr(
        "`end` - total AS start",
        "`end`",
        "0L AS low",
        f"{n_shards}L AS high",
        "ordinal",
        "0L AS first_draw",
        "n_draws",
        "0L AS first_seat",
    )
    n_levels = LEVELS_PER_ROUND
    n_partitions = shuffle_partitions(sources_df.sparkSession)
    for _ in range(0, max((n_shards - 1).bit_length(), 1), n_levels):
        # Each small node expands into many rows, so fix the partition count to stop AQE from coalescing by size.
        grouped = nodes_df.repartition(n_partitions, "start", "low").groupBy(
            "start", "low"
        )
        nodes_df = stage(
            grouped.applyInArrow(
                lambda node: split_node(node, n_shards, n_levels, seed), NODES_SCHEMA
            )
        ).frame
    return nodes_df.withColumnRenamed("low", "shard").repartition(n_partitions, "shard")


def _sample_blocks(
    allocations_df: DataFrame, sources: SizedDataFrame, n_shards: int, config: MixConfig
) -> DataFrame:
    """Return one row per draw: the source ``block``, the ``n_words`` taken from it, ``epoch``, ``shard`` and ``slot``.

    A source's trailing partial block is drawn last in each epoch, and the final draw is truncated to the quota.
    """

    @arrow_udf("long")
    def permute_udf(indices: pa.Array, sizes: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array(permute(indices.to_numpy(), sizes.to_numpy(), keys.to_numpy()))

    block_size = config.block_words
    seed = lit(config.seed)
    draws_per_shard, remainder = divmod(sources.totals["n_draws"], max(n_shards, 1))
    per_epoch = f"((source_size + {block_size - 1}) div {block_size})"
    quota_lookup = Lookup(
        ("ordinal",), sources.project("ordinal", "source_size", "quota")
    )
    draws_df = (
        join_lookups(allocations_df, quota_lookup, spread_by=("shard",))
        .withColumn("k", expr("explode(sequence(0, n_draws - 1))"))
        .selectExpr(
            "*",
            f"(first_draw + k) div {per_epoch} AS epoch",
            f"(first_draw + k) % {per_epoch} AS turn",
        )
    )
    block_index = permute_udf(
        "turn",
        expr(f"source_size div {block_size}"),
        xxhash64(seed, "ordinal", "epoch"),
    )
    slot = permute_udf(
        expr("first_seat + k"),
        expr(f"{draws_per_shard}L + int(shard < {remainder})"),
        xxhash64(seed, "shard"),
    )
    n_words = expr(
        f"least({block_size}, least(source_size, quota - epoch * source_size) - turn * {block_size}) AS n_words"
    )
    return draws_df.select(
        "ordinal",
        block_index.alias("block"),
        n_words,
        "epoch",
        "shard",
        slot.alias("slot"),
    )


def _lay_out(
    unique_docs: SizedDataFrame, source_lookup: Lookup, seed: int
) -> DataFrame:
    """Add ``first_word``, each document's word offset in its shuffled source. Duplicate rows stay adjacent."""
    runs_df = join_lookups(
        unique_docs.frame, source_lookup, spread_by=("doc_id", "text_hash")
    ).withColumns(
        {
            "draw": deterministic_uniform(seed, "doc_id", "text_hash"),
            "run": col("size") * col("copies"),
            "one": lit(1),
        }
    )
    offsets_df = offsets_in_groups(
        stage(runs_df).frame, "ordinal", "draw", ["doc_id", "text_hash"], col("run")
    )
    copies_df = explode_range(
        offsets_df, "one", "copies", "copy", longest=unique_docs.totals["most_copies"]
    )
    return copies_df.withColumn("first_word", expr("offset + (copy - 1) * size")).drop(
        "draw", "run", "offset"
    )


def _compute_document_overlaps(
    layout_df: DataFrame, draws_df: DataFrame, block_size: int
) -> DataFrame:
    """Compute the overlap of each draw with each document in its block. Unsampled blocks get a ``length`` of 0.

    Empty documents are salted with a negative block number, which matches no draw and avoids skew in the join.
    """
    block_range = f"sequence(first_word div {block_size}, (first_word + size - 1) div {block_size})"
    blocks = expr(
        f"explode(if(size > 0, {block_range}, array(~shiftrightunsigned(xxhash64(doc_id, copy), 32))))"
    )
    joined_df = layout_df.withColumn("block", blocks).join(
        draws_df, ["ordinal", "block"], "left"
    )
    start = f"greatest(first_word, block * {block_size})"
    end = f"least(first_word + size, block * {block_size} + coalesce(n_words, 0))"
    span_exprs = (
        f"{start} - first_word AS start",
        f"greatest({end} - {start}, 0) AS length",
    )
    return joined_df.selectExpr(
        "*", *span_exprs, f"{start} % {block_size} AS offset"
    ).drop("ordinal", "block", "n_words")
