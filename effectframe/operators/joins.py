"""Left joins from a large, skewed table to lookup tables. All joins are null-safe."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cache
from weakref import WeakKeyDictionary

from pyspark import SparkContext, StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from effectframe.functions.sql_text import quoted
from effectframe.storage.scratch import (
    ROW_OVERHEAD_BYTES,
    SizedDataFrame,
    create_literal_df,
    stage,
)

# Unless overridden by this setting, a broadcast table may use 1/32 of the smallest heap, up to 256 MiB.
BROADCAST_CONF_KEY = "spark.effectframe.broadcastBytes"
BROADCAST_HEAP_FRACTION = 1 / 32
MAX_BROADCAST_BYTES = 256 << 20

# Hot keys are detected from a sample. The sample affects only partitioning, never the join result.
HOT_KEY_SAMPLE_FRACTION = 0.01
SLICES_PER_PARTITION = 4

# A lookup table with this many times more rows than the left side is prefiltered before it is shuffled.
PREFILTER_RATIO = 20

# Approximate per-task limits for a shuffled hash join: build-side bytes held and probe-side rows read.
HASHED_BYTES_PER_TASK = 32 << 20
ROWS_PER_TASK = 1 << 22

_ROW_ID_METADATA_KEY = "effectframe.row_id"

Keys = tuple[str, ...]


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size and its join keys. Its non-key columns are added to the matching rows.

    ``picks`` are aliased SQL expressions over the joined row. If given, they replace the table's non-key columns right
    after the join, so that only the required data enters the next shuffle.
    """

    keys: Keys
    table: SizedDataFrame
    picks: tuple[str, ...] = ()

    def picked(self, joined_df: DataFrame) -> DataFrame:
        if not self.picks:
            return joined_df
        return joined_df.selectExpr("*", *self.picks).drop(
            *set(self.table.frame.columns).difference(self.keys)
        )


@dataclass(frozen=True)
class _KeySkewProfile:
    """Sample-based estimates of the row count and the number of salts needed for each hot key."""

    n_rows: float
    salts_by_hash: dict[int, int]


# Iterative fits join the same DataFrame repeatedly, so cache its skew profiles to sample it only once.
_profiles: WeakKeyDictionary[DataFrame, dict[Keys, _KeySkewProfile]] = (
    WeakKeyDictionary()
)


@cache
def _min_heap_bytes(context: SparkContext) -> int:
    conf_keys = ["spark.driver.memory"] + (
        [] if context._jsc.isLocal() else ["spark.executor.memory"]
    )
    return min(
        context._jsc.getConf().getSizeAsBytes(conf_key, "1g") for conf_key in conf_keys
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size in bytes to broadcast, or -1 if the session has disabled broadcasts."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    configured = spark.conf.get(BROADCAST_CONF_KEY, None)
    return int(
        configured
        or min(
            _min_heap_bytes(spark.sparkContext) * BROADCAST_HEAP_FRACTION,
            MAX_BROADCAST_BYTES,
        )
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def mark_no_broadcast(table: SizedDataFrame) -> SizedDataFrame:
    """Disable broadcasting for a table that is about as large as the left side, where it would save nothing."""
    return replace(table, frame=table.frame.hint("merge"), n_bytes=sys.maxsize)


def mark_row_id(rows: DataFrame, column: str) -> DataFrame:
    """Mark ``column`` as the unique row id. The column metadata survives projections, joins and staging."""
    id_col = col(quoted(column)).alias(column, metadata={_ROW_ID_METADATA_KEY: True})
    return rows.select(
        *(id_col if name == column else quoted(name) for name in rows.columns)
    )


def row_id_columns(rows: DataFrame) -> Keys:
    return tuple(
        field.name for field in rows.schema if _ROW_ID_METADATA_KEY in field.metadata
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Null-safe equi-join on ``keys``, which both sides must have. Only the left side's key columns are kept."""
    aliases = {key: f"_right_key_{position}" for position, key in enumerate(keys)}
    key_pairs = [(quoted(key), alias) for key, alias in aliases.items()]
    if len(keys) == 1 and isinstance(right.schema[keys[0]].dataType, IntegralType):
        # `<=>` adds a second join key for the null flag, which rules out Spark's faster single-integer hash table.
        ((lhs, rhs),) = key_pairs
        condition = f"coalesce({lhs}, 0) = coalesce({rhs}, 0) AND int({lhs} IS NULL) + int({rhs} IS NULL) != 1"
    else:
        condition = " AND ".join(f"{lhs} <=> {rhs}" for lhs, rhs in key_pairs)
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def semi_join(
    table: DataFrame, right: SizedDataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` that match the distinct keys in ``right``, which is broadcast if small enough."""
    return null_safe_join(table, _select_join_keys(right, keys), keys, "left_semi")


def anti_join(
    table: DataFrame, right: SizedDataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` with no matching key in ``right``: the complement of ``semi_join``."""
    return null_safe_join(table, _select_join_keys(right, keys), keys, "left_anti")


def _select_join_keys(table: SizedDataFrame, keys: Sequence[str]) -> DataFrame:
    keys_df = table.frame.select(*map(quoted, keys))
    return (
        broadcast(keys_df)
        if table.n_bytes <= broadcast_limit(keys_df.sparkSession)
        else keys_df
    )


def join_lookups(
    rows: DataFrame,
    *lookups: Lookup,
    only: Column | None = None,
    reused: bool = False,
    unique_by: Keys = (),
    spread_by: Keys = (),
    listed_once: bool = False,
) -> DataFrame:
    """Left-join ``rows`` to each lookup table, without sending all rows of a hot key to a single task.

    Tables whose measured size is within ``broadcast_limit`` are broadcast. Larger ones are joined with one shuffle per
    join key, salting its hot values. A table may be keyed by a column that another lookup adds.

    Tables that join one-to-one (see ``unique_by`` and ``listed_once``) are broadcast only if their combined size fits
    ``HASHED_BYTES_PER_TASK``. Each of their rows matches at most once, so no task needs to hold them all.

    :param only: predicate for the rows that need the values. Others skip any shuffle; their added columns may be null.
    :param reused: whether the result will be read more than once. If so, a shuffled result is staged.
    :param unique_by: keys on which ``rows`` is known to be unique, so that none of their values can be hot.
    :param spread_by: columns, such as a row id, from which the salt for a hot key is derived. Defaults to
        ``unique_by``, then a column marked by ``mark_row_id``, then each row's position in its source file.
    :param listed_once: whether every lookup table has unique keys. Each partition of a large table then fits in a hash
        table, so a shuffled hash join is used and the rows need no sorting.
    """
    if not lookups:
        return rows
    limit = broadcast_limit(rows.sparkSession)
    deduplicated = list(dict.fromkeys(lookups))
    ready = [
        lookup for lookup in deduplicated if set(lookup.keys) <= set(rows.columns)
    ] or deduplicated
    deferred = [lookup for lookup in deduplicated if lookup not in ready]

    one_to_one = [
        lookup for lookup in ready if listed_once and lookup.keys == unique_by
    ]
    over_budget = (
        sum(lookup.table.n_bytes for lookup in one_to_one) > HASHED_BYTES_PER_TASK
    )
    large = [
        lookup
        for lookup in ready
        if lookup.table.n_bytes > limit or (over_budget and lookup in one_to_one)
    ]
    if large:
        predicate = None if only is None else only.eqNullSafe(True)
        probe_df = rows if predicate is None else rows.filter(predicate)
        joined_df = _shuffle_joins(probe_df, large, unique_by, spread_by, listed_once)
        if reused:
            joined_df = stage(joined_df).frame
        rows = (
            joined_df
            if predicate is None
            else joined_df.unionByName(
                rows.filter(~predicate), allowMissingColumns=True
            )
        )
    for lookup in ready:
        if lookup not in large:
            rows = lookup.picked(
                null_safe_join(rows, broadcast(lookup.table.frame), lookup.keys, "left")
            )
    return join_lookups(
        rows,
        *deferred,
        only=only,
        reused=reused,
        unique_by=unique_by,
        spread_by=spread_by,
        listed_once=listed_once,
    )


def join_stream_lookups(
    stream: DataFrame,
    stored: DataFrame,
    lookups: Sequence[Lookup],
    spread_by: Keys,
    kept: ExitStack | None = None,
) -> DataFrame:
    """Streaming ``join_lookups``. A stream cannot be sampled, so hot keys come from representative ``stored`` rows.

    Lookup tables must have few rows per key, because each task holds its partition of a large one in a hash table.

    :param kept: the shuffled lookup tables are persisted on executor disks until this stack closes. Without it, every
        micro-batch shuffles them again.
    """
    limit = broadcast_limit(stream.sparkSession)
    key_sets = dict.fromkeys(lookup.keys for lookup in lookups)
    derived_keys = {key for keys in key_sets for key in keys}.difference(stored.columns)
    for keys in key_sets:
        group = [lookup for lookup in dict.fromkeys(lookups) if lookup.keys == keys]
        if large := [lookup for lookup in group if lookup.table.n_bytes > limit]:
            salts = _profile_key_skew(stored, [keys])[keys].salts_by_hash
            salted_df = _with_salt(
                with_stable_position(stream, spread_by), keys, salts, "_salt"
            )
            stream = _salted_joins(
                salted_df,
                large,
                salts,
                "_salt",
                _num_hash_join_tasks(large, math.inf),
                kept,
            )
        stream = join_lookups(
            stream, *(lookup for lookup in group if lookup not in large)
        )
        key_providers = (
            lookup
            for lookup in group
            if derived_keys.intersection(lookup.table.frame.columns)
        )
        stored = join_lookups(
            stored, *key_providers, spread_by=spread_by, listed_once=True
        )
    return stream.drop("_position")


def _shuffle_joins(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    unique_by: Keys,
    spread_by: Keys,
    listed_once: bool,
) -> DataFrame:
    key_sets = list(dict.fromkeys(lookup.keys for lookup in lookups))
    if listed_once:
        # Columns added by the last join are never shuffled, so the key with the most tables goes last.
        key_sets.sort(key=lambda keys: sum(lookup.keys == keys for lookup in lookups))
    joined_df = with_stable_position(
        rows, spread_by or unique_by or row_id_columns(rows)
    )
    profiles = _profiles.setdefault(rows, {})
    if unprofiled := [
        keys for keys in key_sets if keys not in profiles and keys != unique_by
    ]:
        profiles.update(_profile_key_skew(joined_df, unprofiled))

    limit = broadcast_limit(rows.sparkSession)
    base_df = joined_df
    steps = [
        (keys, profiles.get(keys, _KeySkewProfile(math.inf, {})), f"_salt{n}")
        for n, keys in enumerate(key_sets)
    ]
    # Add all salts before shuffling: they are mostly 0 and compress well, unlike the position they are derived from.
    for keys, profile, salt in steps:
        joined_df = _with_salt(joined_df, keys, profile.salts_by_hash, salt)
    for keys, profile, salt in steps:
        group, n_rows = [
            lookup for lookup in lookups if lookup.keys == keys
        ], profile.n_rows
        if n_rows * ROW_OVERHEAD_BYTES < limit and all(
            n_rows * PREFILTER_RATIO < lookup.table.n_rows for lookup in group
        ):
            probe_keys = stage(base_df.select(*map(quoted, keys)).distinct())
            group = [
                replace(
                    t,
                    table=t.table.as_frame(semi_join(t.table.frame, probe_keys, keys)),
                )
                for t in group
            ]
        n_tasks = _num_hash_join_tasks(group, n_rows) if listed_once else None
        joined_df = _salted_joins(
            joined_df, group, profile.salts_by_hash, salt, n_tasks
        )
    return joined_df.drop("_position")


def with_stable_position(rows: DataFrame, id_cols: Keys) -> DataFrame:
    """Add ``_position``, a per-row hash that is deterministic across task retries, regardless of row order."""
    if id_cols:
        return rows.withColumn("_position", xxhash64(*map(quoted, id_cols)))

    def with_file_position(stored: DataFrame) -> DataFrame:
        metadata = stored.metadataColumn("_metadata")
        return stored.withColumn(
            "_position", xxhash64(metadata["file_path"], metadata["row_index"])
        )

    try:
        return with_file_position(rows)
    except AnalysisException:
        # No Parquet file metadata is available for these rows, so stage them first.
        return with_file_position(stage(rows).frame)


def _with_salt(
    side: DataFrame,
    keys: Keys,
    salts: dict[int, int],
    name: str,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Salt the hot keys of ``side``. If it is the lookup table for ``rows``, replicate its hot rows once per salt."""
    if not salts:
        return side
    hot_keys_df = broadcast(
        create_literal_df(
            side.sparkSession, salts.items(), "_hot_key long, _n_salts long"
        )
    )
    is_hot = _key_hash(keys, (side if rows is None else rows).schema) == col("_hot_key")
    n_salts = coalesce("_n_salts", lit(1))
    salt = (
        pmod(xxhash64("_position"), n_salts)
        if rows is None
        else explode(sequence(lit(0), n_salts - 1))
    )
    return (
        side.join(hot_keys_df, is_hot, "left")
        .withColumn(name, salt)
        .drop(*hot_keys_df.columns)
    )


def _salted_joins(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    salts: dict[int, int],
    salt: str,
    n_tasks: int | None = None,
    kept: ExitStack | None = None,
) -> DataFrame:
    """Join lookups with the same keys to ``rows``, which must already be salted, shuffling ``rows`` only once.

    :param n_tasks: use a shuffled hash join with this many tasks. By default Spark picks the strategy and task count.
    :param kept: persist the partitioned lookup tables until this stack closes.
    """
    keys = (*lookups[0].keys, *([salt] if salts else []))
    tables = [
        _with_salt(lookup.table.frame, lookup.keys, salts, salt, rows)
        for lookup in lookups
    ]
    if n_tasks:
        rows, *tables = [
            side.repartition(n_tasks, _key_hash(keys, rows.schema))
            for side in (rows, *tables)
        ]
    for lookup, table in zip(lookups, tables, strict=True):
        if kept is not None:
            kept.callback(table.persist(StorageLevel.DISK_ONLY).unpersist)
        rows = lookup.picked(
            _hash_join(rows, table, keys)
            if n_tasks
            else null_safe_join(rows, table, keys, "left")
        )
    return rows.drop(salt)


def _num_hash_join_tasks(lookups: Sequence[Lookup], n_rows: float) -> int:
    """Return a task count that bounds per-task memory as the input grows. ``n_rows`` is infinite if unknown."""
    by_bytes = sum(lookup.table.n_bytes for lookup in lookups) / HASHED_BYTES_PER_TASK
    by_rows = n_rows / ROWS_PER_TASK if n_rows < math.inf else 0
    return math.ceil(
        max(shuffle_partitions(lookups[0].table.frame.sparkSession), by_bytes, by_rows)
    )


def _hash_join(rows: DataFrame, table: DataFrame, keys: Keys) -> DataFrame:
    """Left-join two DataFrames that are co-partitioned by ``_key_hash``.

    The hash is the only equi-join key that Spark can extract from the condition, so it does not shuffle them again.
    """
    aliases = {key: f"_right_key_{position}" for position, key in enumerate(keys)}
    right_hash = xxhash64(
        *(
            col(alias).try_cast(rows.schema[key].dataType)
            for key, alias in aliases.items()
        )
    )
    key_matches = (
        f"coalesce({quoted(a)} = {b}, {quoted(a)} IS NULL AND {b} IS NULL)"
        for a, b in aliases.items()
    )
    condition = (_key_hash(keys, rows.schema) == right_hash) & expr(
        " AND ".join(key_matches)
    )
    return rows.join(
        table.withColumnsRenamed(aliases).hint("shuffle_hash"), condition, "left"
    ).drop(*aliases.values())


def _key_hash(keys: Keys, schema: StructType) -> Column:
    """Hash the keys after casting them to ``schema``, so hashes match even if one table uses a wider type."""
    return xxhash64(*(col(quoted(key)).try_cast(schema[key].dataType) for key in keys))


def _profile_key_skew(
    rows: DataFrame, key_sets: Sequence[Keys]
) -> dict[Keys, _KeySkewProfile]:
    """Sample for hot keys: values that exceed one slice of a shuffle partition. The slice count bounds their number."""
    n_slices = SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    hashes = array(*(_key_hash(keys, rows.schema) for keys in key_sets))
    sample = rows.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).select(
        posexplode(hashes).alias("position", "key_hash")
    )
    counts = stage(
        sample.groupBy("position", "key_hash").count(),
        {"total": "sum(count)", "most": "max(count)"},
    )
    n_sampled = (counts.totals["total"] or 0) / len(key_sets)
    slice_size = max(n_sampled / n_slices, 1)
    salts: dict[Keys, dict[int, int]] = {keys: {} for keys in key_sets}
    if (counts.totals["most"] or 0) > slice_size:
        for position, key_hash, count in counts.frame.filter(
            col("count") > slice_size
        ).collect():
            salts[key_sets[position]][key_hash] = math.ceil(count / slice_size)
    counts.release()
    return {
        keys: _KeySkewProfile(n_sampled / HOT_KEY_SAMPLE_FRACTION, salts[keys])
        for keys in key_sets
    }
