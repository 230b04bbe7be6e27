"""Sum neighbor values over the edges of a bipartite graph, where each row links two keys such as a user and a movie.

A join plus an aggregation would shuffle every row twice per sum, the second time with all its values. Instead, the rows
are shuffled once into *tiles* (edge partitions of bounded size) and persisted. Each key is hashed to a *home*
partition, whose routing table lists the tiles that contain the key. A value is sent once from its home partition to
each of those tiles, and each tile sends one partial sum per key to that key's home partition.

Tiles are range-partitioned by first key, second key and row position, so a hot key or pair simply spans more tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pmod, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from effectframe.functions.sql_text import quoted
from effectframe.operators.joins import row_id_columns, with_stable_position
from effectframe.shipping import register_pickle_by_value
from effectframe.storage.scratch import stage

register_pickle_by_value(__name__)

# Target rows per tile, reduced if the tile would otherwise hold more than VALUES_PER_TILE values.
TILE_ROWS = 1 << 21
VALUES_PER_TILE = 1 << 25

# Tiles shrink to as few as this many rows so that every core gets one.
MIN_TILE_ROWS = 1 << 16

# A tile is stored in chunks of this many rows.
_CHUNK_ROWS = 1 << 15

# A term of a weighted sum: the name of a weight (None for a weight of 1) and the name of the value it multiplies.
Term = tuple[str | None, str]

# Numeric arrays by column name, with one entry per key value.
NamedArrays = Mapping[str, np.ndarray]

_MESSAGE_SCHEMA = "tile int, home int, numbers binary"
_SIZE_HEADER_BYTES = 8


class TiledEdges:
    """About ``n_rows`` edges between two ``keys``, partitioned for repeated aggregation. Null is a valid key value.

    :param keys: the two key columns. The one with higher cardinality should come first.
    :param weights: non-null numeric or boolean SQL expressions by which a row may multiply a value.
    :param totals: non-null numeric or boolean SQL expressions whose per-key sums are included in every result. A total
        with the same name as a weight uses that weight's expression.
    """

    def __init__(
        self,
        df: DataFrame,
        n_rows: int,
        keys: tuple[str, str],
        weights: Mapping[str, str],
        totals: Mapping[str, str] | None = None,
    ):
        self.keys, self._totals = keys, list(totals or {})
        self._types = [df.schema[key].dataType for key in keys]
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        tile_rows = min(
            TILE_ROWS, VALUES_PER_TILE / (len(keys) + len(weights) + len(self._totals))
        )
        self.n_tiles = max(
            math.ceil(n_rows / tile_rows), min(n_rows // MIN_TILE_ROWS, n_cores), 1
        )

        salted_df = with_stable_position(df, row_id_columns(df)).withColumn(
            "_position", pmod("_position", self.n_tiles)
        )
        tiled_df = salted_df.repartitionByRange(
            self.n_tiles, *map(quoted, keys), "_position"
        ).select(
            *(col(quoted(key)).alias(f"key{side}") for side, key in enumerate(keys)),
            *(self._home(side).alias(f"home{side}") for side in (0, 1)),
            *(
                expr(sql).alias(f"weight_{name}")
                for name, sql in {**(totals or {}), **weights}.items()
            ),
        )
        self._weights = {
            name: (
                bool if dict(tiled_df.dtypes)[f"weight_{name}"] == "boolean" else float
            )
            for name in weights
        }
        chunk_cols = [
            "index0",
            "index1",
            "bounds0",
            "bounds1",
            *(f"weight_{name}" for name in weights),
        ]
        schema = StructType(
            [StructField(name, IntegerType()) for name in ("tile", "side", "home")]
            + [
                StructField(f"keys{side}", ArrayType(key_type))
                for side, key_type in enumerate(self._types)
            ]
            + [StructField(name, BinaryType()) for name in ("totals", *chunk_cols)]
        )
        pack = partial(
            _pack_tile,
            self.n_tiles,
            self._weights,
            self._totals,
            to_arrow_schema(schema),
        )
        self._stored = stage(tiled_df.mapInArrow(pack, schema))

        def persist_subset(
            condition: str, partition_col: str, *columns: str
        ) -> DataFrame:
            subset_df = self._stored.frame.where(condition).selectExpr(
                partition_col, *columns
            )
            partitioned_df = subset_df.repartitionById(self.n_tiles, partition_col)
            return partitioned_df.sortWithinPartitions(partition_col).persist(
                StorageLevel.DISK_ONLY
            )

        self._tiles = persist_subset("side IS NULL", "tile", *chunk_cols)
        self._routes = [
            persist_subset(
                f"side = {side}", "home", "tile", f"keys{side} AS keys", "totals"
            )
            for side in (0, 1)
        ]
        self._delivered: list[DataFrame] = []

    def totals(self, key: str) -> DataFrame:
        """Return one row per value of ``key``, with its totals as doubles."""
        by_home = self._routes[self.keys.index(key)].groupBy("home")
        totals = self._totals
        return by_home.applyInArrow(
            lambda routes: _merge_partial_sums(routes, None, key, totals, ()),
            self._schema(key, totals),
        )

    def sums(
        self, key: str, values_df: DataFrame, terms: Mapping[str, Term]
    ) -> DataFrame:
        """Return one row per value of ``key``, with its totals and the sum of each term over its edges, as doubles.

        :param values_df: numeric values, one row per distinct value of the other key. Missing or null values add 0.
        """
        side = self.keys.index(key)
        weight_dtypes = self._weights
        names = _value_names(terms)

        def sum_tile(chunks: pa.Table, messages: pa.Table) -> pa.Table:
            tile = _Tile(chunks, weight_dtypes)
            return tile.parcels(
                side, tile.sums(side, _decode_messages(messages, names), terms)
            )

        return self._gather(
            side, self._deliver(1 - side, values_df, names), sum_tile, list(terms)
        )

    def there_and_back(
        self,
        values_df: DataFrame,
        terms: Mapping[str, Term],
        update: Callable[[NamedArrays], NamedArrays],
    ) -> DataFrame:
        """Compute ``sums`` of ``values_df`` per first key, apply ``update``, then sum the results per second key.

        The intermediate values for the first key stay within their tile. Only a key on a tile's range boundary can
        span several tiles, and those few keys are aggregated beforehand.
        """
        weight_dtypes = self._weights
        names = _value_names(terms)
        shared = self._shared_keys
        messages_df = self._deliver(1, values_df, names)
        shared_sums = {}

        def sum_shared_keys(chunks: pa.Table, messages: pa.Table) -> pa.Table:
            tile = _Tile(chunks, weight_dtypes)
            positions = tile.places(shared)
            sums = tile.sums(
                0,
                _decode_messages(messages, names),
                terms,
                np.isin(tile.index[0], list(positions.values())),
            )
            partial_sums = pa.array(
                [sums[:, position] for position in positions.values()],
                pa.list_(pa.float64()),
            )
            return pa.table(
                {"label": pa.array(list(positions), pa.string()), "sums": partial_sums}
            )

        def sum_tile(chunks: pa.Table, messages: pa.Table) -> pa.Table:
            tile = _Tile(chunks, weight_dtypes)
            sums = tile.sums(0, _decode_messages(messages, names), terms)
            for label, position in tile.places(shared).items():
                sums[:, position] = shared_sums[label]
            return tile.parcels(
                1, tile.sums(1, update(dict(zip(terms, sums, strict=True))), terms)
            )

        if shared:
            while self._delivered:
                self._delivered.pop().unpersist()
            self._delivered.append(messages_df.persist(StorageLevel.DISK_ONLY))
            cogrouped = self._tiles.groupBy("tile").cogroup(messages_df.groupBy("tile"))
            for label, partial_sum in cogrouped.applyInArrow(
                sum_shared_keys, "label string, sums array<double>"
            ).collect():
                shared_sums[label] = shared_sums.get(label, 0) + np.array(partial_sum)
        return self._gather(1, messages_df, sum_tile, list(terms))

    def release(self) -> None:
        """Unpersist and release the tiles. Results that have not been staged cannot be read afterwards."""
        for persisted_df in (self._tiles, *self._routes, *self._delivered):
            persisted_df.unpersist()
        self._stored.release()

    @cached_property
    def _shared_keys(self) -> dict[int, list[tuple[str, int, int]]]:
        """Per tile, the first keys (at most two) shared with other tiles, as (label, home, offset in the route)."""
        shared = {}
        if self.n_tiles > 1:
            by_home = self._routes[0].groupBy("home")
            for tile, *key in by_home.applyInArrow(
                _find_replicated_keys, "tile int, label string, home int, place long"
            ).collect():
                shared.setdefault(tile, []).append(tuple(key))
        return shared

    def _deliver(
        self, side: int, values_df: DataFrame, names: Sequence[str]
    ) -> DataFrame:
        """Return messages with the values that each tile needs, partitioned by tile."""
        partitioned_df = values_df.select(
            self._home(side).alias("home"),
            self._key(side).alias("key"),
            *(
                expr(f"coalesce(double({quoted(name)}), 0D) AS value{i}")
                for i, name in enumerate(names)
            ),
        ).repartitionById(self.n_tiles, "home")
        cogrouped = (
            self._routes[side].groupBy("home").cogroup(partitioned_df.groupBy("home"))
        )
        messages_df = cogrouped.applyInArrow(
            lambda routes, values: _scatter_values(routes, values, len(names)),
            _MESSAGE_SCHEMA,
        )
        return messages_df.repartitionById(self.n_tiles, "tile")

    def _gather(
        self,
        side: int,
        messages_df: DataFrame,
        sum_tile: Callable,
        terms: Sequence[str],
    ) -> DataFrame:
        """Apply ``sum_tile`` to each tile and its messages, then merge the partial sums by home partition."""
        key, totals = self.keys[side], self._totals
        partials_df = (
            self._tiles.groupBy("tile")
            .cogroup(messages_df.groupBy("tile"))
            .applyInArrow(sum_tile, _MESSAGE_SCHEMA)
        )
        by_home = partials_df.repartitionById(self.n_tiles, "home").groupBy("home")
        cogrouped = self._routes[side].groupBy("home").cogroup(by_home)
        schema = self._schema(key, [*totals, *terms])
        return cogrouped.applyInArrow(
            lambda routes, messages: _merge_partial_sums(
                routes, messages, key, totals, terms
            ),
            schema,
        )

    def _schema(self, key: str, sums: Sequence[str]) -> StructType:
        fields = [StructField(name, DoubleType()) for name in sums]
        return StructType(
            [StructField(key, self._types[self.keys.index(key)]), *fields]
        )

    def _key(self, side: int) -> Column:
        return col(quoted(self.keys[side])).cast(self._types[side])

    def _home(self, side: int) -> Column:
        return pmod(xxhash64(self._key(side)), self.n_tiles).cast("int")


def _numbered(keys: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``keys``, returning the distinct values and each input key's index into them."""
    encoded = keys.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy()


def _unpack_arrays(
    blobs: pa.ChunkedArray, n_columns: int, kind: type = float
) -> np.ndarray:
    """Decode ``n_columns`` numeric arrays from each binary value and concatenate them across values."""
    return np.hstack(
        [np.frombuffer(blob.as_buffer(), kind).reshape(n_columns, -1) for blob in blobs]
    )


def _compress_array(numbers: np.ndarray) -> bytes:
    """Compress with zstd, after a size header. Counts and flags compress far better than in Spark's shuffle files."""
    raw = numbers.tobytes()
    return len(raw).to_bytes(_SIZE_HEADER_BYTES) + pa.compress(
        raw, "zstd", asbytes=True
    )


def _decompress_arrays(
    blobs: pa.ChunkedArray, n_columns: int, kind: type = float
) -> np.ndarray:
    """Like ``_unpack_arrays``, for binary values produced by ``_compress_array``."""
    buffers = (
        pa.decompress(
            b[_SIZE_HEADER_BYTES:], int.from_bytes(b[:_SIZE_HEADER_BYTES]), "zstd"
        )
        for b in blobs.to_pylist()
    )
    return np.hstack(
        [np.frombuffer(buffer, kind).reshape(n_columns, -1) for buffer in buffers]
    )


def _build_messages(
    tiles: Sequence[int], homes: Sequence[int], numbers: Sequence[np.ndarray]
) -> pa.Table:
    payloads = pa.array((array.tobytes() for array in numbers), pa.binary())
    return pa.table(
        {
            "tile": pa.array(tiles, pa.int32()),
            "home": pa.array(homes, pa.int32()),
            "numbers": payloads,
        }
    )


def _pack_tile(
    n_homes: int,
    weights: Mapping[str, type],
    totals: Sequence[str],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize a tile as routes, which list its keys by home partition, and edge chunks that index those lists."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    tile_id = TaskContext.get().partitionId()

    def build_batch(n: int, **columns: object) -> pa.RecordBatch:
        columns["tile"] = [tile_id] * n
        return pa.record_batch(
            [columns.get(field.name, pa.nulls(n, field.type)) for field in schema],
            schema=schema,
        )

    weight_arrays = {
        f"weight_{name}": np.asarray(edges[f"weight_{name}"], dtype)
        for name, dtype in weights.items()
    }
    per_row, per_tile = {}, {}
    for side in (0, 1):
        keys, index = _numbered(edges[f"key{side}"])
        homes = np.zeros(len(keys), np.int32)
        homes[index] = edges[f"home{side}"].to_numpy()
        order = homes.argsort(kind="stable")
        index = order.argsort().astype(np.int32)[index]
        bounds = np.searchsorted(homes[order], np.arange(n_homes + 1)).astype(np.int32)
        per_row[f"index{side}"], per_tile[f"bounds{side}"] = index, [bounds.tobytes()]

        sums = np.reshape(
            [np.bincount(index, edges[f"weight_{name}"].to_numpy()) for name in totals],
            (-1, len(keys)),
        )
        compressed = [
            _compress_array(home_sums) for home_sums in np.hsplit(sums, bounds[1:-1])
        ]
        key_lists = {f"keys{side}": pa.ListArray.from_arrays(bounds, keys.take(order))}
        routes = build_batch(
            n_homes,
            side=[side] * n_homes,
            home=list(range(n_homes)),
            totals=compressed,
            **key_lists,
        )
        yield routes.filter(np.diff(bounds) > 0)
    for start in range(0, edges.num_rows, _CHUNK_ROWS):
        chunk = {
            name: [column[start : start + _CHUNK_ROWS].tobytes()]
            for name, column in per_row.items()
        }
        chunk |= {
            name: [_compress_array(column[start : start + _CHUNK_ROWS])]
            for name, column in weight_arrays.items()
        }
        yield build_batch(1, **chunk, **per_tile)


def _scatter_values(routes: pa.Table, values: pa.Table, n_values: int) -> pa.Table:
    """Build one home partition's messages, each with the values for the keys in the destination tile."""
    if not routes.num_rows:
        return _build_messages([], [], [])
    indices = pc.index_in(
        pc.list_flatten(routes["keys"]),
        values["key"].combine_chunks(),
        skip_nulls=False,
    )
    matrix = np.array(
        [np.append(values[f"value{i}"].to_numpy(), 0.0) for i in range(n_values)]
    )
    ends = pc.list_value_length(routes["keys"]).to_numpy().cumsum()
    per_tile = np.split(indices.fill_null(values.num_rows).to_numpy(), ends[:-1])
    return _build_messages(
        routes["tile"].to_numpy(),
        routes["home"].to_numpy(),
        [matrix.take(idx, 1) for idx in per_tile],
    )


def _value_names(terms: Mapping[str, Term]) -> list[str]:
    return list(dict.fromkeys(value for _, value in terms.values()))


def _decode_messages(messages: pa.Table, names: Sequence[str]) -> NamedArrays:
    return dict(
        zip(
            names,
            _unpack_arrays(messages.sort_by("home")["numbers"], len(names)),
            strict=True,
        )
    )


class _Tile:
    """A deserialized tile. Per side, ``index`` holds each edge's key index and ``bounds`` each home's key offset."""

    def __init__(self, chunks: pa.Table, dtypes: Mapping[str, type]):
        self.number = chunks["tile"][0].as_py()
        self.index = [
            _unpack_arrays(chunks[f"index{side}"], 1, np.int32)[0].astype(np.intp)
            for side in (0, 1)
        ]
        self.bounds = [
            np.frombuffer(chunks[f"bounds{side}"][0].as_buffer(), np.int32)
            for side in (0, 1)
        ]
        self.weights = {
            name: _decompress_arrays(chunks[f"weight_{name}"], 1, dtype)[0]
            for name, dtype in dtypes.items()
        }

    def sums(
        self,
        side: int,
        values: NamedArrays,
        terms: Mapping[str, Term],
        mask: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Sum each term per key of ``side``, over the edges selected by ``mask``."""
        dst_index = self.index[side][mask]
        src_index = self.index[1 - side][mask]
        sums = np.empty((len(terms), self.bounds[side][-1]))
        per_row = np.empty(len(dst_index))
        for i, (weight, value) in enumerate(terms.values()):
            values[value].take(src_index, out=per_row, mode="clip")
            if weight:
                per_row *= self.weights[weight][mask]
            sums[i] = np.bincount(dst_index, per_row, sums.shape[1])
        return sums

    def parcels(self, side: int, sums: np.ndarray) -> pa.Table:
        homes = np.flatnonzero(np.diff(self.bounds[side]))
        return _build_messages(
            [self.number] * len(homes),
            homes,
            np.hsplit(sums, self.bounds[side][homes[1:]]),
        )

    def places(
        self, shared: Mapping[int, Sequence[tuple[str, int, int]]]
    ) -> dict[str, int]:
        """Map each shared key's label to its index among this tile's first keys."""
        return {
            label: self.bounds[0][home] + offset
            for label, home, offset in shared.get(self.number, ())
        }


def _find_replicated_keys(routes: pa.Table) -> pa.Table:
    """Locate every entry in one home partition's routes whose key occurs in more than one tile."""
    _, index = _numbered(pc.list_flatten(routes["keys"]))
    positions = np.flatnonzero(np.bincount(index)[index] > 1)
    starts = np.append(0, pc.list_value_length(routes["keys"]).to_numpy().cumsum())
    route_index = np.searchsorted(starts, positions, side="right") - 1
    labels = pa.array(
        [f"{routes['home'][0]}:{key_id}" for key_id in index[positions]], pa.string()
    )
    tiles = routes["tile"].take(route_index)
    homes = routes["home"].take(route_index)
    return pa.table(
        {
            "tile": tiles,
            "label": labels,
            "home": homes,
            "place": positions - starts[route_index],
        }
    )


def _merge_partial_sums(
    routes: pa.Table,
    messages: pa.Table | None,
    key: str,
    totals: Sequence[str],
    terms: Sequence[str],
) -> pa.Table:
    """Merge the per-tile partial sums into final sums for one home partition's keys."""
    routes = routes.sort_by("tile")
    keys, index = _numbered(pc.list_flatten(routes["keys"]))
    total_sums = _decompress_arrays(routes["totals"], len(totals)) if totals else ()
    term_sums = (
        _unpack_arrays(messages.sort_by("tile")["numbers"], len(terms)) if terms else ()
    )
    return pa.table(
        [keys, *(np.bincount(index, sums) for sums in (*total_sums, *term_sums))],
        names=[key, *totals, *terms],
    )
