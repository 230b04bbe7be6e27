"""Batch small fixed-width records into binary values to reduce shuffle overhead.

Spark spends about a microsecond per shuffled row, far more than NumPy spends per record. Each task therefore packs its
records into one row per bucket (the ``address`` column), and ``groupBy("address")`` gathers the rows of each bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from effectframe.llm.arrays import bytes_to_binary_array, texts_to_bytes
from effectframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

PARCELS_SCHEMA = "address long, records binary"

# Target number of records per bucket. Callers use it to choose the number of buckets.
RECORDS_AT_ONCE = 1 << 19


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each unsigned 64-bit hash to one of ``n_buckets`` equal-width ranges."""
    return ((hashes >> 33).view(np.int64) * n_buckets) >> 31


def pack_records(records: np.ndarray, bucket_ids: np.ndarray) -> pa.Table:
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
    packed = bytes_to_binary_array(
        records.take(order).view(np.uint8),
        np.append(starts, len(records)) * records.itemsize,
    )
    return pa.table(
        {
            "address": bucket_ids[order[starts]].astype(np.int64),
            "records": packed.cast(pa.binary()),
        }
    )


def unpack_records(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    buffers = (
        [texts_to_bytes(chunk)[0] for chunk in table["records"].chunks if len(chunk)]
        if table.num_rows
        else []
    )
    return np.concatenate([np.empty(0, np.uint8), *buffers]).view(dtype)


def build_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys``, each distinct key's start offset in sorted order, and its count."""
    keys = np.ascontiguousarray(keys)
    order = np.argsort(keys)
    is_first = np.ones(len(keys), bool)
    sorted_keys = keys[order]
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    starts = np.flatnonzero(is_first)
    return order, starts, np.diff(starts, append=len(keys))
