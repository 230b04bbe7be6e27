"""Vectorized computation of MD5 (RFC 1321) digest prefixes for short values.

Spark's ``md5`` initializes a digest and hex-encodes it for every value, and the hex string then has to be parsed.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from effectframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Messages shorter than this fit in a single MD5 block, including the 0x80 padding byte and the length field.
_MESSAGE_BYTES = 56

# Parameters of the four rounds: (first word index, word index stride, left-rotation amounts).
_ROUNDS = (
    (0, 1, (7, 12, 17, 22)),
    (1, 5, (5, 9, 14, 20)),
    (5, 3, (4, 11, 16, 23)),
    (0, 7, (6, 10, 15, 21)),
)
_ROUND_FUNCTIONS = (
    lambda b, c, d: d ^ (b & (c ^ d)),
    lambda b, c, d: c ^ (d & (b ^ c)),
    lambda b, c, d: b ^ c ^ d,
    lambda b, c, d: c ^ (b | ~d),
)


def md5_prefix_as_int(prefix: str, value: Column, n_digits: int) -> Column:
    """Return the first ``n_digits`` hex digits (at most 7) of ``md5(concat(prefix, string(value)))`` as an integer.

    Null input returns null.
    """

    def hash_batch(values: pa.Array) -> pa.Array:
        digest_prefixes = _md5_first_four_bytes(
            prefix.encode(), values.cast(pa.binary()).fill_null(b"")
        )
        return pc.if_else(
            values.is_valid(),
            (digest_prefixes >> 32 - 4 * n_digits).astype(np.int32),
            None,
        )

    return arrow_udf(hash_batch, "int")(value.cast("string").cast("binary"))


def _md5_first_four_bytes(prefix: bytes, values: pa.Array) -> np.ndarray:
    lengths = pc.binary_length(values).to_numpy().astype(np.uint32) + len(prefix)
    padded = pc.binary_join_element_wise(
        prefix, values, b"\x80" + bytes(_MESSAGE_BYTES), b""
    )
    blocks = pc.binary_slice(padded, 0, _MESSAGE_BYTES).buffers()[2]
    word_matrix = np.frombuffer(
        blocks, "<u4", len(values) * _MESSAGE_BYTES // 4
    ).reshape(-1, _MESSAGE_BYTES // 4)
    words = [*np.ascontiguousarray(word_matrix.T), 8 * lengths, 0]

    a, b, c, d = initial_state = np.array(
        [[0x67452301], [0xEFCDAB89], [0x98BADCFE], [0x10325476]], np.uint32
    )
    for step in range(64):
        first_word, stride, rotations = _ROUNDS[step // 16]
        total = (
            a
            + _ROUND_FUNCTIONS[step // 16](b, c, d)
            + words[(first_word + stride * step) % 16]
        )
        total += int(abs(math.sin(step + 1)) * 2**32)
        rotation = rotations[step % 4]
        a, b, c, d = d, b + (total << rotation | total >> 32 - rotation), b, c
    digest_prefixes = (a + initial_state[0]).byteswap()
    for i in np.flatnonzero(lengths >= _MESSAGE_BYTES):
        digest_prefixes[i] = int.from_bytes(
            hashlib.md5(prefix + values[i].as_py(), usedforsecurity=False).digest()[:4]
        )
    return digest_prefixes
