"""Tokenize documents and split those longer than a training sequence into pieces."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from effectframe.llm.arrays import (
    counts_to_offsets,
    bytes_to_binary_array,
    expand_run_lengths,
    slice_batches,
    texts_to_bytes,
)
from effectframe.llm.columns import select_id_and_text
from effectframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Workers look up words one batch slice at a time, and clear the word cache when it exceeds the size limit.
LOOKUP_BYTES = 4 << 20
MAX_KNOWN_BYTES = 48 << 20
ENCODE_BYTES = 2 << 10

# True for bytes that cannot start a UTF-8 whitespace character.
_IS_VISIBLE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id`` and split the result into pieces of at most ``max_length`` tokens.

    Only documents longer than ``max_length`` are split, and only their first piece may be shorter. The output columns
    are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and ``ids`` (packed
    little-endian uint32). The tokenizer's JSON file only needs to exist where the job is submitted.

    A null or empty text yields just the EOS token. Rows with a null id are dropped, duplicate rows produce duplicate
    pieces, other columns are ignored, and empty input produces empty output.
    """
    if max_length < 1:
        raise ValueError(f"A sequence holds at least one id, not {max_length}.")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = (
        _CachingWordEncoder
        if _is_plain_byte_level(json.loads(definition))
        else _Encoder
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers keep broadcast values across tasks, so the encoder and its word cache are reused too.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = encoder_cls(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in slice_batches(batches, LOOKUP_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            yield _pieces(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
                max_length,
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(docs, id_column, text_column).mapInArrow(tokenize, schema)


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_idx, piece_idx = expand_run_lengths((doc_lengths - 1) // max_length + 1)
    ends = (doc_lengths[doc_idx] - 1) % max_length + 1 + piece_idx * max_length
    lengths = np.minimum(ends, max_length)
    packed = bytes_to_binary_array(
        ids.astype(TOKEN_ID_DTYPE, copy=False).view(np.uint8),
        counts_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize,
    )
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        ends - lengths,
        lengths,
        packed.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _is_plain_byte_level(definition: dict) -> bool:
    """Check that the tokenizer is a byte-level BPE that never merges across the splits from ``_find_word_boundaries``."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and not any(
            set(token["content"]) & set(" .,\n") or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the byte-level regex always splits, regardless of the surrounding text.

    These are before a word's leading space, between a letter and a period or comma, and after a line ending in a period.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = _IS_VISIBLE_LEAD_BYTE[data[spaces + 1]]
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punctuation] = _IS_ASCII_LETTER[data[punctuation - 1]]
    line_starts = np.flatnonzero(data[1:-1] == ord("\n")) + 2
    is_boundary[line_starts] |= (
        data[line_starts - 2] == ord(".")
    ) & _IS_VISIBLE_LEAD_BYTE[data[line_starts]]
    return is_boundary


class _Encoder:
    """Encoder that passes each text directly to the tokenizer."""

    def __init__(self, definition: str):
        # Each task has a single core, so the tokenizer's thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids = [self._ask(text) for text in texts.cast(pa.large_string()).to_pylist()]
        return np.concatenate([np.empty(0, np.uint32), *ids]), counts_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _ask(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


class _CachingWordEncoder(_Encoder):
    """Encoder that produces the same ids several times faster by caching the tokens of each distinct word."""

    def __init__(self, definition: str):
        super().__init__(definition)
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        self._token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = texts_to_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = bytes_to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MAX_KNOWN_BYTES:
            self._forget()
        # Build the hash table on the smaller side (the requested words) and probe it with the cached words.
        request_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[request_idx[request_idx >= 0]] = np.flatnonzero(request_idx >= 0)
        if len(uncached_words := words.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
            all_ids = pa.concat_arrays(
                [self._ids, self._encode_together(uncached_words)]
            )
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                all_ids,
            )
        return self._ids.take(cache_idx)

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Concatenate space-prefixed words into fewer tokenizer calls, then split the ids per word by byte length."""
        data, offsets = texts_to_bytes(words)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        can_concat = (data[starts] == ord(" ")) & _IS_VISIBLE_LEAD_BYTE[second_bytes]
        can_concat &= np.diff(starts // ENCODE_BYTES, prepend=-1) == 0
        ids, _ = super().encode(
            bytes_to_binary_array(data, np.append(starts[~can_concat], len(data)))
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets), ids
        )
