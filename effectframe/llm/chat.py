"""Reconstruct chat transcripts for training from an event log.

The log is partitioned by conversation and sorted by sequence number. Streamed deltas, edits and regenerations are
replayed into final messages, which a template then renders with a loss mask. Each conversation is split into parts
covering a fixed range of turns, so a very large one is spread across tasks and never fully loaded into memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from effectframe.llm.arrays import SLICE_BYTES, slice_batches
from effectframe.llm.columns import text_or_empty
from effectframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

START = "start"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

_LAST_PART = 2**63 - 1
_POSITION_SCHEMA = "conv_id long, part long, piece int"
_RENDERED_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_SCHEMA = "struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, formatted_chars: long>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``divider``, text, ``closing``.

    The loss mask covers the text of ``trained_role`` turns.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    marker or ``reserved`` string. Escaped text therefore contains no control tokens, and escaping is reversible.
    """

    opening: str = "<|turn|>"
    divider: str = "<|text|>"
    closing: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self._controls()):
            raise ValueError(
                "A marker or reserved string needs two characters or more, and no backslash."
            )

    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.divider, self.closing, *self.reserved

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        first_char_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self._controls()
        )
        return re.compile(rf"\\|{first_char_pattern}")

    def escape(self, text: str) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, transcript: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a rendered transcript."""
        for turn in transcript.split(self.opening)[1:]:
            role, _, text = turn.removesuffix(self.closing).partition(self.divider)
            yield self.unescape(role), self.unescape(text)


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
    piece_chars: int = 1 << 20,
) -> DataFrame:
    """Render a log with the columns ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``.

    Events are applied in ``seq`` order: ``start``, ``edit`` and ``regenerate`` replace a message's text, ``delta``
    appends to it, and ``delete`` removes the message until it is next replaced. A message takes its latest non-empty
    role. Messages are ordered by turn (nulls last) and then by ID.

    Each output row has ``conv_id``, ``part``, ``piece``, ``n_turns``, ``text`` and ``loss_spans`` (code points, end
    exclusive). Most conversations fit in one row, flagged as ``whole``. Longer ones are split at turn boundaries into
    parts of ``turns_per_part`` turn numbers and pieces of about ``piece_chars`` characters; concatenating them in that
    order gives the transcript. A message is never split, so it must fit in a single task's memory.

    A null role or text is treated as empty, and a null ID or sequence number is a regular value that sorts last. Events
    of unknown kind are ignored. Redelivered events are deduplicated; distinct events with the same sequence number are
    ordered by kind and text. Other columns are ignored, and an empty log returns an empty DataFrame.
    """
    key_cols = [
        col(name).cast("long") for name in ("conv_id", "turn", "message_id", "seq")
    ]
    valid_events = events.where(
        col("kind").isin(START, DELTA, EDIT, REGENERATE, DELETE)
    )
    log = valid_events.select(
        *key_cols,
        "kind",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    part = coalesce(expr(f"turn div {turns_per_part}"), lit(_LAST_PART)).alias("part")
    log = log.select("conv_id", part, lit(True).alias("is_event"), *log.columns[1:])

    # Parts are processed independently, so a sentinel row sorted before part 0's events signals that other parts exist.
    multipart_ids = log.where("part != 0").select("conv_id").distinct()
    sentinels = multipart_ids.selectExpr(
        "conv_id", "0L AS part", "false AS is_event", "'' AS text"
    )
    partitioned_df = log.unionByName(sentinels, allowMissingColumns=True).repartition(
        "conv_id", "part"
    )

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, part), part_rows in groupby(rows, itemgetter(0, 1)):
            first_row = next(part_rows)
            is_only_part = part == 0 and _is_event(first_row)
            events_by_message = groupby(
                filter(_is_event, chain([first_row], part_rows)), itemgetter(3, 4)
            )
            messages = filter(
                None,
                (
                    _replay_message_events(message_events)
                    for _, message_events in events_by_message
                ),
            )
            for piece, (n_turns, text, spans) in enumerate(
                _render_messages(messages, template, piece_chars)
            ):
                is_whole = is_only_part and piece == 0 and len(text) < piece_chars
                yield conv_id, part, piece, is_whole, n_turns, text, spans

    sorted_df = partitioned_df.sortWithinPartitions(*map(asc_nulls_last, log.columns))
    return _map_rows(
        sorted_df,
        render_partition,
        f"{_POSITION_SCHEMA}, whole boolean, n_turns long, {_RENDERED_SCHEMA}",
    )


def digest_transcripts(
    transcripts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered transcripts and return per-conversation counts and checksums for auditing against the source.

    ``turns_sha256`` hashes role, line feed, text, line feed for each turn. ``loss_chars`` and ``loss_sha256`` cover the
    unescaped text under the loss mask. A ``whole`` transcript is hashed map-side, so only the text of split transcripts
    is shuffled. SHA-256 is sequential, so a single task streams all rows of a split conversation.
    """

    def digest_single_row_transcripts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, part, piece, is_whole, text, spans in rows:
            content = (
                (_digest_transcript([(text, spans)], template), "", [])
                if is_whole
                else (None, text, spans)
            )
            yield conv_id, part, piece, *content

    def digest_split_transcripts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, digest), pieces in groupby(rows, itemgetter(0, 3)):
            yield conv_id, digest or _digest_transcript(
                map(itemgetter(4, 5), pieces), template
            )

    pieces_df = transcripts.select(
        "conv_id", "part", "piece", "whole", "text", "loss_spans"
    )
    partial_df = _map_rows(
        pieces_df,
        digest_single_row_transcripts,
        f"{_POSITION_SCHEMA}, digest {_DIGEST_SCHEMA}, {_RENDERED_SCHEMA}",
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return _map_rows(
        sorted_df, digest_split_transcripts, f"conv_id long, digest {_DIGEST_SCHEMA}"
    ).select("conv_id", "digest.*")


def _is_event(row: tuple) -> bool:
    return row[2]


def _replay_message_events(events: Iterable[tuple]) -> tuple[str, str] | None:
    """Return the final role and text of a message, or None if its final state is deleted."""
    role, chunks = "", []
    for (*_, kind, event_role, text), _ in groupby(events):
        role = event_role or role
        if kind == DELETE:
            chunks = None
        elif kind != DELTA:
            chunks = [text]
        elif chunks is not None:
            chunks.append(text)
    return None if chunks is None else (role, "".join(chunks))


def _render_messages(
    messages: Iterable[tuple[str, str]], template: ChatTemplate, piece_chars: int
) -> Iterator[tuple]:
    turns, spans, length = [], [], 0
    for role, text in messages:
        header = template.opening + template.escape(role) + template.divider
        body = template.escape(text)
        if role == template.trained_role:
            spans.append((length + len(header), length + len(header) + len(body)))
        turns.append(header + body + template.closing)
        length += len(turns[-1])
        if length >= piece_chars:
            yield len(turns), "".join(turns), spans
            turns, spans, length = [], [], 0
    if turns:
        yield len(turns), "".join(turns), spans


def _digest_transcript(
    pieces: Iterable[tuple[str, list[dict]]], template: ChatTemplate
) -> dict[str, int | str]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for transcript, spans in pieces:
        formatted_chars += len(transcript)
        for role, text in template.parse(transcript):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in spans:
            loss_text = template.unescape(transcript[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, using size-bounded Arrow batches for input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _rows_to_batches(func(_batches_to_rows(batches)), arrow_schema),
        schema,
    )


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(dict(zip(schema.names, row, strict=True)))
        buffer_size += sum(len(value) if isinstance(value, str) else 8 for value in row)
        if buffer_size >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
