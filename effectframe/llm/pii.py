"""PII detection and redaction using anchor matching and local parsing.

A single Aho-Corasick pass over each text finds all anchors: at-signs, URL schemes, digits and keywords such as "IBAN".
Parsers run only at those positions, to determine the span boundaries and validate the match. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from effectframe.llm.columns import PassthroughColumns, named, text_or_empty
from effectframe.llm.pii_parsers import BASE_PARSERS, EXTENDED_PARSERS, PiiParser
from effectframe.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ALL_PARSERS = (*BASE_PARSERS, *EXTENDED_PARSERS)

Span = tuple[str, int, int]
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_pii(
    docs: DataFrame,
    parsers: Sequence[PiiParser] = ALL_PARSERS,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``spans`` column with the kind, start and end (code points, end exclusive) of every PII match in each text.

    Spans are sorted by start offset, then by parser order. Spans of the same kind never overlap. Spans of different
    kinds may, but if two have identical bounds, only the one from the earlier parser is kept.

    Null or empty texts have no spans. Runtime is linear in text length. Identical texts produce identical results, and
    an empty input produces an empty output. An existing ``spans`` column is overwritten.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in scan(texts, parsers)], _SPANS_TYPE)

    passthrough = PassthroughColumns(
        docs, spans=detect_spans(text_or_empty(text_column))
    )
    return passthrough.restore(passthrough.frame, "spans")


def redact_pii(
    docs: DataFrame,
    parsers: Sequence[PiiParser] = ALL_PARSERS,
    text_column: str = "text",
) -> DataFrame:
    """Replace each span detected by ``find_pii`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. All rows and other columns are preserved, and
    texts without spans, including nulls, are unchanged.
    """

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _redact_spans(text, spans) if spans else None
                for text, spans in scan(texts, parsers)
            ),
            pa.string(),
        )

    return docs.withColumn(
        text_column,
        coalesce(redact_or_null(text_or_empty(text_column)), named(text_column)),
    )


def scan(
    texts: pa.Array, parsers: Sequence[PiiParser]
) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with its PII spans. ``texts`` must not contain nulls."""
    parser_ids_by_anchor = defaultdict(list)
    for parser_id, parser in enumerate(parsers):
        for anchor in parser.anchors:
            parser_ids_by_anchor[anchor].append(parser_id)
    automaton = ahocorasick.Automaton()
    for anchor, parser_ids in parser_ids_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parser_ids))
    automaton.make_automaton()

    for original, lowercased in zip(texts, pc.ascii_lower(texts), strict=True):
        text = original.as_py()
        yield text, _parse_anchors(text, automaton.iter(lowercased.as_py()), parsers)


def _parse_anchors(
    text: str,
    anchors: Iterable[tuple[int, tuple[int, list[int]]]],
    parsers: Sequence[PiiParser],
) -> list[Span]:
    """Dispatch each anchor to its registered parsers, skipping those that have already consumed that position."""
    floors, parser_id_by_span = [0] * len(parsers), {}
    for last_pos, (length, parser_ids) in anchors:
        pos = last_pos + 1 - length
        for parser_id in parser_ids:
            if result := pos >= floors[parser_id] and parsers[parser_id].parse(
                text, pos, last_pos + 1, floors[parser_id]
            ):
                start, end, valid = result
                floors[parser_id] = end
                if valid:
                    parser_id_by_span[start, end] = min(
                        parser_id, parser_id_by_span.get((start, end), parser_id)
                    )
    sorted_spans = sorted(
        (start, parser_id, end) for (start, end), parser_id in parser_id_by_span.items()
    )
    return [
        (parsers[parser_id].kind, start, end) for start, parser_id, end in sorted_spans
    ]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
