"""Labelled text spans and helpers for redacting them."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.llm.blocks import make_text_udf
from latecast.llm.documents import column, text_bytes, with_derived_columns


class Span(NamedTuple):
    """The code point range [``start``, ``end``), matched by a rule if ``by_rule``, otherwise predicted by a model."""

    kind: str
    start: int
    end: int
    by_rule: bool
    score: float = 0.0


_SPAN_TYPE = pa.struct(
    zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.float64()))
)
_REDACTION_TYPE = pa.struct([("spans", pa.list_(_SPAN_TYPE)), ("text", pa.string())])


def decoded(text: bytes) -> str:
    """Decode UTF-8 bytes, substituting the replacement character for malformed sequences."""
    return text.decode(errors="replace")


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans use the first span's placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def with_redactions(
    docs: DataFrame,
    find_spans: Callable[[list[bytes]], list[list[Span]]],
    text_col: str,
) -> DataFrame:
    """Add the ``spans`` that ``find_spans`` detects in each batch, and the ``redacted`` text. Null texts stay null."""

    def redact_batch(texts: list[bytes]) -> list[tuple[list[Span], str | None]]:
        return [
            (spans, redact(decoded(text), spans) if spans else None)
            for text, spans in zip(texts, find_spans(texts))
        ]

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "spans": result["spans"],
            "redacted": F.coalesce(result["text"], column(text_col)),
        }

    return with_derived_columns(
        docs,
        make_text_udf(redact_batch, _REDACTION_TYPE)(text_bytes(text_col)),
        build_output_columns,
    )
