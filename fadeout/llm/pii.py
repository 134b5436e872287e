"""Detect and redact email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text, and again after ``deobfuscation``. Matches found only in the
second pass are mapped back to offsets in the original. Every pattern runs in linear time, and no
shuffle is required.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from fadeout.llm.batches import apply_in_batches
from fadeout.llm.corpus import sanitized_text
from fadeout.llm.deobfuscation import (
    PII_PREFILTER_PATTERN,
    NUMBER_WORDS,
    NormalisedText,
)

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "disguised": pa.bool_(),
}


class Span(NamedTuple):
    """A PII match, with code point offsets into the original text (end exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool


def _digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_email(match: re.Match) -> bool:
    return "@" in match[0]


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: re.Match) -> bool:
    digits = _digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_digits(match)) <= 15


# Regex and validator for each PII kind. The first two patterns consume or skip a non-matching run,
# because retrying from each of its characters would take quadratic time.
_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        _is_email,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
KINDS = tuple(_DETECTORS)


def find_pii(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``disguised`` of each match in ``text``.

    Spans are sorted by start offset, then in ``KINDS`` order, and may overlap. Null or empty text
    has no spans, and long text is scanned in full. Rows are processed independently, so duplicates
    are preserved and empty input produces empty output. Other columns pass through; an existing
    ``spans`` column is overwritten.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_spans_per_text(texts), pa.list_(pa.struct(_SPAN_FIELDS)))

    return_type = "array<struct<kind:string, start:int, end:int, disguised:boolean>>"
    return docs.withColumn(
        "spans", apply_in_batches(detect_batch, sanitized_text(), return_type)
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each match in ``text`` with a placeholder like ``[EMAIL]``, leaving the rest as is.

    Overlapping matches are merged and use the first match's placeholder. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact, texts.to_pylist(), _spans_per_text(texts)), pa.string()
        )

    return docs.withColumn(
        "text", apply_in_batches(redact_batch, make_valid_utf8("text"), "string")
    )


def find_spans(text: str) -> list[Span]:
    """Return plain matches, plus obfuscated ones not covered by plain matches of the same kind."""
    spans = [Span(*match, False) for match in _detect(text)]
    normalised = NormalisedText(text)
    if normalised.text != text:
        covered = {
            (span.kind, pos) for span in spans for pos in range(span.start, span.end)
        }
        for kind, *bounds in _detect(normalised.text):
            start, end = normalised.source_span(*bounds)
            uncovered = "".join(
                text[pos] for pos in range(start, end) if (kind, pos) not in covered
            )
            # A single number word like "one" next to a complete number is prose, not obfuscation.
            if uncovered and uncovered.strip(" -").lower() not in NUMBER_WORDS:
                spans.append(Span(kind, start, end, True))
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in _DETECTORS.items():
        if kind != "email" or "@" in text:
            for match in filter(is_valid, re.finditer(pattern, text)):
                yield kind, *match.span()


def _spans_per_text(texts: pa.Array) -> list[list[Span]]:
    prefilter_mask = pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).to_pylist()
    return [
        find_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, prefilter_mask)
    ]


def _redact(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
