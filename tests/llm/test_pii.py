"""Tests for detecting and redacting plain and obfuscated PII. All addresses and numbers are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fadeout.llm.pii import _spans_per_text, find_pii, find_spans, redact_pii
from fadeout.llm.queries import personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.- +()01９\n",
    "a@b.c",
    "1.2.",
    "0255",
    "256",
    "0000 ",
    "4111111111111111",
    "+1555",
]
TEXT_FRAGMENTS += [
    " at ",
    " dot ",
    "[at]",
    "(.)",
    " one",
    " TWO ",
    "plus ",
    "\N{ZERO WIDTH SPACE}",
]
TEXT_FRAGMENTS += [
    " AT ",
    "mail.org",
    "_at_",
    " -at- ",
    "_dot_",
    "-dot-",
    " . ",
    "&#xAE;",
    "%40",
    "mail ",
]
TEXT_FRAGMENTS += [
    " oh ",
    " double ",
    "O",
    "l",
    "ten.",
    "ten ten ten ",
    " Forty",
    " hundred",
    " point ",
]


def find_reference_spans(text: str) -> list[tuple]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])
            luhn = "".join(
                str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 12 <= len(digits) <= 19
                    and sum(map(int, luhn)) % 10 == 0
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_plain_spans_match_reference_patterns_and_prefilter_drops_no_spans(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert _spans_per_text(pa.array([text])) == [spans]


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "kim [at] example [dot] org"),
        ("email", "kim dot lee AT mail dot example DOT org"),
        ("email", "kim.lee at example.org"),
        ("email", "kim at mail.example.org"),
        ("email", "kim AT example.org"),
        ("email", "kim(at)example.org"),
        ("email", "kim @ example.org"),
        ("email", "kim @ example . org"),
        ("email", "kim_at_example_dot_org"),
        ("email", "kim -at- example -dot- org"),
        ("email", "kim  [at]\nexample  [dot]  org"),
        ("email", "kim42 at example.org"),
        ("email", "kim%40example.org"),
        ("email", "&#107;im&#64;example&#x2E;org"),
        ("email", "ｋｉｍ＠example．org"),
        ("email", "r\N{CYRILLIC SMALL LETTER O}bin@example.org"),
        ("email", "ki\N{ZERO WIDTH SPACE}m@exam\N{SOFT HYPHEN}ple.org"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "192 . 0 . 2 . 1"),
        ("ip", "one nine two point zero point two point one"),
        ("ip", "one ninety-two dot zero dot two dot Fourteen"),
        ("ip", "two hundred and three dot zero dot one hundred thirteen dot sixty"),
        ("ip", "ten point ten point twenty point eleven"),
        (
            "card",
            "forty twelve, eighty-eight eighty-eight, eighty eight 88 eighteen eighty-one",
        ),
        ("card", "4O12 8888 8888 188l"),
        ("card", "four one one one, one one one one,\none one one one  one triple one"),
        ("card", "four 111 1111 one one one one 111 One"),
        ("card", "٤" + "١" * 15),
        ("phone", "plus one five-five-five 010 nine nine 42"),
        ("phone", "plus one eight hundred five five five oh one ninety-nine"),
        ("phone", "(plus) one triple five oh one oh double nine four two"),
    ],
)
def test_obfuscated_span_maps_to_original_text_offsets(kind, disguise):
    text = f"😀 two\N{ZERO WIDTH SPACE} (dot), write: {disguise}, or not"
    (spans,) = _spans_per_text(pa.array([text]))
    assert [(s.kind, text[s.start : s.end]) for s in spans if s.disguised] == [
        (kind, disguise)
    ]


def test_ordinary_words_are_not_flagged():
    assert not find_spans(
        "Look at example.org at one or two, plus a dot on someone's ninety."
    )
    assert not any(
        span.disguised for span in find_spans("Call +1 555 010 9942 one day")
    )
    assert not any(
        span.disguised for span in find_spans("Call +1 555 010 9942 twenty times")
    )


@pytest.mark.parametrize(
    "text",
    [
        "See stay-at-home.org for a polka-dot-dress.",
        "Mail us at example.org, or write to them at example.org.",
        "We met@noon . Then we left.",
        "Oh, a double one, at 3 point 5 or 10l of oil.",
        "From nineteen eighty-four to twenty twenty, ten plus ten often made two hundred.",
    ],
)
def test_text_resembling_obfuscated_pii_is_not_flagged(text):
    assert not find_spans(text)


def test_detects_email_with_bare_at_after_contact_phrase():
    assert find_spans("Write to kim at example.org") == [("email", 9, 27, True)]


@pytest.mark.parametrize(
    "unit",
    [
        *"a1 (я",
        "1.",
        "1 ",
        "a1",
        "a@",
        "+1(",
        "one ",
        "a at b.",
        "_at_",
        "1 oh ",
        "@a . ",
    ],
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    spans = find_spans(unit * 100_000 + ", kim@example.org")
    assert spans[-1].kind == "email"


def test_finds_and_redacts_pii_in_edge_case_and_duplicate_rows(spark):
    pii_text = (
        "Call +1 (555) 010-9942, +4111 1111 1111 1111 or kim [at] example [dot] org."
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (90, pii_text),
        (90, pii_text),
        (None, "x 192.0.2.1@example.org y"),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    detected_df = find_pii(docs).selectExpr("doc_id", "explode(spans.kind)").distinct()
    expected_kinds = [
        (90, "card"),
        (90, "email"),
        (90, "phone"),
        (None, "email"),
        (None, "ip"),
    ]
    assert collect_sorted_rows(detected_df) == expected_kinds

    redacted_df = redact_pii(docs)
    redacted_row = (90, "Call [PHONE], +[CARD] or [EMAIL].")
    assert redacted_df.columns == docs.columns
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        redacted_row,
        redacted_row,
        (None, "x [EMAIL] y"),
    ]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(spark):
    assert redact_pii(find_pii(corpus(spark, []))).collect() == []


def test_query_matches_reference_spans(spark, sample_dir):
    texts = load_sample_texts(spark, sample_dir)
    for row in personal_data(spark, sample_dir).collect():
        spans = find_reference_spans(texts.pop(row.doc_id))
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts
