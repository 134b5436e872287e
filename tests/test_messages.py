"""Tests for message parsing, validation and encoding."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from fadeout.operators.events import clean_events
from fadeout.operators.messages import (
    validate_messages,
    decode_payload,
    encode_events,
    parse_events,
    parse_messages,
)
from fadeout.schema import EVENT_COLUMNS, EVENT_SCHEMA, WIRE_TYPES
from fadeout.sources.dataset import Dataset
from tests.support import (
    make_events_df,
    make_messages_df,
    get_physical_plan,
    collect_sorted_rows,
)

ID_FIELDS_JSON = b'"userId": "a", "sessionId": 1'
ID_FIELDS = {"userid": "a", "sessionid": 1}

# Synthetic payloads, most deliberately invalid, mapped to (expected non-null fields, rejection reason).
MESSAGE_CASES = {
    b'{%s, "status": 200, "other": {"page": "x"}}'
    % ID_FIELDS_JSON: ({**ID_FIELDS, "status": "200"}, None),
    b' {%s, "song": [1, {"a": true}]}\r\n'
    % ID_FIELDS_JSON: ({**ID_FIELDS, "song": '[1,{"a":true}]'}, None),
    b'{%s, "ts": null, "length": 3}'
    % ID_FIELDS_JSON: ({**ID_FIELDS, "length": 3.0}, None),
    b'{%s, "fault": "x", "seal": 1}' % ID_FIELDS_JSON: (ID_FIELDS, None),
    b'{"userId": 7, "sessionId": 9007199254740993}': (
        {"userid": "7", "sessionid": 2**53 + 1},
        None,
    ),
    b'{"ts": "12", %s}' % ID_FIELDS_JSON: (ID_FIELDS, "mistyped"),
    b'{"ts": {"page": "inner"}, %s}' % ID_FIELDS_JSON: (ID_FIELDS, "mistyped"),
    b'{"ts": 99999999999999999999, %s}' % ID_FIELDS_JSON: (ID_FIELDS, "mistyped"),
    b'{"itemInSession": 3000000000, %s}' % ID_FIELDS_JSON: (ID_FIELDS, "mistyped"),
    b'{"length": "NaN", %s}' % ID_FIELDS_JSON: (ID_FIELDS, "mistyped"),
    b'{"length": 1e999, %s}' % ID_FIELDS_JSON: (ID_FIELDS, "mistyped"),
    b'{"registration": true}': ({}, "mistyped"),
    b'{"userid": "a", "sessionId": 1}': ({"sessionid": 1}, "no_user"),
    b'{"userId": ""}': ({"userid": ""}, "no_user"),
    b"{}": ({}, "no_user"),
    b'{"userId": " "}': ({"userid": " "}, "no_session"),
    b"{%s" % ID_FIELDS_JSON: ({}, "malformed"),
    b"{%s,}" % ID_FIELDS_JSON: ({}, "malformed"),
    b"{%s} and more" % ID_FIELDS_JSON: ({}, "malformed"),
    b"{%s}}" % ID_FIELDS_JSON: ({}, "malformed"),
    b"{%s}]}" % ID_FIELDS_JSON: ({}, "malformed"),
    b'{%s}],"seal":1}' % ID_FIELDS_JSON: ({}, "malformed"),
    b"{%s},{}" % ID_FIELDS_JSON: ({}, "malformed"),
    b"[{%s}]" % ID_FIELDS_JSON: ({}, "malformed"),
    b'{%s, "length": NaN}' % ID_FIELDS_JSON: ({}, "malformed"),
    b'{%s, "song": "\\q, "ts": 3}' % ID_FIELDS_JSON: ({}, "malformed"),
    b'{%s, "song": "\xff"}' % ID_FIELDS_JSON: ({}, "malformed"),
    b"{'userId': 'a'}": ({}, "malformed"),
    b"null": ({}, "malformed"),
    b" \n": ({}, "empty"),
    b"": ({}, "empty"),
    None: ({}, "empty"),
}

FIELD_STRATEGIES = {
    "bigint": st.integers(-(2**63), 2**63 - 1),
    "int": st.integers(-(2**31), 2**31 - 1),
    "double": st.floats(allow_nan=False, allow_infinity=False),
    "string": st.text(),
}
EVENT_STRATEGY = st.fixed_dictionaries(
    {
        field.name: st.none() | FIELD_STRATEGIES[field.dataType.simpleString()]
        for field in EVENT_SCHEMA
    }
)


def test_validation_preserves_valid_fields_and_reports_first_rejection_reason(spark):
    validated_rows = (
        validate_messages(make_messages_df(spark, MESSAGE_CASES)).toArrow().to_pylist()
    )

    def get_non_null_fields(row: dict) -> dict:
        return {key: row[key] for key in EVENT_COLUMNS if row[key] is not None}

    assert {
        row["value"]: (get_non_null_fields(row), row["reason"])
        for row in validated_rows
    } == MESSAGE_CASES


def test_keep_corrupt_preserves_corrupt_payloads(spark):
    payloads_df = decode_payload(
        make_messages_df(spark, [b'{"ts": 1}', b'{"ts": "x"}', b"{oops"])
    )
    parsed_df = parse_events(payloads_df, keep_corrupt=True)
    assert set(collect_sorted_rows(parsed_df, "ts", "corrupt_payload")) == {
        (1, None),
        (None, '{"ts": "x"}'),
        (None, "{oops"),
    }


@settings(max_examples=10, deadline=None, database=None)
@given(events=st.lists(EVENT_STRATEGY, min_size=1, max_size=20))
def test_encode_parse_round_trip(spark, events):
    events_df = make_events_df(spark, events)
    messages_df = encode_events(events_df)
    assert collect_sorted_rows(parse_messages(messages_df)) == collect_sorted_rows(
        events_df
    )
    for (value,) in collect_sorted_rows(messages_df):
        assert b"\n" not in value
        assert list(json.loads(value)) == list(WIRE_TYPES)
        assert {
            key.lower(): field for key, field in json.loads(value).items()
        } in events


def test_filtering_parsed_events_does_not_reparse_json(spark, sample_dir):
    messages_df = Dataset(spark, sample_dir).read("topic_messages")
    plan = get_physical_plan(clean_events(parse_messages(messages_df)))
    assert plan.count("StructField(userId") == 1
