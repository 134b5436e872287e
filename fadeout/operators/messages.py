"""Convert between topic messages, file lines and events, in batch or streaming mode."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, create_map, explode, lit, when

from fadeout.functions import wire
from fadeout.functions.events import has_user
from fadeout.functions.numbers import finite_or_null
from fadeout.schema import WIRE_TYPES


def decode_payload(messages: DataFrame) -> DataFrame:
    """Decode ``value`` into a ``payload`` string column, which is null for invalid UTF-8."""
    return messages.withColumn("payload", wire.decode_utf8("value"))


def parse_events(
    payloads: DataFrame, keep: Sequence[str] = (), keep_corrupt: bool = False
) -> DataFrame:
    """Parse each ``payload`` into the 18 event fields, passing through the ``keep`` columns.

    No rows are dropped. A numeric type mismatch nulls only that field, while a payload that is not
    a complete JSON object nulls every field. In both cases, ``keep_corrupt`` preserves the raw
    text in ``corrupt_payload``.
    """
    columns = [*keep, *_event_fields()]
    if keep_corrupt:
        is_corrupt = col("_event").isNull() | _has_type_mismatch()
        columns.append(when(is_corrupt, col("payload")).alias("corrupt_payload"))
    return _with_parsed_event(payloads).select(*columns)


def parse_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each topic message's ``value`` into one event."""
    return parse_events(decode_payload(messages), keep)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the event fields and a rejection ``reason``, which is null for valid messages."""
    parse_error = (
        when(col("value").isNull() | wire.is_blank("payload"), "empty")
        .when(col("_event").isNull(), "malformed")
        .when(_has_type_mismatch(), "mistyped")
    )
    id_error = when(~has_user(), "no_user").when(
        col("sessionid").isNull(), "no_session"
    )
    return (
        _with_parsed_event(decode_payload(messages))
        .select(*messages.columns, *_event_fields(), parse_error.alias("reason"))
        .withColumn("reason", coalesce("reason", id_error))
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a keyless message with a UTF-8 JSON ``value`` that round-trips."""
    return events.select(wire.event_to_json().cast("binary").alias("value"))


def lines_to_messages(lines: DataFrame) -> DataFrame:
    """Wrap each raw ``line`` in a keyless message, with the other columns as ``headers``."""
    header_names = [name for name in lines.columns if name != "line"]
    entries = [
        expr for name in header_names for expr in (lit(name), col(name).cast("string"))
    ]
    return lines.select(
        col("line").cast("binary").alias("value"),
        create_map(*entries).cast("map<string,string>").alias("headers"),
    )


def _with_parsed_event(payloads: DataFrame) -> DataFrame:
    # The explode blocks predicate pushdown, so downstream filters do not each reparse the payload.
    parsed = payloads.withColumn(
        "_envelope", explode(array(wire.parse_envelope("payload")))
    )
    return parsed.withColumn("_event", wire.extract_event(col("_envelope"), "payload"))


def _event_fields() -> list[Column]:
    fields = {key.lower(): col("_event")[key] for key in WIRE_TYPES}
    fields["length"] = finite_or_null(fields["length"])
    return [field.alias(name) for name, field in fields.items()]


def _has_type_mismatch() -> Column:
    # A number that overflows a double is parsed as infinity instead of being reported as an error.
    length = col("_event.length")
    return col("_envelope.fault").isNotNull() | ~finite_or_null(length).eqNullSafe(
        length
    )
