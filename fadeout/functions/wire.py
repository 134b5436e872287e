"""Wire format: each event is serialized as a single UTF-8 JSON object.

``from_json`` stops after the first value, so on its own it accepts messages with trailing garbage
or a second object. To detect these, the text is wrapped in an envelope whose last field is parsed
only if the entire text is well formed. That field, ``seal``, holds a checksum of the text, so a
message cannot pass validation just by mimicking the envelope's suffix.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    from_json,
    get,
    lit,
    size,
    struct,
    to_json,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from fadeout.functions import ColumnOrName, as_column
from fadeout.schema import WIRE_SCHEMA, WIRE_TYPES

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_WHITESPACE = " \t\n\r\v\f"


def decode_utf8(value: ColumnOrName) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(as_column(value).cast("string"))


def is_blank(text: ColumnOrName) -> Column:
    """Return true if ``text`` is empty or contains only whitespace."""
    return btrim(text, lit(_WHITESPACE)) == ""


def parse_envelope(text: ColumnOrName, schema: StructType = WIRE_SCHEMA) -> Column:
    """Parse ``text`` into a struct of ``objects``, ``seal`` and ``fault`` (set on parse errors)."""
    envelope_schema = StructType().add("objects", ArrayType(schema)).add("seal", "long")
    checksum = xxhash64(text).cast("string")
    wrapped = concat(lit('{"objects":['), text, lit('],"seal":'), checksum, lit("}"))
    return from_json(
        wrapped, envelope_schema.add("fault", "string"), _STRICT_JSON_OPTIONS
    )


def is_json_object(text: ColumnOrName) -> Column:
    """Return true if ``text`` is exactly one well-formed JSON object, regardless of its schema."""
    expected_envelope = struct(
        array(struct()).alias("objects"),
        xxhash64(text).alias("seal"),
        lit(None).cast("string").alias("fault"),
    )
    return parse_envelope(text, StructType()).eqNullSafe(expected_envelope)


def extract_event(envelope: Column, text: ColumnOrName) -> Column:
    """Return the event in a parsed envelope, or null if ``text`` is not one well-formed object.

    A non-null ``fault`` means either a type mismatch, which nulls only that field, or a syntax
    error that the parser skipped. Only those rare rows are reparsed to distinguish the two.
    """
    objects = envelope["objects"]
    is_single_object = (envelope["seal"] == xxhash64(text)) & (size(objects) == 1)
    is_well_formed = envelope["fault"].isNull() | is_json_object(text)
    return when(is_single_object & is_well_formed, get(objects, 0))


def event_to_json() -> Column:
    """Serialize the row's event to JSON using the wire field names, including null fields."""
    event = struct(*[col(key.lower()).alias(key) for key in WIRE_TYPES])
    return to_json(event, {"ignoreNullFields": "false"})
