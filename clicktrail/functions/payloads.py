"""Parsing and serialization of JSON message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.schemas import Schema

# Producers write timestamps with microsecond precision; the attribution topic uses milliseconds.
TIMESTAMP_FORMAT_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_FORMAT_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

# Require ISO-8601 timestamps with a full date. By default, Spark also accepts a bare year or time of day.
_STRICT_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd[['T'][' ']HH:mm[:ss[.SSSSSSSSS]][XXX][X]]",
    "enableDateTimeParsingFallback": "false",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_GENERIC_OBJECT_SCHEMA = "map<string,string>"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'

# Match values directly after a key: strings without special characters, and the integer part of numbers.
_PLAIN_STRING = r'(\w": ?")[\w:.+-]++"'
_INTEGER_PART = r'(\w": ?)[1-9]\d*+'


def _decode_utf8(payload: Column) -> Column:
    return F.try_validate_utf8(payload.cast("string"))


def _has_no_trailing_content(text: Column) -> Column:
    """Return whether the text ends after the first JSON object. Spark's parser ignores trailing content."""

    def update_depth(depth: Column, brace: Column) -> Column:
        """Update the nesting depth. It becomes and stays null if anything follows the outermost closing brace."""
        return F.when(depth > 0, depth + F.when(brace == "{", 1).otherwise(-1))

    braces = F.split(
        F.substr(F.regexp_replace(text, _STRING_LITERAL + '|[^{}"]++', ""), F.lit(2)),
        "",
    )
    closes_at_end = F.rtrim(text, F.lit(" \t\r\n")).endswith("}") & (
        F.aggregate(braces, F.lit(1), update_depth) == 0
    )
    # Fast path: nearly every payload has a single closing brace as its last byte and skips the depth scan.
    return (
        F.octet_length(F.substring_index(text, "}", 1)) + 1 == F.octet_length(text)
    ) | closes_at_end


def parse_payload(payload: Column, schema: Schema) -> Column:
    """Parse UTF-8 JSON into a struct without raising on malformed input.

    A missing or mistyped field becomes null without affecting the others. All fields are null unless the
    payload is exactly one JSON object. Timestamps are ISO-8601 strings or integer epoch seconds.
    """
    return F.from_json(
        F.when(_has_no_trailing_content(payload.cast("string")), _decode_utf8(payload)),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def extract_int_field(payload: Column, field: str) -> Column:
    """Extract the first integer value of ``field`` with a regex, without parsing or validating the payload.

    This is far cheaper than :func:`parse_payload`, and accurate enough for decisions that only affect partitioning.
    """
    return F.regexp_extract(
        payload.cast("string"), rf'"{field}"\s*:\s*(-?\d+)', 1
    ).try_cast("bigint")


def is_json_object(payload: Column) -> Column:
    """Return whether the payload is a well-formed JSON object, regardless of its fields."""
    return parse_payload(payload, _GENERIC_OBJECT_SCHEMA).isNotNull()


def serialize_payload(fields: list[str], timestamp_format: str) -> Column:
    """Serialize columns to a compact JSON object, with UTC timestamps and null fields omitted."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": timestamp_format,
        "ignoreNullFields": "true",
    }
    return F.to_json(F.struct(*fields), options)


def outline(payload_col: str) -> Column:
    """Mask a payload's plain strings and integer parts, preserving field names, types and any malformed syntax."""
    strings_masked = F.regexp_replace(
        _decode_utf8(F.col(payload_col)), _PLAIN_STRING, '$1"'
    )
    return F.regexp_replace(strings_masked, _INTEGER_PART, "$1 1")


def field_types(payload: Column) -> Column:
    """Return the payload's top-level fields in order, as structs of ``field_name`` and ``json_type``.

    Parsing an object as a map of strings loses the difference between ``7`` and ``"7"``. Every string
    literal is therefore prefixed with ``s``, so the first character of a value identifies its type.
    """
    prefixed = F.regexp_replace(_decode_utf8(payload), _STRING_LITERAL, '"s$1"')
    return F.transform(
        F.map_entries(parse_payload(prefixed, _GENERIC_OBJECT_SCHEMA)),
        lambda field: F.struct(
            F.substr(field["key"], F.lit(2)).alias("field_name"),
            _json_type(F.substring(field["value"], 1, 1)).alias("json_type"),
        ),
    )


def _json_type(first_character: Column) -> Column:
    return (
        F.when(first_character == "s", "string")
        .when(first_character.isNull(), "null")
        .when(first_character == "{", "object")
        .when(first_character == "[", "array")
        .when(first_character.isin("t", "f"), "boolean")
        .otherwise("number")
    )
