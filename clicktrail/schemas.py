"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Schema = StructType | str


def to_struct_type(schema: Schema) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing DDL strings such as ``'event_id STRING, value INT'``."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not isinstance(struct, StructType):
        raise ValueError(f"A schema must list named fields, not {schema!r}")
    return struct


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# A record in the user CSV files.
USER_SCHEMA = _build_schema(
    user_id=IntegerType(),
    name=StringType(),
    last_name=StringType(),
    city=StringType(),
    phone=StringType(),
)

# The JSON payload of a click or a purchase.
EVENT_SCHEMA = _build_schema(
    event_id=StringType(),
    event_time=TimestampType(),
    user_id=IntegerType(),
    action=StringType(),
    value=IntegerType(),
)

# The JSON payload of the attribution topic. Backfills publish the archive's 64-bit user ids.
ATTRIBUTION_SCHEMA = _build_schema(
    event_id=StringType(),
    user_id=LongType(),
    value=IntegerType(),
    click_id=StringType(),
    click_time=TimestampType(),
)

# The message envelope of Spark's Kafka source. All topic implementations return these columns.
ENVELOPE_SCHEMA = _build_schema(
    key=BinaryType(),
    value=BinaryType(),
    topic=StringType(),
    partition=IntegerType(),
    offset=LongType(),
    timestamp=TimestampType(),
    timestampType=IntegerType(),
)

# A row of a captured topic table. Columns map to the envelope by position.
CAPTURED_MESSAGE_SCHEMA = _build_schema(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    topic=StringType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_timestamp=TimestampType(),
    msg_timestamp_type=IntegerType(),
)

# One delivery of an event in the typed archive.
ARCHIVED_EVENT_SCHEMA = _build_schema(
    event_id=StringType(),
    event_time=TimestampType(),
    user_id=LongType(),
    action=StringType(),
    value=IntegerType(),
    processing_ts=TimestampType(),
)

# A row of the user profile table.
PROFILE_SCHEMA = _build_schema(
    user_id=LongType(),
    name=StringType(),
    last_name=StringType(),
    city=StringType(),
    phone=StringType(),
)

# Profile columns that contain personal data (PII).
PERSONAL_FIELDS = PROFILE_SCHEMA.names[1:]

# One line of a text file, in a table captured from a directory.
FILE_LINE_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
