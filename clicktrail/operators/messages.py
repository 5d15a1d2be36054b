"""Serialization and deserialization of topic messages, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.payloads import (
    TIMESTAMP_FORMAT_MICROS,
    TIMESTAMP_FORMAT_MILLIS,
    parse_payload,
    serialize_payload,
)
from clicktrail.operators.events import with_processing_date
from clicktrail.schemas import ATTRIBUTION_SCHEMA, EVENT_SCHEMA, Schema, to_struct_type


def payload_columns(schema: Schema, payload_column: str = "value") -> Column:
    """Expand a message's payload into one column per field.

    Using a generator ensures the JSON is parsed exactly once. With a plain projection, Spark would duplicate
    the parsing expression in every pushed-down filter.
    """
    return F.inline(
        F.array(parse_payload(F.col(payload_column), to_struct_type(schema)))
    )


def decode_events(messages: DataFrame, schema: Schema = EVENT_SCHEMA) -> DataFrame:
    """Decode each message into one event, with nulls for fields that can't be parsed.

    The topic determines whether an event is a click or a purchase, so ``action`` is dropped. Any additional
    fields in ``schema`` are kept.
    """
    parsed = messages.select(
        payload_columns(schema), F.col("timestamp").alias("processing_ts")
    )
    return with_processing_date(parsed.drop("action"))


def decode_topic(messages: DataFrame, schema: Schema = ATTRIBUTION_SCHEMA) -> DataFrame:
    """Decode each message into its partition, offset and typed payload fields."""
    return messages.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        payload_columns(schema),
    )


def encode_events(archive: DataFrame) -> DataFrame:
    """Serialize archived deliveries in the producers' format. Every field round-trips losslessly."""
    return archive.select(
        serialize_payload(EVENT_SCHEMA.names, TIMESTAMP_FORMAT_MICROS).alias("value")
    )


def encode_attributions(attributions: DataFrame) -> DataFrame:
    """Serialize attributed purchases in the format of the attribution topic."""
    return attributions.select(
        serialize_payload(ATTRIBUTION_SCHEMA.names, TIMESTAMP_FORMAT_MILLIS).alias(
            "value"
        )
    )
