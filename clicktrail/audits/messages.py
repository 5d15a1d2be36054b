"""Audits of raw messages. Each expects message envelopes with a ``source`` column identifying the input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.payloads import field_types, is_json_object, outline
from clicktrail.functions.time import floor_div, utc_date
from clicktrail.operators.messages import payload_columns
from clicktrail.schemas import EVENT_SCHEMA, Schema, to_struct_type

OFFSETS_PER_BLOCK = 50_000


def with_validation_error(
    messages: DataFrame, schema: Schema = EVENT_SCHEMA
) -> DataFrame:
    """Decode each message and add its first validation error, treating all schema fields as required.

    ``reason`` is ``empty``, ``unreadable`` or the name of the first field that decodes to null. It is null
    for valid messages.
    """
    decoded = messages.select(
        "source",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("value").alias("msg_value"),
        payload_columns(schema),
    )
    first_null_field = F.coalesce(
        *[F.when(F.col(name).isNull(), name) for name in to_struct_type(schema).names]
    )
    # Valid messages short-circuit on the first branch, so only invalid ones are parsed a second time.
    reason = (
        F.when(first_null_field.isNull(), None)
        .when(F.coalesce(F.octet_length("msg_value"), F.lit(0)) == 0, "empty")
        .when(~is_json_object(F.col("msg_value")), "unreadable")
        .otherwise(first_null_field)
    )
    return decoded.withColumn("reason", reason)


def audit_schema_drift(messages: DataFrame, schema: Schema = EVENT_SCHEMA) -> DataFrame:
    """Count messages by source, date, top-level field and JSON type.

    Messages are pre-aggregated by outline (the payload with values masked), so only a few outlines are parsed.
    """
    group_keys = ["source", "processing_date"]
    outline_counts = (
        messages.groupBy(
            "source",
            utc_date("timestamp").alias("processing_date"),
            outline("value").alias("outline"),
        )
        .count()
        .withColumn("fields", field_types(F.col("outline")))
    )
    return (
        outline_counts.select(
            *group_keys, "count", F.inline(_deduplicate_fields(F.col("fields")))
        )
        .groupBy(*group_keys, "field_name", "json_type")
        .agg(F.sum("count").alias("messages"))
        .withColumn("declared", F.col("field_name").isin(to_struct_type(schema).names))
    )


def _deduplicate_fields(fields: Column) -> Column:
    reversed_names = F.reverse(fields["field_name"])
    return F.filter(
        fields,
        lambda field, index: F.array_position(reversed_names, field["field_name"])
        == F.size(fields) - index,
    )


def audit_offsets(
    messages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Report the message count, missing offsets and out-of-order timestamps for each topic partition.

    Partitions can be heavily skewed, so consecutive messages are first compared within blocks of offsets,
    and then only across block boundaries.
    """
    message_ranges = messages.select(
        "source",
        F.col("partition").alias("msg_partition"),
        floor_div(F.col("offset"), offsets_per_block).alias("block"),
        *[
            F.col(name).alias(f"{prefix}_{name}")
            for name in ("offset", "timestamp")
            for prefix in ("first", "last")
        ],
        F.lit(1).alias("messages"),
        F.lit(0).alias("gaps"),
        F.lit(0).alias("time_reversals"),
    )
    block_ranges = _merge_offset_ranges(
        message_ranges, ["source", "msg_partition", "block"]
    )
    return _merge_offset_ranges(block_ranges, ["source", "msg_partition"]).select(
        "source",
        "msg_partition",
        "messages",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") - F.col("messages") + 1).alias(
            "missing_offsets"
        ),
        "gaps",
        "time_reversals",
    )


def _merge_offset_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge offset ranges into one per key, counting gaps and timestamp reversals at their boundaries."""
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    boundary_checks = {
        "is_gap": F.col("first_offset") - F.lag("last_offset").over(offset_window) > 1,
        "is_reversal": F.col("first_timestamp")
        < F.lag("last_timestamp").over(offset_window),
    }
    return (
        ranges.withColumns(boundary_checks)
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.min_by("first_timestamp", "first_offset").alias("first_timestamp"),
            F.max_by("last_timestamp", "last_offset").alias("last_timestamp"),
            F.sum("messages").alias("messages"),
            (F.sum("gaps") + F.count_if("is_gap")).alias("gaps"),
            (F.sum("time_reversals") + F.count_if("is_reversal")).alias(
                "time_reversals"
            ),
        )
    )
