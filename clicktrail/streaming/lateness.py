"""Watermarks and end-of-stream markers.

A stream buffers open windows and unmatched purchases until later events advance the watermark past them.
A bounded input has no later events, so it is followed by an *end marker*: a sentinel event with a far-future
timestamp. The marker advances the watermark and is then filtered out, so it never reaches state or output.
All events after a marker are late, so a checkpoint that has processed one cannot be reused for new input.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktrail.defaults import LATENESS
from clicktrail.functions.time import format_duration, to_micros, micros_between
from clicktrail.operators.clock import CLOCK_COLUMN, to_clock_time, max_clock_time
from clicktrail.operators.messages import payload_columns
from clicktrail.schemas import ENVELOPE_SCHEMA
from clicktrail.sources.files import Folder

# Epoch seconds, close to the maximum representable timestamp.
_END_MARKER_TIME = 9_000_000_000_000

# The marker has an event ID and a user ID so it passes filters on those columns. It has no arrival time.
_END_MARKER_PAYLOAD = (
    f'{{"event_id":"end","event_time":{_END_MARKER_TIME},"user_id":0}}'
)
_END_MARKER_FILE = "end.json"
_ARRIVAL_COLUMNS = ("processing_ts", "processing_date")

# Watermark delay long enough that no real event is late, while an end marker still flushes the stream.
UNLIMITED_LATENESS = timedelta(days=36_500_000)


def apply_watermark(events: DataFrame, lateness: timedelta = LATENESS) -> DataFrame:
    """Add a watermark with a delay of ``lateness`` so stateful operators can drop late events and evict state.

    The watermark is defined on a derived column; see :mod:`clicktrail.operators.clock`.
    """
    clock_time = F.when(_is_end_marker(events), max_clock_time()).otherwise(
        to_clock_time("event_time")
    )
    watermarked_df = events.withColumn(CLOCK_COLUMN, clock_time).withWatermark(
        CLOCK_COLUMN, format_duration(lateness)
    )
    # Spark never pushes a filter on the watermark column below the watermark operator.
    return watermarked_df.filter(~F.col(CLOCK_COLUMN).eqNullSafe(max_clock_time()))


def correct_clock_skew(events: DataFrame, max_lead: timedelta) -> DataFrame:
    """Replace the event time with the arrival time when it is more than ``max_lead`` ahead of arrival.

    Watermarks never move backward, so one event dated next year would make all others late until then.
    """
    is_ahead = micros_between("processing_ts", "event_time") > to_micros(max_lead)
    return events.withColumn(
        "event_time",
        F.when(is_ahead, F.col("processing_ts")).otherwise(F.col("event_time")),
    )


def drop_end_markers(events: DataFrame) -> DataFrame:
    """Filter out end markers from a stream that does not need them."""
    return events.filter(~_is_end_marker(events))


def end_marker_message(spark: SparkSession) -> DataFrame:
    """Return an end marker as a topic message."""
    return _wrap_in_envelope(
        spark.range(1, numPartitions=1).select(
            F.lit(_END_MARKER_PAYLOAD).alias("value")
        )
    )


def end_marker_stream(spark: SparkSession, path: str) -> DataFrame:
    """Return a stream that emits one :func:`end_marker_message`, backed by a file in the directory ``path``."""
    folder = Folder(spark, path)
    if _END_MARKER_FILE not in folder.names():
        folder.write_note(_END_MARKER_FILE, _END_MARKER_PAYLOAD)
    return _wrap_in_envelope(spark.readStream.text(path))


def as_typed_marker(marker: DataFrame, schema: StructType) -> DataFrame:
    """Parse an end marker message into a row with the given event table schema."""
    return marker.select(payload_columns(schema))


def _is_end_marker(events: DataFrame) -> Column:
    """Match the sentinel timestamp with a null arrival time, since a real event could have the same timestamp."""
    arrival_date = F.coalesce(
        *[
            F.col(name).cast("date")
            for name in _ARRIVAL_COLUMNS
            if name in events.columns
        ],
        F.lit(None),
    )
    return (
        F.col("event_time").eqNullSafe(F.timestamp_seconds(F.lit(_END_MARKER_TIME)))
        & arrival_date.isNull()
    )


def _wrap_in_envelope(payloads: DataFrame) -> DataFrame:
    source_columns = {"value": "value"}
    return payloads.selectExpr(
        *[
            f"CAST({source_columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in ENVELOPE_SCHEMA
        ]
    )
