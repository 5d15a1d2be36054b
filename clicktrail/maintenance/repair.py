"""Recovery of events from quarantined messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.values import try_parse_int
from clicktrail.operators.events import is_click
from clicktrail.operators.messages import payload_columns
from clicktrail.schemas import EVENT_SCHEMA

# Reads numeric fields as strings and accepts the userId alias that some producers send.
_LENIENT_EVENT_SCHEMA = "event_id string, event_time timestamp, user_id string, userId string, action string, value string"


def repair_quarantined_messages(quarantined: DataFrame) -> DataFrame:
    """Parse the quarantined messages whose event is complete but incorrectly formatted.

    Handles quoted integers, a user id sent as ``userId``, and a missing action, which is inferred from the
    topic. Nothing else is inferred, so messages missing an id, time, user or value are dropped.
    """
    metadata_cols = ["source", "msg_partition", "msg_offset", "reason"]
    repaired_cols = {
        "user_id": try_parse_int(F.coalesce("user_id", "userId")),
        "action": F.coalesce(
            "action", F.when(is_click(), "click").otherwise("purchase")
        ),
        "value": try_parse_int(F.col("value")),
    }
    return (
        quarantined.select(
            *metadata_cols,
            "msg_timestamp",
            payload_columns(_LENIENT_EVENT_SCHEMA, "msg_value")
        )
        .withColumns(repaired_cols)
        .dropna(subset=EVENT_SCHEMA.names)
        .select(
            *metadata_cols,
            *EVENT_SCHEMA.names,
            F.col("msg_timestamp").alias("processing_ts")
        )
    )
