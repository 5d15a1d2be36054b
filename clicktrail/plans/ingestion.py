"""Ingestion and publishing jobs for user CSV files, topics and file streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.defaults import CLICK_TOPIC, PURCHASE_TOPIC
from clicktrail.functions.time import MINUTE, floor_time, micros_between
from clicktrail.functions.values import is_in_valid_range
from clicktrail.operators.events import (
    arrived_before,
    as_clicks,
    as_purchases,
    get_latest_date,
    with_processing_date,
)
from clicktrail.operators.messages import decode_events, encode_events
from clicktrail.plans.sql_inputs import build_query
from clicktrail.schemas import ARCHIVED_EVENT_SCHEMA
from clicktrail.session import parallel_map
from clicktrail.sources.file_streams import stream_folder
from clicktrail.sources.files import new_work_dir
from clicktrail.sources.shop import Shop
from clicktrail.sources.topics import FolderTopic
from clicktrail.sources.user_files import read_users
from clicktrail.streaming.quarantine import Quarantine
from clicktrail.streaming.runner import await_all, drain_to_table

EVENT_DDL = (
    "event_id STRING, event_time TIMESTAMP, user_id INT, action STRING, value INT"
)


def scan_users_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user CSV files with an explicit schema, setting malformed fields to null."""
    return read_users(spark, Shop(spark, data_dir).restore_user_export())


EXPORTED_USERS_SQL = build_query(
    "SELECT user_id, name, last_name, city, phone FROM export_users"
)


def decode_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each click message into one typed row, setting unparseable fields to null."""
    return as_clicks(decode_events(Shop(spark, data_dir).click_topic().read(spark)))


DECODED_CLICKS_SQL = build_query("""
    SELECT event_id, event_time AS click_ts, user_id, value, processing_ts, processing_date FROM topic_clicks
""")


def decode_purchases_ddl_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each purchase message into one typed row using a DDL schema string."""
    return as_purchases(
        decode_events(Shop(spark, data_dir).purchase_topic().read(spark), EVENT_DDL)
    )


DECODED_PURCHASES_SQL = build_query("""
    SELECT event_id, event_time AS purchase_ts, user_id, value, processing_ts, processing_date
    FROM topic_purchases
""")


def subscribe_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the purchase topic at the latest offsets before its last day, and return the messages received.

    The subscriber is stopped while the last day is published. On restart it resumes from its initial offsets.
    """
    messages = Shop(spark, data_dir).purchase_topic().read(spark)
    # One row per topic partition.
    end_offsets = (
        messages.filter(
            arrived_before(get_latest_date(messages, "timestamp"), "timestamp")
        )
        .groupBy("partition")
        .agg(F.max("offset").alias("end_offset"))
    )
    with_end_offsets = messages.join(F.broadcast(end_offsets), "partition", "left")
    is_before_subscription = F.coalesce(
        F.col("offset") <= F.col("end_offset"), F.lit(False)
    )

    work_dir = new_work_dir(spark, "subscription")
    topic = FolderTopic(PURCHASE_TOPIC, f"{work_dir}/{PURCHASE_TOPIC}", start="latest")

    def run_subscriber() -> DataFrame:
        received_messages = topic.subscribe(spark, f"{work_dir}/checkpoint").select(
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            "topic",
            F.col("timestamp").alias("msg_timestamp"),
            F.octet_length("value").alias("payload_bytes"),
        )
        return drain_to_table(received_messages, "received_messages", work_dir)

    topic.publish(with_end_offsets.filter(is_before_subscription))
    run_subscriber()
    topic.publish(with_end_offsets.filter(~is_before_subscription))
    return run_subscriber()


MESSAGES_AFTER_SUBSCRIBING_SQL = build_query("""
    SELECT msg_partition, msg_offset, topic, processing_ts AS msg_timestamp,
           octet_length(msg_value)::INTEGER AS payload_bytes
    FROM topic_purchases
    QUALIFY (msg_offset <= max(msg_offset)
             FILTER (WHERE processing_date < (SELECT max(processing_date) FROM topic_purchases))
             OVER (PARTITION BY msg_partition)) IS NOT TRUE
""")


def source_parquet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Parquet files from a directory, each exactly once, into a table partitioned by processing date.

    The click archive is written to the directory in two batches, the second containing its last day.
    """
    archive = Shop(spark, data_dir).click_archive()
    is_before_latest_date = arrived_before(get_latest_date(archive))
    work_dir = new_work_dir(spark, "landing")
    input_dir = f"{work_dir}/inbox"
    click_stream = with_processing_date(
        stream_folder(spark, input_dir, ARCHIVED_EVENT_SCHEMA)
    )

    def ingest_batch(clicks: DataFrame) -> DataFrame:
        clicks.write.mode("append").parquet(input_dir)
        return drain_to_table(click_stream, "landed_clicks", work_dir)

    ingest_batch(archive.filter(is_before_latest_date))
    return ingest_batch(archive.filter(~is_before_latest_date))


LANDED_CLICKS_SQL = build_query("SELECT * FROM clicks")


def stream_filter_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter a stream to purchases with values in the valid range, and add the purchase minute and arrival lag."""
    purchases = Shop(spark, data_dir).purchase_archive_stream()
    valid_purchases = purchases.filter(
        (F.col("action") == "purchase") & is_in_valid_range()
    ).select(
        "event_id",
        "user_id",
        "value",
        floor_time("event_time", MINUTE).alias("purchase_minute"),
        micros_between("event_time", "processing_ts").alias("lag_us"),
    )
    return drain_to_table(valid_purchases, "plausible_purchases")


PLAUSIBLE_PURCHASES_SQL = build_query("""
    SELECT event_id, user_id, value, date_trunc('minute', event_time) AS purchase_minute,
           epoch_us(processing_ts) - epoch_us(event_time) AS lag_us
    FROM purchases WHERE action = 'purchase' AND value BETWEEN 1 AND 1000
""")


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both archives to their topics in the producers' format, and return the published messages."""
    shop = Shop(spark, data_dir)
    work_dir = new_work_dir(spark, "topics")

    def publish_archive(topic_name: str, archive: DataFrame) -> DataFrame:
        topic = FolderTopic(topic_name, f"{work_dir}/{topic_name}")
        topic.publish(encode_events(archive))
        return topic.read(spark).select("topic", F.col("value").cast("string"))

    archives = [shop.click_archive(), shop.purchase_archive()]
    clicks, purchases = parallel_map(
        spark, publish_archive, [CLICK_TOPIC, PURCHASE_TOPIC], archives
    )
    return clicks.union(purchases)


PUBLISHED_EVENTS_SQL = build_query("""
    SELECT 'stream-' || source AS topic,
           '{' || concat_ws(',',
               '"event_id":' || to_json(event_id),
               '"event_time":' || strftime(event_time, '"%Y-%m-%dT%H:%M:%S.%fZ"'),
               '"user_id":' || user_id,
               '"action":' || to_json(action),
               '"value":' || value) || '}' AS value
    FROM both_archives
""")


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both topics into valid events and quarantined messages, and return the latter with failure reasons."""
    shop = Shop(spark, data_dir)
    work_dir = new_work_dir(spark, "quarantine")
    job = Quarantine(
        spark,
        shop.click_topic(),
        shop.purchase_topic(),
        work_dir,
        f"{work_dir}/checkpoints",
    )
    await_all(job.start(drain=True))
    return job.quarantined().select(
        "source", "msg_partition", "msg_offset", "msg_timestamp", "reason"
    )


BAD_MESSAGES_SQL = build_query("""
    SELECT source, msg_partition, msg_offset, processing_ts AS msg_timestamp,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
                WHEN payload IS NULL THEN 'unreadable'
                WHEN event_id IS NULL THEN 'event_id'
                WHEN event_time IS NULL THEN 'event_time'
                WHEN user_id IS NULL THEN 'user_id'
                WHEN action IS NULL THEN 'action'
                WHEN value IS NULL THEN 'value' END AS reason
    FROM both_topics WHERE reason IS NOT NULL
""")
