"""Data quality audits of the shop's inputs."""

from pyspark.sql import DataFrame, SparkSession

from clicktrail.audits import lateness, messages, resends, silences, users
from clicktrail.plans.sql_inputs import build_query
from clicktrail.sources.shop import Shop


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate click ids and report whether their records conflict."""
    return resends.find_duplicate_ids(Shop(spark, data_dir).clicks())


REPEATED_CLICK_IDS_SQL = build_query("""
    SELECT event_id, count(*) AS deliveries, count(DISTINCT row(event_time, user_id, value)) AS versions
    FROM clicks GROUP BY event_id HAVING deliveries > 1
""")


def resend_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resent clicks that deduplication would miss under each candidate state TTL."""
    return resends.count_resends_by_delay(Shop(spark, data_dir).clicks())


RESENDS_BY_DELAY_SQL = build_query("""
    SELECT memory_seconds, count(*) FILTER (copy > 1) AS resends,
           count(*) FILTER (processing_ts > first_arrival + to_seconds(memory_seconds)) AS unrecognised
    FROM unnest([20, 60, 300, 3600, 21600, 86400]) AS memories(memory_seconds)
    LEFT JOIN (SELECT processing_ts, row_number() OVER id AS copy, min(processing_ts) OVER id AS first_arrival
               FROM clicks WHERE event_id IS NOT NULL WINDOW id AS (PARTITION BY event_id)) ON true
    GROUP BY memory_seconds
""")


def lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per day how late purchases arrive, to size the lateness bound."""
    return lateness.summarize_daily_lag(Shop(spark, data_dir).purchases())


DAILY_PURCHASE_LAG_SQL = build_query("""
    SELECT processing_date, count(*) AS events, count(*) FILTER (lag_us >= 10000000) AS delayed,
           max(lag_us) AS max_lag_us
    FROM (SELECT *, epoch_us(processing_ts) - epoch_us(event_time) AS lag_us FROM purchases)
    GROUP BY processing_date
""")


def idle_input_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arrival gaps of over 20 seconds in either input, since an idle input stalls attribution for the other."""
    shop = Shop(spark, data_dir)
    return silences.find_arrival_gaps(shop.clicks(), shop.purchases())


INPUT_SILENCES_SQL = build_query("""
    SELECT source, gap_start, gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap_us,
           (SELECT count(*) FROM both_archives o
            WHERE o.source <> g.source AND o.processing_ts > gap_start AND o.processing_ts < gap_end) AS other_events
    FROM (SELECT source, lag(processing_ts) OVER (PARTITION BY source ORDER BY processing_ts) AS gap_start,
                 processing_ts AS gap_end
          FROM both_archives) g
    WHERE gap_end > gap_start + INTERVAL 20 SECOND
""")


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields and types producers send each day, since decoding silently ignores schema drift."""
    return messages.audit_schema_drift(Shop(spark, data_dir).messages())


PAYLOAD_FIELDS_SQL = build_query("""
    SELECT source, processing_date, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(field.type) END AS json_type,
           count(*) AS messages,
           field.key IN ('event_id', 'event_time', 'user_id', 'action', 'value') AS declared
    FROM both_topics, json_each(payload) AS field
    GROUP BY ALL
""")


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check topic partitions for skew, missing offsets and out-of-order record timestamps."""
    return messages.audit_offsets(Shop(spark, data_dir).messages())


PARTITION_OFFSETS_SQL = build_query("""
    SELECT source, msg_partition, count(*) AS messages,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
           count(*) FILTER (step > 1) AS gaps, count(*) FILTER (runs_back) AS time_reversals
    FROM (SELECT source, msg_partition, msg_offset, msg_offset - lag(msg_offset) OVER log AS step,
                 processing_ts < lag(processing_ts) OVER log AS runs_back
          FROM both_topics WINDOW log AS (PARTITION BY source, msg_partition ORDER BY msg_offset))
    GROUP BY source, msg_partition
""")


def validate_user_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the lines of the user CSV files against their schema and flag duplicate ids."""
    return users.export_problems(Shop(spark, data_dir).user_lines())


USER_EXPORT_PROBLEMS_SQL = build_query("""
    SELECT file_name, line_no, 'cell_count' AS problem FROM export_users WHERE cell_count <> 5
    UNION ALL SELECT file_name, line_no, 'bad_id' FROM export_users WHERE user_id IS NULL
    UNION ALL SELECT file_name, line_no, 'missing_text' FROM export_users
    WHERE name || last_name || city || phone IS NULL
    UNION ALL SELECT file_name, line_no, 'repeated_id' FROM export_users
    QUALIFY count(user_id) OVER (PARTITION BY user_id) > 1
""")


def unknown_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active users without a profile, with the counts and revenue of their unenriched events."""
    shop = Shop(spark, data_dir)
    return users.find_users_without_profile(
        shop.clicks(), shop.purchases(), shop.profiles()
    )


USERS_WITHOUT_PROFILE_SQL = build_query("""
    SELECT user_id, count(*) FILTER (source = 'clicks') AS clicks, count(*) FILTER (source = 'purchases') AS purchases,
           coalesce(sum(value) FILTER (source = 'purchases'), 0)::BIGINT AS revenue,
           min(processing_ts) AS first_seen, max(processing_ts) AS last_seen
    FROM both_archives ANTI JOIN user_profiles USING (user_id)
    WHERE user_id IS NOT NULL GROUP BY user_id
""")


def click_burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 30 clicks in a minute, such as bots and shared terminals."""
    return users.find_burst_clickers(Shop(spark, data_dir).clicks())


BURST_CLICKERS_SQL = build_query("""
    SELECT user_id, max(recent) AS peak_clicks, first(event_time ORDER BY recent DESC, event_time) AS peak_time,
           count(*) AS total_clicks
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_time)
                                   RANGE 59999999 PRECEDING) AS recent
          FROM distinct_clicks WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
    GROUP BY user_id HAVING peak_clicks >= 30
""")
