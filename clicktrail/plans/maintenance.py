"""Table maintenance jobs. Jobs that modify a table work on a copy in a new shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.audits.messages import with_validation_error
from clicktrail.maintenance.archive import merge_messages, rebuild_enriched_day
from clicktrail.maintenance.profiles import (
    upsert_profiles,
    diff_profiles,
    read_latest_profiles,
)
from clicktrail.maintenance.repair import repair_quarantined_messages
from clicktrail.maintenance.totals import WindowTotals
from clicktrail.operators.events import get_arrival_dates, get_latest_date
from clicktrail.plans.backfills import enrich_clicks
from clicktrail.plans.sql_inputs import sliding_windows_sql, build_query
from clicktrail.sources.files import new_work_dir, scratch_dir, store
from clicktrail.sources.shop import Shop
from clicktrail.sources.user_files import read_users
from clicktrail.sources.versioned import VersionedTable


def merge_topic_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the click topic into the click archive, inserting only events that are not already archived."""
    shop = Shop(spark, data_dir)
    archive = VersionedTable(
        spark, new_work_dir(spark, "click_archive"), "processing_date"
    )
    archive.overwrite(shop.clicks().withColumn("origin", F.lit("archive")))
    merge_messages(archive, shop.click_topic().read(spark))
    return archive.read().drop("processing_date")


MERGED_ARCHIVE_SQL = build_query("""
    SELECT event_id, event_time, user_id, value, processing_ts, 'archive' AS origin FROM clicks
    UNION ALL
    SELECT event_id, event_time, user_id, value, processing_ts, 'topic'
    FROM topic_clicks ANTI JOIN clicks USING (event_id) WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY processing_ts, msg_partition, msg_offset) = 1
""")


def upsert_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest CSV export into the stored user profile table."""
    shop = Shop(spark, data_dir)
    profiles = VersionedTable(spark, new_work_dir(spark, "user_profiles"))
    profiles.overwrite(shop.profiles())
    upsert_profiles(profiles, shop.restore_user_export())
    return profiles.read()


UPDATED_PROFILES_SQL = build_query("""
    SELECT user_id, name, last_name, city, phone, 'kept' AS status
    FROM user_profiles ANTI JOIN export_users USING (user_id)
    UNION ALL
    SELECT user_id, name, last_name, city, phone,
           if(user_id IN (SELECT user_id FROM user_profiles), 'replaced', 'inserted')
    FROM export_users WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) = 1
""")


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored profiles against the latest CSV export, listing added users, removed users and changed fields."""
    shop = Shop(spark, data_dir)
    return diff_profiles(
        shop.profiles(), read_latest_profiles(spark, shop.restore_user_export())
    )


_UNPIVOT_FIELDS_SQL = "unnest(['name', 'last_name', 'city', 'phone']) AS field, unnest([name, last_name, city, phone]) AS text"
CHANGED_FIELDS_SQL = build_query(f"""
    WITH stored AS (SELECT user_id, {_UNPIVOT_FIELDS_SQL} FROM user_profiles WHERE user_id IS NOT NULL),
    listed AS (SELECT user_id, {_UNPIVOT_FIELDS_SQL} FROM export_users WHERE user_id IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) = 1)
    SELECT user_id, field,
           CASE WHEN count(s.field) = 0 THEN 'joined' WHEN count(l.field) = 0 THEN 'left' ELSE 'changed' END AS change,
           min(s.text) AS old_value, min(l.text) AS new_value
    FROM stored s FULL JOIN listed l USING (user_id, field)
    GROUP BY ALL HAVING change <> 'changed' OR bool_and(s.text IS DISTINCT FROM l.text)
""")


def repair_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events from messages whose only errors are a quoted number, renamed user id field or missing action."""
    return repair_quarantined_messages(
        with_validation_error(Shop(spark, data_dir).messages()).filter(
            F.col("reason").isNotNull()
        )
    )


REPAIRED_EVENTS_SQL = build_query("""
    WITH lenient AS (
        SELECT source, msg_partition, msg_offset,
               CASE WHEN user_id IS NULL THEN 'user_id' WHEN action IS NULL THEN 'action'
                    WHEN value IS NULL THEN 'value' END AS reason,
               event_id, event_time,
               try_cast(regexp_extract(coalesce(payload ->> 'user_id', payload ->> 'userId'), '^[+-]?[0-9]+$')
                        AS INTEGER) AS user_id,
               coalesce(action, rtrim(source, 's')) AS action,
               try_cast(regexp_extract(payload ->> 'value', '^[+-]?[0-9]+$') AS INTEGER) AS value,
               processing_ts
        FROM both_topics)
    FROM lenient WHERE COLUMNS(*) IS NOT NULL
""")


def restate_late_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's purchases, including all late arrivals, into one stored total per sliding window."""
    totals = WindowTotals(spark, new_work_dir(spark, "window_totals"))
    purchases = Shop(spark, data_dir).purchases().drop("event_id", "user_id")
    with scratch_dir(spark, "purchases_by_day") as staging_dir:
        # Partition by processing date first so that each load reads one partition instead of the whole archive.
        partitioned_purchases = store(
            purchases, staging_dir, partition_by=("processing_date",)
        )
        for processing_date in get_arrival_dates(partitioned_purchases):
            totals.load(partitioned_purchases, processing_date)
    return totals.read()


RESTATED_TOTALS_SQL = build_query(f"""
    SELECT window_start, window_end, count(*) AS purchases_cnt, sum(value)::BIGINT AS purchases_sum,
           count(DISTINCT processing_date)::INTEGER AS loads, max(processing_date) AS last_load
    FROM {sliding_windows_sql("purchases")} GROUP BY window_start, window_end
""")


def rebuild_latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enrich the last day of stored clicks with the latest profiles, and overwrite only that partition."""
    shop = Shop(spark, data_dir)
    enriched_table = VersionedTable(
        spark, new_work_dir(spark, "clicks_enriched"), "processing_date"
    )
    enriched_table.overwrite(enrich_clicks(spark, data_dir))
    users = read_users(spark, shop.restore_user_export())
    rebuild_enriched_day(
        enriched_table, shop.clicks(), users, get_latest_date(shop.clicks())
    )
    return enriched_table.read()


REBUILT_ENRICHED_CLICKS_SQL = build_query("""
    SELECT c.user_id, event_id, event_time AS click_ts, value, processing_ts, processing_date,
           name, last_name, city, phone
    FROM (SELECT *, processing_date = max(processing_date) OVER () AS rebuilt FROM clicks) c
    LEFT JOIN (SELECT false AS rebuilt, user_id, name, last_name, city, phone FROM user_profiles
               UNION ALL SELECT true, user_id, name, last_name, city, phone FROM export_users)
    USING (rebuilt, user_id)
""")
