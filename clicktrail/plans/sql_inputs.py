"""Shared SQL fragments for the jobs' DuckDB reference queries.

The queries run over views named after the shop's tables. They define each job's expected output,
favouring readability over scalability, and return timezone-naive UTC timestamps.
"""

# Attribution join condition between a purchase ``p`` and a click ``c``.
ATTRIBUTION_CONDITION = "p.user_id = c.user_id AND c.event_time <= p.event_time AND p.event_time < c.event_time + INTERVAL 1 MINUTE"

_ISO_TIME_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
)


def _archive_sql(table: str) -> str:
    return f"""
        SELECT event_id, timezone('UTC', event_time) AS event_time, user_id, action, value,
               timezone('UTC', processing_ts) AS processing_ts,
               timezone('UTC', processing_ts)::DATE AS processing_date
        FROM {table}"""


def _integer_field_sql(field: str, sql_type: str) -> str:
    is_integer = f"json_type(payload, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN try_cast(payload ->> '{field}' AS {sql_type}) END"
    )


def _decoded_topic_sql(table: str) -> str:
    return f"""
        SELECT msg_partition, msg_offset, msg_value, topic, payload,
               payload ->> 'event_id' AS event_id,
               coalesce(
                   make_timestamp({_integer_field_sql("event_time", "BIGINT")} * 1000000),
                   CASE WHEN NOT regexp_full_match(payload ->> 'event_time', '{_ISO_TIME_PATTERN}') THEN NULL
                        WHEN regexp_matches(payload ->> 'event_time', '[T ].*[Z+-]')
                        THEN timezone('UTC', try_cast(payload ->> 'event_time' AS TIMESTAMPTZ))
                        ELSE try_cast(payload ->> 'event_time' AS TIMESTAMP) END) AS event_time,
               {_integer_field_sql("user_id", "INTEGER")} AS user_id,
               payload ->> 'action' AS action,
               {_integer_field_sql("value", "INTEGER")} AS value,
               timezone('UTC', msg_timestamp) AS processing_ts,
               timezone('UTC', msg_timestamp)::DATE AS processing_date
        FROM (SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS payload
              FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS parsed FROM {table}))"""


_INPUT_CTES = f"""
    WITH clicks AS ({_archive_sql("click_events")}),
    purchases AS ({_archive_sql("purchase_events")}),
    both_archives AS (
        SELECT 'clicks' AS source, * FROM clicks UNION ALL SELECT 'purchases', * FROM purchases),
    distinct_clicks AS (SELECT DISTINCT event_id, event_time, user_id, value FROM clicks),
    distinct_purchases AS (SELECT DISTINCT event_id, event_time, user_id, value FROM purchases),
    topic_clicks AS ({_decoded_topic_sql("click_messages")}),
    topic_purchases AS ({_decoded_topic_sql("purchase_messages")}),
    both_topics AS (
        SELECT 'clicks' AS source, * FROM topic_clicks UNION ALL SELECT 'purchases', * FROM topic_purchases),
    cities AS (SELECT user_id, min(city) AS city FROM user_profiles GROUP BY user_id),
    export_cells AS (
        SELECT file_name, line_no,
               [nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
                FOR cell IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
        FROM user_csv_lines WHERE trim(line_text, ' ') <> ''
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)),
    export_users AS (
        SELECT file_name, line_no, len(cells) AS cell_count,
               CASE WHEN cells[1] SIMILAR TO '[+-]?[0-9]+' THEN try_cast(cells[1] AS INTEGER) END AS user_id,
               cells[2] AS name, cells[3] AS last_name, cells[4] AS city, cells[5] AS phone
        FROM export_cells)"""


def build_query(select_sql: str) -> str:
    """Prepend the CTEs for the decoded, typed and cleaned inputs to a ``SELECT`` statement."""
    return f"{_INPUT_CTES}\nSELECT * FROM ({select_sql})"


def sliding_windows_sql(relation: str) -> str:
    """Build a subquery that emits each row once for each of the two sliding windows containing its event time."""
    return f"""(
        SELECT *, window_start + INTERVAL 10 SECOND AS window_end
        FROM (SELECT *, time_bucket(INTERVAL 5 SECOND, event_time) - to_seconds(unnest([0, 5])) AS window_start
              FROM {relation} WHERE event_time IS NOT NULL))"""


def sessionize_sql(relation: str) -> str:
    """Build a subquery that adds ``session_start`` to each row, dropping rows with a null user or event time."""
    return f"""(
        SELECT *, max(opened) OVER (PARTITION BY user_id ORDER BY event_time) AS session_start
        FROM (SELECT *, CASE WHEN event_time <= lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                                                + INTERVAL 30 MINUTE
                             THEN NULL ELSE event_time END AS opened
              FROM {relation} WHERE user_id IS NOT NULL AND event_time IS NOT NULL))"""
