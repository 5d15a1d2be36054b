"""Impact of the watermark delay, measured by replaying the archive as streams with one batch per processing date."""

from pyspark.sql import DataFrame, SparkSession

from clicktrail.audits.lateness import (
    summarize_attribution_outcomes,
    reconcile_deduplication_counts,
    losses_by_delay,
    find_incomplete_windows,
)
from clicktrail.audits.state import peak_state_by_delay
from clicktrail.operators.attribute import attribute
from clicktrail.operators.deduplicate import deduplicate_stream
from clicktrail.operators.events import as_clicks, union_sources, is_click, is_purchase
from clicktrail.operators.windows import flatten_window, window_totals
from clicktrail.plans.sql_inputs import (
    ATTRIBUTION_CONDITION,
    sliding_windows_sql,
    build_query,
)
from clicktrail.session import parallel_map
from clicktrail.sources.shop import Shop
from clicktrail.streaming.lateness import (
    as_typed_marker,
    apply_watermark,
    end_marker_message,
)
from clicktrail.streaming.replay import DailyReplay

_WATERMARK_SQL = "date_trunc('millisecond', max(event_time)) - INTERVAL 20 SECOND"


def _prior_watermark_sql(table: str) -> str:
    """Return SQL for the watermark in effect when row ``e`` arrives, based on the table's earlier processing dates."""
    return f"(SELECT {_WATERMARK_SQL} FROM {table} WHERE processing_date < e.processing_date)"


_LATE_FOR_JOIN = f"(event_time <= {_prior_watermark_sql('clicks')} AND event_time <= {_prior_watermark_sql('purchases')}) IS TRUE"


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding-window totals that a stream emits, excluding late purchases and open windows."""
    replay = DailyReplay(Shop(spark, data_dir).purchases(), "closed_windows")
    return flatten_window(
        replay.run_to_table(window_totals(apply_watermark(replay.stream)))
    )


CLOSED_WINDOWS_SQL = build_query(f"""
    SELECT processing_date, window_start, window_end,
           count(*) AS purchases_cnt, sum(value)::BIGINT AS purchases_sum
    FROM {sliding_windows_sql("purchases")} e
    WHERE (window_end <= {_prior_watermark_sql("purchases")}) IS NOT TRUE AND window_end <= (SELECT {_WATERMARK_SQL} FROM purchases)
    GROUP BY ALL
""")


def stream_late_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a click stream and count each day's late, duplicate and retained rows."""
    clicks = Shop(spark, data_dir).clicks()
    replay = DailyReplay(clicks, "timely_clicks")
    deduplicated_clicks = replay.run_to_table(
        as_clicks(deduplicate_stream(apply_watermark(replay.stream)))
    )
    return reconcile_deduplication_counts(clicks, deduplicated_clicks)


DEDUPLICATION_BALANCE_SQL = build_query(f"""
    SELECT processing_date, count(*) AS received, count(*) FILTER (is_late) AS late,
           count(*) FILTER (NOT is_late AND copy > 1) AS duplicates, count(*) FILTER (NOT is_late AND copy = 1) AS kept
    FROM (SELECT *, row_number() OVER (PARTITION BY is_late, event_id ORDER BY processing_date) AS copy
          FROM (SELECT *, (event_time <= {_prior_watermark_sql("clicks")}) IS TRUE AS is_late FROM clicks e))
    GROUP BY processing_date
""")


def stream_late_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases in a stream-stream join. The slower input sets the watermark and late rows are dropped."""
    shop = Shop(spark, data_dir)
    end_marker = as_typed_marker(end_marker_message(spark), shop.clicks().schema)
    # Union both inputs into one stream so that a day's clicks and purchases are always in the same micro-batch.
    events = union_sources(shop.clicks(), shop.purchases())
    replay = DailyReplay(
        events, "live_attribution", ending=union_sources(end_marker, end_marker)
    )
    purchases = apply_watermark(replay.stream.filter(is_purchase()))
    clicks = apply_watermark(replay.stream.filter(is_click()))
    return replay.run_to_table(
        attribute(purchases, clicks, salting=replay.salting(shop.clicks()), packed=True)
    )


TIMELY_ATTRIBUTION_SQL = build_query(f"""
    WITH timely AS (FROM both_archives e WHERE event_time IS NOT NULL AND NOT {_LATE_FOR_JOIN})
    SELECT p.event_id, p.user_id, p.value, c.event_id AS click_id, c.event_time AS click_time
    FROM (FROM timely WHERE source = 'purchases') p LEFT JOIN (FROM timely WHERE source = 'clicks') c ON {ATTRIBUTION_CONDITION}
""")


def stream_bounded_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an unbounded click stream with bounded state, evicting ids once the watermark passes them."""
    clicks = (
        Shop(spark, data_dir)
        .clicks()
        .select("event_id", "processing_date", "event_time")
        .dropna()
    )
    replay = DailyReplay(clicks, "recent_clicks")
    return replay.run_to_table(
        as_clicks(deduplicate_stream(apply_watermark(replay.stream), forget=True))
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and total value of events dropped from each input under each candidate watermark delay."""
    shop = Shop(spark, data_dir)
    losses = union_sources(
        *parallel_map(spark, losses_by_delay, [shop.clicks(), shop.purchases()])
    )
    return losses.select(
        "source", "delay_seconds", "events", "late_events", "late_value"
    )


LOSSES_BY_DELAY_SQL = build_query("""
    WITH fronts AS (
        SELECT *, max(event_time) OVER (PARTITION BY source ORDER BY processing_ts
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS front
        FROM both_archives WHERE event_time IS NOT NULL)
    SELECT source, delay_seconds, count(event_time) AS events,
           count(*) FILTER (event_time <= front - to_seconds(delay_seconds)) AS late_events,
           coalesce(sum(value) FILTER (event_time <= front - to_seconds(delay_seconds)), 0)::BIGINT AS late_value
    FROM (SELECT source, unnest([5, 10, 20, 60, 300, 3600]) AS delay_seconds
          FROM unnest(['clicks', 'purchases']) AS sources(source))
    LEFT JOIN fronts USING (source)
    GROUP BY source, delay_seconds
""")


def join_state_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attribution join's peak state size, in events, under each candidate watermark delay."""
    shop = Shop(spark, data_dir)
    return peak_state_by_delay(shop.clicks(), shop.purchases())


PEAK_STATE_BY_DELAY_SQL = build_query("""
    WITH delays AS (
        SELECT source, unnest([5, 10, 20, 60, 300, 3600]) AS delay_seconds
        FROM unnest(['clicks', 'purchases']) AS sources(source)),
    fronts AS (
        SELECT *, max(event_time) FILTER (source = 'clicks') OVER earlier AS click_front,
               max(event_time) FILTER (source = 'purchases') OVER earlier AS purchase_front
        FROM both_archives WHERE event_time IS NOT NULL
        WINDOW earlier AS (ORDER BY processing_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)),
    admitted AS (
        SELECT *, if(click_front < purchase_front, click_front, if(click_front >= purchase_front, purchase_front, NULL))
                  - to_seconds(delay_seconds) AS watermark,
               event_time + to_seconds(if(source = 'clicks', 60, 0)) AS expiry
        FROM fronts JOIN delays USING (source) WHERE (event_time <= watermark) IS NOT TRUE),
    arrived AS (SELECT *, count(*) OVER (PARTITION BY source, delay_seconds ORDER BY processing_ts) AS n FROM admitted),
    evicted AS (SELECT *, count(*) OVER (PARTITION BY source, delay_seconds ORDER BY expiry) AS n FROM admitted),
    held AS (
        SELECT a.source, a.delay_seconds, a.processing_ts, a.n - coalesce(e.n, 0) AS events
        FROM arrived a ASOF LEFT JOIN evicted e
        ON a.source = e.source AND a.delay_seconds = e.delay_seconds AND a.watermark >= e.expiry)
    SELECT source, delay_seconds, coalesce(max(events), 0) AS peak_events,
           first(processing_ts ORDER BY events DESC, processing_ts) AS peak_time
    FROM delays LEFT JOIN held USING (source, delay_seconds) GROUP BY source, delay_seconds
""")


def window_loss_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the windows whose streaming totals are below the batch totals because late purchases were dropped."""
    return find_incomplete_windows(Shop(spark, data_dir).purchases())


WINDOW_LOSSES_SQL = build_query(f"""
    SELECT window_start, window_end, count(*) AS full_cnt, coalesce(sum(value), 0)::BIGINT AS full_sum,
           count(*) FILTER (is_lost) AS lost_cnt, coalesce(sum(value) FILTER (is_lost), 0)::BIGINT AS lost_sum
    FROM (SELECT *, window_end <= {_prior_watermark_sql("purchases")} AS is_lost FROM {sliding_windows_sql("purchases")} e)
    GROUP BY window_start, window_end HAVING lost_cnt > 0
""")


def attribution_loss_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily revenue that streaming attribution drops or leaves unattributed because of late data."""
    shop = Shop(spark, data_dir)
    return summarize_attribution_outcomes(shop.purchases(), shop.clicks())


ATTRIBUTION_OUTCOMES_SQL = build_query(f"""
    WITH judged AS (SELECT *, {_LATE_FOR_JOIN} AS is_late FROM both_archives e WHERE event_time IS NOT NULL),
    c AS (FROM judged WHERE source = 'clicks')
    SELECT processing_date, outcome, count(*) AS purchases, coalesce(sum(value), 0)::BIGINT AS revenue
    FROM (SELECT *, CASE WHEN is_late THEN 'purchase_late'
                         WHEN EXISTS (FROM c WHERE {ATTRIBUTION_CONDITION} AND NOT c.is_late) THEN 'attributed'
                         WHEN EXISTS (FROM c WHERE {ATTRIBUTION_CONDITION}) THEN 'clicks_late'
                         ELSE 'no_click' END AS outcome
          FROM judged p WHERE source = 'purchases')
    GROUP BY processing_date, outcome
""")
