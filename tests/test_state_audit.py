"""Tests for the cost of evaluating multiple watermark delays on the same events."""

from datetime import timedelta
from unittest.mock import Mock

from clicktrail.audits import state
from tests.helpers import rows


def test_events_are_not_sorted_once_per_watermark_delay(spark, monkeypatch):
    def make_events(interval_ms: int):
        ts_expr = f"timestamp_millis(id * {interval_ms})"
        return spark.range(100_000 // interval_ms).selectExpr(
            f"{ts_expr} AS event_time", f"{ts_expr} AS processing_ts"
        )

    monkeypatch.setattr(
        state, "accumulate", accumulate_spy := Mock(wraps=state.accumulate)
    )
    clicks = make_events(10)
    purchases = make_events(10_000)
    peaks = state.peak_state_by_delay(
        clicks, purchases, delays=[timedelta(seconds=delay) for delay in (1, 2, 3, 4)]
    )
    assert [row[2] for row in rows(peaks)] == [7100, 7200, 7300, 7400, 2, 2, 2, 2]
    assert (
        sum(call.args[0].count() for call in accumulate_spy.call_args_list)
        < 1.1 * clicks.count()
    )
