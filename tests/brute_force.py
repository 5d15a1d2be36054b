"""Brute-force reference implementations of jobs that SQL can't express. Events are (id, time, user, value, ...)."""

import heapq
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

from clicktrail.plans.sql_inputs import build_query
from tests.helpers import fetch_sql_rows

MINUTE = timedelta(minutes=1)


def read_events(data_dir: str, relation: str) -> list[tuple]:
    return fetch_sql_rows(
        data_dir,
        build_query(f"SELECT event_id, event_time, user_id, value FROM {relation}"),
    )


def nulls_last_key(*values) -> tuple:
    return tuple((value is None, value) for value in values)


def group_by_user(events: list[tuple]) -> dict[int, list[tuple]]:
    events_by_user = defaultdict(list)
    for event in events:
        if event[1] is not None and event[2] is not None:
            events_by_user[event[2]].append(event)
    return events_by_user


def find_matching_clicks(
    purchase: tuple,
    clicks_by_user: dict[int, list[tuple]],
    lookback: timedelta = MINUTE,
) -> list[tuple]:
    _, time, user_id, _ = purchase
    return [
        click
        for click in clicks_by_user[user_id]
        if time is not None and click[1] <= time < click[1] + lookback
    ]


def compute_exclusive_attribution(
    purchases: list[tuple], clicks: list[tuple]
) -> list[tuple]:
    unattributed = group_by_user(clicks)
    result = []
    for purchase in sorted(purchases, key=lambda p: nulls_last_key(p[1], p[0], p[3])):
        ranked = sorted(
            (purchase[1] - c[1], nulls_last_key(c[0], c[3]), c)
            for c in find_matching_clicks(purchase, unattributed)
        )
        if ranked:
            click = ranked[0][-1]
            unattributed[click[2]].remove(click)
            result.append((*purchase, *click[:2]))
        else:
            result.append((*purchase, None, None))
    return result


def cooldown(
    clicks: list[tuple], min_interval: timedelta = timedelta(seconds=10)
) -> list[tuple]:
    result = []
    for user_id, user_clicks in group_by_user(clicks).items():
        accepted = []
        for event_id, event_time, *_ in sorted(
            user_clicks, key=lambda click: nulls_last_key(click[1], click[0])
        ):
            if not accepted or event_time >= accepted[-1][1] + min_interval:
                accepted.append([user_id, event_time, event_id, 0])
            else:
                accepted[-1][3] += 1
        result.extend(map(tuple, accepted))
    return result


def compute_decay_weights(purchases: list[tuple], clicks: list[tuple]) -> list[tuple]:
    clicks_by_user = group_by_user(clicks)
    lag_buckets = [
        [
            (p[1] - c[1]) // timedelta(seconds=10)
            for c in find_matching_clicks(p, clicks_by_user)
        ]
        for p in purchases
    ]
    matched = [touches for touches in lag_buckets if touches]
    weights = [1 / 6] * 6
    for _ in range(20 if matched else 0):
        bucket_credits = [0.0] * 6
        for touches in matched:
            total = sum(weights[bucket] for bucket in touches)
            for bucket in touches:
                bucket_credits[bucket] += weights[bucket] / total
        weights = [credit / len(matched) for credit in bucket_credits]
    return [
        (bucket, sum(touches.count(bucket) for touches in matched), weights[bucket])
        for bucket in range(6)
    ]


def components(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    component_by_node: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )


def compute_peak_join_state(arrivals: list[tuple], delay: timedelta) -> list[tuple]:
    """Simulate a stream-stream join's peak state from sorted (arrival, source, event time) rows, batched by arrival."""
    retention = {"clicks": timedelta(minutes=1), "purchases": timedelta(0)}
    state = {source: [] for source in retention}
    peaks = dict.fromkeys(retention, (0, None))
    max_event_times = {}
    for arrival, batch in groupby(
        (row for row in arrivals if row[2] is not None), key=lambda row: row[0]
    ):
        watermark = (
            min(max_event_times.values()) - delay if len(max_event_times) == 2 else None
        )
        for _, source, event_time in batch:
            max_event_times[source] = max(
                event_time, max_event_times.get(source, event_time)
            )
            if watermark is None or event_time > watermark:
                heapq.heappush(state[source], event_time + retention[source])
        for source, expiries in state.items():
            while watermark and expiries and expiries[0] <= watermark:
                heapq.heappop(expiries)
            if len(expiries) > peaks[source][0]:
                peaks[source] = (len(expiries), arrival)
    return [(source, delay.seconds, *peak) for source, peak in peaks.items()]
