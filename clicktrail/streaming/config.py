"""Configuration for the streaming application."""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from clicktrail import defaults
from clicktrail.schemas import EVENT_SCHEMA, Schema
from clicktrail.sources.topics import FolderTopic, KafkaTopic, TopicSink, TopicSource

_TOPIC_NAMES = {
    "clicks": defaults.CLICK_TOPIC,
    "purchases": defaults.PURCHASE_TOPIC,
    "attributions": defaults.ATTRIBUTION_TOPIC,
}


@dataclass(frozen=True)
class AppConfig:
    """Settings for the five streaming jobs. Each output must stay paired with its checkpoint.

    Attributes:
        clicks: Source topic for clicks.
        purchases: Source topic for purchases.
        attributions: Sink topic for attributed purchases.
        output_dir: Root directory for output tables, one per job that writes to a table.
        checkpoint_dir: Root directory for checkpoints, one per job.
        users_dir: Directory of user CSV files. Required only for enrichment.
        hot_users: Skewed user IDs whose clicks are spread across tasks in joins. By default they are detected
            in one scan of the click topic. Attribution reuses the list from its first run.
        event_schema: Schema of both input topics, as a struct or a DDL string.
        lateness: Watermark delay, i.e. how far an event may lag behind the latest event time.
        max_clock_lead: Maximum time an event's timestamp may be ahead of its arrival. Beyond this, the arrival
            time is used so that clock skew can't make all other events late. Disabled by default.
        horizon: Maximum time between a click and a purchase attributed to it.
        window_size: Duration of the purchase aggregation windows.
        window_slide: Slide interval of those windows.
        batch_interval: Minimum interval between micro-batches.
        forget_old_ids: Expire click deduplication state based on the watermark.
        drop_resends: Deduplicate resent events before attribution to prevent join fan-out.
        console_transcript: Also persist every row sent to the console sink.
        packed_state: Store multiple events per attribution state entry, which is much faster for backlogs.
            The output is identical. Cannot be changed for an existing checkpoint.
    """

    clicks: TopicSource
    purchases: TopicSource
    attributions: TopicSink
    output_dir: str
    checkpoint_dir: str
    users_dir: str | None = None
    hot_users: Sequence[int] | None = None
    event_schema: Schema = EVENT_SCHEMA
    lateness: timedelta = defaults.LATENESS
    max_clock_lead: timedelta | None = None
    horizon: timedelta = defaults.HORIZON
    window_size: timedelta = defaults.WINDOW_SIZE
    window_slide: timedelta = defaults.WINDOW_SLIDE
    batch_interval: timedelta = timedelta(0)
    forget_old_ids: bool = False
    drop_resends: bool = False
    console_transcript: bool = False
    packed_state: bool = False

    def __post_init__(self) -> None:
        for name in ("lateness", "max_clock_lead", "batch_interval"):
            if (getattr(self, name) or timedelta(0)) < timedelta(0):
                raise ValueError(f"{name} must not be negative")
        if self.horizon <= timedelta(0):
            raise ValueError("horizon must be positive")
        if not timedelta(0) < self.window_slide <= self.window_size:
            raise ValueError("window_slide must be positive and at most window_size")

    @classmethod
    def from_toml(cls, text: str) -> "AppConfig":
        """Parse a configuration from TOML text.

        Keys are the attribute names, with ``_seconds`` appended for durations. Each topic is a section with
        either ``servers`` for Kafka or ``path`` for a directory.
        """
        kwargs: dict[str, Any] = {}
        try:
            for key, value in tomllib.loads(text).items():
                if key in _TOPIC_NAMES:
                    topic_cls = KafkaTopic if "servers" in value else FolderTopic
                    kwargs[key] = topic_cls(**{"name": _TOPIC_NAMES[key], **value})
                elif key.endswith("_seconds"):
                    kwargs[key.removesuffix("_seconds")] = timedelta(seconds=value)
                else:
                    kwargs[key] = value
            return cls(**kwargs)
        except TypeError as error:
            raise ValueError(f"Invalid configuration: {error}") from error
