"""Test the streaming application end to end, from config file to sinks. User data is synthetic."""

import json
import subprocess
import sys
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import QueryProgressEvent

from clicktrail import cli
from clicktrail.sources.shop import Shop
from clicktrail.sources.topics import FolderTopic, KafkaTopic
from clicktrail.streaming.application import (
    AGGREGATED_PURCHASES,
    ATTRIBUTED_CONSOLE,
    ATTRIBUTED_TOPIC,
    CLICKS_ENRICHED,
    DEDUPLICATED_CLICKS,
    JOBS,
    Application,
)
from clicktrail.streaming.config import AppConfig
from clicktrail.streaming.progress import ProgressLog
from clicktrail.streaming.replay import BoundedTopic
from tests.helpers import NO_BROADCAST, at, messages, rows, settings

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


class FailingTopic(FolderTopic):
    """Topic that fails any task reading a payload that contains ``poison``."""

    def subscribe(self, spark, checkpoint):
        payload = F.expr(
            "if(contains(string(value), 'poison'), raise_error('planned failure'), value)"
        )
        return super().subscribe(spark, checkpoint).withColumn("value", payload)


@pytest.fixture
def config_file(spark, tmp_path):
    (tmp_path / "users").mkdir()
    (tmp_path / "users" / "users.csv").write_text(
        "user_id,name,last_name,city,phone\n1,Ada,Ash,Northam,\n"
    )
    lines = [
        f'{name}_dir = "{tmp_path}/{name}"'
        for name in ("users", "output", "checkpoint")
    ]
    lines += [
        f'{topic}.path = "{tmp_path}/{topic}"'
        for topic in ("clicks", "purchases", "attributions")
    ]
    (tmp_path / "app.toml").write_text("\n".join(lines))
    # The CLI sets the session time zone, so restore it on teardown along with the shuffle partition count.
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "2", "spark.sql.session.timeZone": "UTC"},
    ):
        yield tmp_path / "app.toml"


@pytest.fixture
def config(config_file):
    return AppConfig.from_toml(config_file.read_text())


def publish_events(spark, topic: FolderTopic, *events: tuple[str, float]) -> None:
    payloads = [
        {
            "event_id": event_id,
            "event_time": at(seconds).isoformat(),
            "user_id": 1,
            "value": 5,
        }
        for event_id, seconds in events
    ]
    topic.publish(
        messages(spark, *[json.dumps(payload).encode() for payload in payloads])
    )


def test_cli_runs_all_jobs_and_reads_output_topic(
    spark, config_file, config, tmp_path, capsys, caplog
):
    publish_events(
        spark, config.clicks, ("click-1", 0), ("click-1", 0), ("click-2", 500)
    )
    publish_events(spark, config.purchases, ("sale-1", 7), ("sale-2", 400))
    cli.main(["stream", str(config_file), "--drain"])

    app = Application(spark, config)
    assert rows(app.delivered(CLICKS_ENRICHED), "city") == [("Northam",)] * 3
    assert rows(app.delivered(DEDUPLICATED_CLICKS), "event_id") == [
        ("click-1",),
        ("click-2",),
    ]
    assert rows(
        app.delivered(AGGREGATED_PURCHASES), "window.start", "purchases_sum"
    ) == [(at(0), 5), (at(5), 5)]
    assert {path.name for path in (tmp_path / "checkpoint").iterdir()} == set(JOBS)
    assert len(list(tmp_path.glob("output/*/processing_date=2024-01-01"))) == 3
    assert capsys.readouterr().out.count("|sale-1  |1      |5    |click-1 |") == 2
    assert caplog.text.count(" ended") == len(JOBS)

    cli.main(["read-topic", str(config_file), "--output", f"{tmp_path}/typed"])
    assert (
        rows(spark.read.parquet(f"{tmp_path}/typed"), "event_id", "click_id")
        == [("sale-1", "click-1")] * 2
    )


def test_cli_replays_archive_and_shows_resulting_state(
    spark, config_file, config, awkward_dir
):
    cli.main(["publish", str(config_file), awkward_dir])
    cli.main(["stream", str(config_file), "--drain", "--jobs", DEDUPLICATED_CLICKS])
    # Read the state from a fresh process that has never run a streaming query.
    command = [
        sys.executable,
        "-m",
        "clicktrail",
        "state",
        str(config_file),
        "--jobs",
        DEDUPLICATED_CLICKS,
    ]
    stdout = subprocess.check_output(
        command, cwd=EXAMPLES_DIR.parent, text=True, timeout=300
    )
    shop = Shop(spark, awkward_dir)
    assert config.purchases.read(spark).count() == shop.purchases().count()
    assert f"|dedupe|NULL|{len(set(rows(shop.clicks(), 'event_id')))} " in stdout


def test_late_rows_are_logged_as_a_warning(spark, config, caplog):
    for click in [("on time", 100), ("late", 0)]:
        publish_events(spark, config.clicks, click)
        [query] = Application(spark, config).start([DEDUPLICATED_CLICKS], drain=True)
        query.awaitTermination()
        for progress in query.recentProgress:
            ProgressLog().onQueryProgress(QueryProgressEvent(progress))
    warnings = [
        record.getMessage()
        for record in caplog.records
        if record.levelname == "WARNING"
    ]
    assert warnings == ["Query deduplicated_clicks dropped 1 late rows in batch 2"]


def test_cli_lists_and_runs_builtin_jobs(config_file, awkward_dir, capsys):
    cli.main(["list"])
    assert (
        "lag_report                       Measure per day how late"
        in capsys.readouterr().out
    )
    cli.main(["run", "lag_report", awkward_dir])
    assert "|processing_date|events|delayed|max_lag_us" in capsys.readouterr().out


def test_console_sink_shows_twenty_untruncated_rows(spark, config, capsys):
    long_id = "long-" * 30
    publish_events(spark, config.clicks, *[(long_id, second) for second in range(25)])
    publish_events(spark, config.purchases, ("p", 30))
    Application(spark, config).drain([ATTRIBUTED_CONSOLE])
    stdout = capsys.readouterr().out
    assert "Batch 0: 25 rows" in stdout
    assert stdout.count(long_id) == 20


def test_query_failure_is_logged_and_stops_other_jobs(spark, config, caplog):
    publish_events(spark, config.clicks, ("poison", 0))
    app = Application(
        spark, replace(config, clicks=FailingTopic("clicks", config.clicks.path))
    )
    with pytest.raises(StreamingQueryException, match="planned failure"):
        app.run([AGGREGATED_PURCHASES, CLICKS_ENRICHED])
    assert "Query clicks_enriched failed" in caplog.text
    assert spark.streams.active == []


def test_uncommitted_batch_is_invisible_and_written_exactly_once_after_restart(
    spark, config
):
    app = Application(spark, config)
    publish_events(spark, config.clicks, ("first batch", 0))
    app.drain([CLICKS_ENRICHED])

    publish_events(spark, config.clicks, *[("harmless", 1)] * 30, ("poison", 2))
    with pytest.raises(StreamingQueryException):
        Application(
            spark, replace(config, clicks=FailingTopic("clicks", config.clicks.path))
        ).drain([CLICKS_ENRICHED])
    assert app.delivered(CLICKS_ENRICHED).count() == 1

    app.drain([CLICKS_ENRICHED])
    assert app.delivered(CLICKS_ENRICHED).count() == 32


@pytest.mark.parametrize("run", [Application.run, Application.drain])
def test_failed_run_unpersists_user_table(spark, config, run):
    publish_events(spark, config.clicks, ("poison", 0))
    app = Application(
        spark, replace(config, clicks=FailingTopic("clicks", config.clicks.path))
    )
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    with settings(spark, NO_BROADCAST), pytest.raises(
        StreamingQueryException, match="planned failure"
    ):
        run(app, [CLICKS_ENRICHED])
    assert set(get_persistent_rdds()) <= initial_rdd_ids


def test_drop_resends_deduplicates_events_before_attribution(spark, config):
    publish_events(spark, config.clicks, ("c", 0), ("c", 0))
    publish_events(spark, config.purchases, ("p", 90), ("p", 90))
    app = Application(
        spark, replace(config, drop_resends=True, horizon=timedelta(minutes=2))
    )
    app.drain([ATTRIBUTED_TOPIC])
    assert app.delivered(ATTRIBUTED_TOPIC).count() == 1


@pytest.mark.parametrize(("max_lead", "kept"), [(None, 1), (timedelta(minutes=1), 2)])
def test_future_timestamp_makes_subsequent_events_late_unless_corrected(
    spark, config, max_lead, kept
):
    app = Application(spark, replace(config, max_clock_lead=max_lead))
    for click in [("next year", 365 * 86_400), ("today", 1)]:
        publish_events(spark, config.clicks, click)
        app.drain([DEDUPLICATED_CLICKS])
    assert app.delivered(DEDUPLICATED_CLICKS).count() == kept


def test_no_query_starts_if_any_job_is_invalid(spark, config):
    with pytest.raises(ValueError, match="Choose jobs"):
        Application(spark, config).drain(["typo"])
    with pytest.raises(ValueError, match="users_dir"):
        Application(spark, replace(config, users_dir=None)).drain(
            [DEDUPLICATED_CLICKS, CLICKS_ENRICHED]
        )
    assert spark.streams.active == []


def test_running_jobs_preserves_session_config(spark, config):
    original_conf = spark.conf.getAll
    Application(spark, config).drain([DEDUPLICATED_CLICKS])
    assert spark.conf.getAll == original_conf


def test_restart_preserves_salting_of_buffered_clicks(spark, config):
    publish_events(
        spark, config.clicks, *[(f"c{second}", second) for second in range(10)]
    )
    Application(spark, replace(config, hot_users=[1])).drain([ATTRIBUTED_TOPIC])
    publish_events(spark, config.purchases, ("p", 30))
    restarted_app = Application(spark, replace(config, hot_users=[]))
    restarted_app.drain([ATTRIBUTED_TOPIC])
    assert restarted_app.delivered(ATTRIBUTED_TOPIC).count() == 10


def test_keeps_real_click_with_end_marker_timestamp(spark, config):
    config.clicks.publish(
        messages(
            spark, b'{"event_id": "real", "event_time": 9000000000000, "user_id": 1}'
        )
    )
    app = Application(spark, replace(config, clicks=BoundedTopic(config.clicks)))
    app.drain([CLICKS_ENRICHED, DEDUPLICATED_CLICKS])
    assert rows(app.delivered(CLICKS_ENRICHED), "event_id", "city") == [
        ("real", "Northam")
    ]
    assert rows(app.delivered(DEDUPLICATED_CLICKS), "event_id") == [("real",)]


@pytest.mark.parametrize(
    ("size", "way"), [({}, "BroadcastHashJoin"), (NO_BROADCAST, "InMemoryTableScan")]
)
def test_enrichment_batches_do_not_rescan_user_files(spark, config, capsys, size, way):
    publish_events(spark, config.clicks, ("c", 0))
    with settings(spark, size):
        app = Application(spark, config)
        [query] = app.start([CLICKS_ENRICHED], drain=True)
        query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert way in plan and "csv" not in plan.lower()
    assert rows(app.delivered(CLICKS_ENRICHED), "city") == [("Northam",)]


def test_example_configs_are_valid():
    assert isinstance(
        AppConfig.from_toml((EXAMPLES_DIR / "folders.toml").read_text()).clicks,
        FolderTopic,
    )
    config = AppConfig.from_toml((EXAMPLES_DIR / "kafka.toml").read_text())
    assert config.purchases == KafkaTopic(
        "stream-purchases", "broker.example:9092", "latest"
    )
    assert (config.attributions.name, config.batch_interval) == (
        "attributed-purchases",
        timedelta(seconds=10),
    )


@pytest.mark.parametrize(
    "line",
    [
        "lateness_seconds = -1",
        "horizon_seconds = 0",
        "window_slide_seconds = 11",
        "lateness = 20",
        "typo = 1",
    ],
)
def test_rejects_invalid_config(config_file, line):
    with pytest.raises(ValueError):
        AppConfig.from_toml(f"{line}\n{config_file.read_text()}")
