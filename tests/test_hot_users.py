"""Test hot user detection on a topic with synthetic payloads, some of them malformed."""

from clicktrail.sources.topics import FolderTopic
from clicktrail.streaming import application
from clicktrail.streaming.config import AppConfig
from tests.helpers import messages, get_physical_plan, rows


def test_hot_user_detection_does_not_reparse_json(spark, tmp_path, monkeypatch):
    topics = [
        FolderTopic(name, f"{tmp_path}/{name}")
        for name in ("clicks", "purchases", "attributions")
    ]
    valid_payloads = [
        b'{"user_id": 7}',
        b'{"value":1,"user_id":7}',
        b'{"user_id" :\n-8}',
    ]
    topics[0].publish(
        messages(
            spark, *valid_payloads, b'{"user_id": 99999999999999999999}', b"\xff", None
        )
    )
    captured_dfs = []
    monkeypatch.setattr(
        application, "find_hot_users", lambda df: captured_dfs.append(df) or []
    )
    config = AppConfig(*topics, f"{tmp_path}/output", f"{tmp_path}/checkpoints")
    application.Application(spark, config).drain([application.ATTRIBUTED_TOPIC])
    [users_df] = captured_dfs
    assert rows(users_df) == [(-8,), (7,), (7,), (None,), (None,), (None,)]
    assert "from_json" not in get_physical_plan(users_df)
