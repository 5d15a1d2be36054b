"""Small shop datasets for tests. All names, phone numbers and malformed payloads are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clicktrail import schemas

TABLES = {
    "click_events": schemas.ARCHIVED_EVENT_SCHEMA,
    "purchase_events": schemas.ARCHIVED_EVENT_SCHEMA,
    "click_messages": schemas.CAPTURED_MESSAGE_SCHEMA,
    "purchase_messages": schemas.CAPTURED_MESSAGE_SCHEMA,
    "user_profiles": schemas.PROFILE_SCHEMA,
    "user_csv_lines": schemas.FILE_LINE_SCHEMA,
}

MIDNIGHT = datetime(2024, 2, 28, tzinfo=UTC)

# Timestamps sent by producers with an unset clock, in seconds since the epoch.
UNSET_CLOCK_SECONDS = (0, 0, -1, -30, -86_400 * 200)

PROFILES = [
    (1, "Ada", "Ash", "Northam", "+999-100-000-0001"),
    (1, "Ada", "Ash", "Northam", "+999-100-000-0001"),
    (1, "Ada", "Ash", " northam", "+999-100-000-0002"),
    (2, "Bo", None, None, "+999 100 000 0002"),
    (3, "", "Cy", "\U00010400ville", "+999-000-000-0000"),
    (3, "", "Cy", "Ａville", "none"),
    (4, None, None, None, "+999-000-000-0000"),
    (5, "Di", "Elm", "Northam", "+999-100-000-0005"),
    (9, "Eve", "Fir", "", "(999) 1000000005"),
    (None, "Nobody", "Known", "Southam", "+999-100-000-0005"),
    (None, "Nobody", "Known", "Southam", "+999-100-000-0001"),
]

USER_FILES = {
    "b users/ü.csv": [
        "",
        "   ",
        "id,first,last,town,tel",
        '1,Ada,"Ash, Jr.",Eastam,+999-100-000-0001',
        "+2, Bo ,,Westam,+999-100-000-0002,extra",
        "",
        '"3","Cy","","Back\\slash",""',
        "003,Cy",
        "2147483648,Too,Big,Eastam,+999-100-000-0003",
        " 4,Padded,Id,Eastam,+999-100-000-0004",
        "4.0,Frac,Tion,Eastam,+999-100-000-0004",
        ",,,,",
        "8",
    ],
    "a.csv": [
        "7,Looks,Like,Data,+999-100-000-0007",
        '1,"Ada ""Ace""",Ash,Northam,+999-100-000-0001',
        "-6,Neg,Ative,Eastam, ",
        "11,New,User,Eastam,+999-100-000-0011",
        "11,New,User,Westam,+999-100-000-0011",
        "12,Trailing,Comma,Westam,+999-100-000-0012,",
    ],
    "only header.csv": ["user_id,name,last_name,city,phone"],
    "blank.csv": [""],
}

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"ping",
    b"\x01\xff\xfe",
    b"[]",
    b"null",
    b"17",
    b"{}",
    b'[{"event_id": "in a list"}]',
    b"{'event_id': 'single quotes'}",
    b'{"event_id": "bad byte \xff"}',
    b'{"event_id": "cut off", "user_id": "7", "value": 3',
    b'{"event_id": 12, "event_time": 1709078400, "user_id": 1, "action": true, "value": 2147483648}',
    b'{"event_id": "q", "event_time": "soon", "user_id": "1", "action": "click", "value": 1.5}',
    b'{"event_id": "z", "event_time": "2024-02-28T00:00:01", "user_id": 1, "action": "click", "value": -1}',
    b'{"event_id": "n", "event_time": "2024-02-30T00:00:00Z", "User_id": 1, "extra": {"value": 4}, "tags": [1]}',
    b'{"event_id": "say \\"hi\\" \\\\", "event_time": "2024-02-28T00:00:02Z", "user_id": 2, "action": null}',
    b'{"event_id": "r1", "event_time": "2024-02-28T00:00:03Z", "userId": 2, "value": "+5"}',
    b'{"event_id": "r2", "event_time": "2024-02-28T00:00:04Z", "user_id": 2, "action": "click", "value": "5"}',
    b'{"event_id": "r3", "event_time": "2024-02-28T00:00:05Z", "user_id": " 2", "userId": 2, "value": 5}',
    b'{"a:": "b", ": 12": 3, "k\\": 12": "x\\": \\"y", "n1": 10.5e3, "zero": 0}',
    b'{"event_id": "leading zero", "user_id": 007}',
    b'{"event_id": "no date", "event_time": "08:15:02", "user_id": 2, "action": "click", "value": 5}',
    b'{"event_id": "quoted seconds", "event_time": "12345", "user_id": 2, "action": "click", "value": 5}',
    b'{"event_id": "text after it", "user_id": 2} junk',
    b'{"event_id": "first of two"}{"event_id": "second of two"}',
]


def write_shop_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write each table under ``output_dir`` as a directory of two Parquet files. Omitted tables are empty."""
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for index, part in enumerate(
            [table[: len(table) // 2], table[len(table) // 2 :]]
        ):
            pq.write_table(
                part, output_dir / f"{name}.parquet" / f"part-{index}.parquet"
            )
    return str(output_dir)


def write_edge_case_shop(output_dir: Path, seed: int = 1) -> str:
    """Write a dataset with events clustered around a few midnights, spaced to hit every time boundary exactly."""
    rng = random.Random(seed)
    clicks = _events(rng, "click", 700)
    return write_shop_tables(
        output_dir,
        click_events=clicks,
        purchase_events=_events(rng, "purchase", 300),
        click_messages=_generate_messages(
            rng, "stream-clicks", _events(rng, "click", 250) + clicks[:30]
        ),
        purchase_messages=_generate_messages(
            rng, "stream-purchases", _events(rng, "purchase", 120)
        ),
        user_profiles=PROFILES,
        user_csv_lines=[
            (name, n, line)
            for name, lines in USER_FILES.items()
            for n, line in enumerate(lines, 1)
        ],
    )


def _events(rng: random.Random, action: str, count: int) -> list[tuple]:
    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    rows = []
    while len(rows) < count:
        event_time = MIDNIGHT + timedelta(
            days=rng.choice([0, 0, 0, 1, 4]),
            minutes=rng.choice([0, 0, 0, 0, 0, 4, 30, 60]),
            seconds=5 * rng.randint(-13, 13),
            microseconds=rng.choice([0, 0, 0, 0, 1, -1, 999]),
        )
        arrival = event_time.replace(microsecond=0) + timedelta(
            seconds=rng.choice([-5, 0, 0, 0, 10, 20, 45, 86_400])
        )
        event_id = rng.choice(
            [f"{action[0]}{rng.randrange(4 * count)}"] * 20
            + ["", "É", "é ", "\U00010400", "Ａ"]
        )
        user_id = rng.choice([1, 1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 0])
        value = rng.choice([rng.randint(1, 1000)] * 9 + [0, -4, 2**31 - 1])
        row = (
            maybe_null(event_id),
            maybe_null(event_time),
            maybe_null(user_id),
            maybe_null(action),
            maybe_null(value),
        )
        rows.append((*row, arrival))
        while rng.random() < 0.15:
            rows.append((*row, arrival + timedelta(hours=rng.choice([0, 0, 3, 24]))))
    first_arrival = min(row[-1] for row in rows)
    for index, seconds in enumerate(UNSET_CLOCK_SECONDS):
        rows.append(
            (
                f"unset{index}",
                datetime.fromtimestamp(seconds, UTC),
                2,
                action,
                7,
                first_arrival,
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_messages(
    rng: random.Random, topic: str, events: list[tuple]
) -> list[tuple]:
    messages = [
        (payload, MIDNIGHT + timedelta(hours=rng.randint(-5, 100)))
        for payload in MALFORMED_PAYLOADS
    ]
    for event_id, event_time, user_id, action, value, arrival in events:
        tz = timezone(timedelta(hours=rng.choice([0, 0, -8, 5.5])))
        fields = [
            event_id,
            event_time and event_time.astimezone(tz).isoformat(),
            user_id,
            action,
            value,
        ]
        messages.append(
            (
                json.dumps(
                    dict(zip(schemas.EVENT_SCHEMA.names, fields, strict=True))
                ).encode(),
                arrival,
            )
        )
    messages.sort(
        key=lambda message: message[1] + timedelta(seconds=rng.randint(0, 90))
    )

    offsets = {0: 2**32 - 20, 1: 999_990, 5: -1}
    rows = []
    for payload, arrival in messages:
        partition = rng.choice([0, 0, 1, 5])
        offsets[partition] += rng.choice([1] * 8 + [2, 3_000_000])
        rows.append((None, payload, topic, partition, offsets[partition], arrival, 0))
    rng.shuffle(rows)
    return rows
