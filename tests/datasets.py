"""Input tables for tests. All rows are synthetic, including the deliberately corrupted text."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedlens.sources.schemas import (
    FEED_EVENT_SCHEMA,
    MEASURES,
    MESSAGE_EVENT_SCHEMA,
    TABLE_SCHEMAS,
)

YESTERDAY_NOON = datetime(2022, 7, 2, 12)
AA_NOON = datetime(2022, 6, 8, 12)
AB_NOON = datetime(2022, 6, 15, 12)
DEFAULT_ATTRIBUTES = {
    "gender": 0,
    "age": 20,
    "os": "iOS",
    "country": "Velmora",
    "source": "ads",
}

_EDGE_CASE_ATTRIBUTES = {
    "gender": [0, 1, None],
    "age": [-1, 0, 9, 20, 25, 100, 999, None],
    "os": ["Android", "iOS", "ios", "", "iOS ", None],
    "country": [
        "Velmora",
        "Île d'Orvane",
        "Île d'Orvane",
        "～",
        "\U0001f30d",
        "",
        None,
    ],
    "source": ["organic", "ads", "Ads", "\\N", "a\tb\nc\r", '"q"\\t\\', "#\x00", None],
}
_INVALID_ACTIONS = ["share", "View", "view ", "", None]
_EDGE_CASE_USER_IDS = [0, -7, 2**63 - 1, -(2**63), 5_000_000_001]
_LEGACY_LABELS = ["25", "25.0", "-1.0", "25.00", ".0", "25.0\n", "1.0.0"]
_BAD_FIELDS = [
    *(
        "",
        " 1",
        "+1",
        "1.0",
        "1e3",
        "-",
        "١٢",
        "2147483648",
        "9223372036854775808",
        "\\N",
        "007",
    ),
    *(
        "2022-02-30 10:00:00",
        "2022-06-10 24:00:00",
        "2022-06-10 10:00:60",
        "2022-6-1 10:00:00",
    ),
    *("0000-01-01 00:00:00", "2022-06-10T10:00:00", "2022-06-10"),
    *("x\\qy\\r", "\\\\n\\\\\\t", "5\r"),
]


def view(user_id: int, time: datetime = YESTERDAY_NOON, **overrides) -> dict:
    row = {
        "time": time,
        "user_id": user_id,
        "post_id": 1,
        "action": "view",
        "exp_group": 1,
    }
    return {**row, **DEFAULT_ATTRIBUTES, "ingested_at": time, **overrides}


def like(user_id: int, time: datetime = YESTERDAY_NOON, **overrides) -> dict:
    return view(user_id, time, action="like", **overrides)


def make_feed_events(
    user_id: int, views: int, likes: int, time: datetime = YESTERDAY_NOON, **overrides
) -> list[dict]:
    return [view(user_id, time, **overrides)] * views + [
        like(user_id, time, **overrides)
    ] * likes


def message(
    user_id: int, receiver_id: int | None, time: datetime = YESTERDAY_NOON, **overrides
) -> dict:
    row = {"time": time, "user_id": user_id, "receiver_id": receiver_id}
    return {**row, **DEFAULT_ATTRIBUTES, "ingested_at": time, **overrides}


def make_extract(
    extract_id: int, body: str | None, fetched_at: datetime = YESTERDAY_NOON
) -> dict:
    return {"extract_id": extract_id, "fetched_at": fetched_at, "body": body}


def append_file(data_dir: str | Path, table_name: str, rows: list[dict]) -> None:
    """Add a Parquet file to a table's directory atomically, as streaming file sources require."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))
    target = table_dir / f"delivery-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(table, table_dir / "_incoming")
    (table_dir / "_incoming").rename(target)


def write_tables(data_dir: str | Path, **tables: list[dict]) -> str:
    """Create all input tables; those that aren't given are empty."""
    for name in TABLE_SCHEMAS:
        append_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


class _EventGenerator(random.Random):
    """Generates random events with boundary values, ties and skew towards one hot user id."""

    def moment(self) -> datetime:
        if self.random() < 0.01:
            return datetime(1970, 1, 1) + timedelta(
                seconds=self.choice([-1.5, 0, 86399])
            )
        day = self.choice(
            [self.randrange(30), self.randrange(2, 16), self.randrange(27, 30)]
        )
        slot = self.choice([self.randrange(96), self.randrange(66, 76), 0, 44])
        seconds = self.choice([0, 0, 1, 59.999999, 60, 899.999999, self.randrange(900)])
        return datetime(2022, 6, 4) + timedelta(
            days=day, minutes=15 * slot, seconds=seconds
        )

    def user(self) -> int:
        if self.random() < 1 / 3:
            return 1001
        return (
            self.choice(_EDGE_CASE_USER_IDS)
            if self.random() < 0.08
            else self.randrange(1, 90)
        )

    def event(self) -> dict:
        user_id, time = self.user(), self.moment()
        user_rng = random.Random(user_id)
        change_prob = 0.3 if user_id == 1001 else 0.02
        attributes = {
            name: self.choice(values) if self.random() < change_prob else user_default
            for name, values in _EDGE_CASE_ATTRIBUTES.items()
            for user_default in [user_rng.choice(values[:2] * 4 + values)]
        }
        delay = self.choice([0, 0, 0, 5, 5, 30, 900, 1800, -1, 40_000, 86_400, 200_000])
        ingested_at = time + timedelta(seconds=delay)
        return {
            "time": time,
            "user_id": user_id,
            **attributes,
            "ingested_at": ingested_at,
        }

    def feed_event(self) -> dict:
        row = self.event()
        is_reassigned = self.random() < (0.5 if row["user_id"] == 1001 else 0.02)
        action = self.choices(
            ["view", "like", self.choice(_INVALID_ACTIONS)], [70, 25, 5]
        )[0]
        exp_group = (
            self.choice([0, 1, 2, 3, 9, None]) if is_reassigned else row["user_id"] % 4
        )
        post_id = self.choice([1, 1, 2, 3, None])
        return {**row, "post_id": post_id, "action": action, "exp_group": exp_group}

    def message_event(self) -> dict:
        row = self.event()
        nearby_id = row["user_id"] ^ self.randrange(4)
        return {
            **row,
            "receiver_id": self.choice([nearby_id] * 6 + [self.user(), 1002, None]),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        duplicates = [
            {
                **row,
                "ingested_at": row["ingested_at"] + timedelta(days=self.randrange(3)),
            }
            for row in self.sample(rows, len(rows) // 10)
        ]
        return self.sample(rows + duplicates, len(rows) + len(duplicates))

    def body(self, events: list[dict], columns: list[str]) -> str:
        header = self.sample(columns, len(columns) - (self.random() < 0.2))
        header += self.choice([[], [], ["app_build"], ["user_id"], ["reciever_id"]])
        lines = [
            [
                self.choice([name, name.replace("receiver", "reciever")])
                for name in header
            ]
        ]
        for row in self.sample(events, self.randrange(25)):
            fields = [_written(row.get(name)) for name in header]
            if self.random() < 0.3:
                fields[self.randrange(len(fields))] = self.choice(_BAD_FIELDS)
            variants = [fields, fields[1:], [*fields, ""], [], header]
            lines.append(self.choices(variants, [20, 1, 1, 1, 1])[0])
        newline = self.choice(["\n", "\r\n"])
        text = "".join("\t".join(fields) + newline for fields in lines)
        return self.choices(
            [text, text[:-1], text[:-9], newline + text], [12, 2, 1, 1]
        )[0]

    def extracts(self, events: list[dict], columns: list[str]) -> list[dict]:
        bodies = [self.body(events, columns) for _ in range(60)]
        bodies += [
            None,
            None,
            "",
            "",
            "\n",
            "Error 503\n",
            "time\tuser_id\n",
            *bodies[:3] * 2,
        ]
        ids = self.sample(range(1000), len(bodies))
        return [
            make_extract(extract_id, body, self.moment())
            for extract_id, body in zip(ids, bodies)
        ]

    def job_run(self, run_id: int) -> dict:
        scheduled_at = self.moment().replace(year=2022, second=0, microsecond=0)
        job = self.choice(["monitor", "feed_report", "feed_report", "Monitor"])
        if job == "feed_report":
            scheduled_at = scheduled_at.replace(hour=11, minute=0)
        started_at = scheduled_at + timedelta(
            seconds=self.choice([0, 0, 5, 30, 900, -130_000, 400_000])
        )
        channel = self.choice(["team", "team", "Team", None])
        row = {"run_id": run_id, "job": job, "scheduled_at": scheduled_at, "attempt": 1}
        return {**row, "started_at": started_at, "outcome": None, "channel": channel}

    def old_slice(self) -> dict:
        return {
            "event_date": date(2022, 6, 28) + timedelta(days=self.randrange(6)),
            **{name: self.choice([5, 5, 5, 6]) for name in MEASURES},
            "dimension": self.choice(["os", "gender", "age", "Age"]),
            "dimension_value": self.choice(_LEGACY_LABELS),
        }


def _written(value) -> str:
    if value is None:
        return "\\N"
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    return str(value).translate({9: "\\t", 10: "\\n", 39: "\\'", 92: "\\\\"})


def make_edge_case_tables(seed: int, events: int = 6000) -> dict[str, list[dict]]:
    """Build small input tables with nulls, duplicates, ties, boundary times and unusual text."""
    generator = _EventGenerator(seed)
    feed = [generator.feed_event() for _ in range(events)]
    messages = [generator.message_event() for _ in range(events // 3)]
    experiments = [
        ("aa", date(2022, 6, 6), date(2022, 6, 12), 2, 3),
        ("ab", date(2022, 6, 13), date(2022, 6, 19), 1, 2),
        ("ab", date(2022, 6, 13), None, 9, 3),
        ("aa", date(2022, 6, 22), date(2022, 6, 22), 1, 7),
        ("aa", date(2022, 6, 4), date(2022, 6, 30), 1, 1),
        ("AA", date(2022, 6, 20), date(2022, 6, 10), 0, 1),
        ("ab", date(1969, 12, 31), date(9999, 12, 31), 0, 3),
        ("aa", date(2023, 1, 1), None, 0, 1),
    ]
    columns = ("kind", "start_date", "end_date", "group_a", "group_b")
    return {
        "feed_actions": generator.with_repeats(feed[30:]),
        "message_actions": generator.with_repeats(messages),
        "feed_extracts": generator.extracts(feed[:100], FEED_EVENT_SCHEMA.names),
        "message_extracts": generator.extracts(
            messages[:100], MESSAGE_EVENT_SCHEMA.names
        ),
        "experiments": [
            {"experiment_id": experiment_id, **dict(zip(columns, row))}
            for experiment_id, row in enumerate(experiments)
        ],
        "job_runs": [generator.job_run(run_id) for run_id in range(200)],
        "slice_history": [generator.old_slice() for _ in range(400)],
    }
