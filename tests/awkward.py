"""Generate small random tables dense in edge cases: ties, duplicates, bucket boundaries, nulls and extreme values.

All data is synthetic, including the malformed timestamp strings and corrupt JSON lines.
"""

import random
from datetime import datetime, timedelta, timezone

from doortally.schemas import COUNTER_COLUMNS
from tests.rows import LOCAL_TZ, SESSION_ID, local_time, to_payload

INT_MAX, BIGINT_MAX = 2**31 - 1, 2**63 - 1

# Midnight, opening time, a week boundary, and New York's DST gap in both wall-clock time and UTC.
ANCHOR_TIMES = [
    "2024-03-03 06:00",
    "2024-03-10 00:00",
    "2024-03-10 02:00",
    "2024-03-10 14:00",
    "2024-03-11 00:00",
]
STEP_SECONDS = [0, 0, 0, 0, 300, 300, 600, -300, 1800, 2100, 7200, -7200]
JITTER_SECONDS = [0, 0, 0, 1, 2, 3, 4, 5, 6, 10, 13, 20, -2, -5]
ARRIVAL_DELAYS = [0, 0, 0, 0, 1, 1, 300, 301, -2, 4 * 3600, 86400, 86401, 3 * 86400]

INVALID_TIMESTAMPS = [
    *(
        "",
        "n/a",
        "2024",
        "2024-03-10",
        "2024-02-30 10:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 10:00:60",
    ),
    *(
        "0000-00-00 00:00:00",
        " 2024-03-10 10:00:00",
        "2024-03-10 10:00:00\n",
        "2024-03-10 10:00:00 ",
    ),
    *(
        "2024-03-10 10:00:00.1234567",
        "2024-03-10 10:00:00+18:01",
        "2024-03-10 10:00:00+07",
        "2024-03-10 10:00:00 UTC",
    ),
]
EDGE_CASE_STRINGS = [
    "",
    " male",
    "Female",
    'a "quoted", word',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "#",
    "店",
]
# These two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS += ["\U0001f600", "\uffee"]
NON_STRING_JSON_VALUES = ['{"a": 1}', "[]", "12", "true"]
EDGE_CASE_NUMBERS = [
    "3.0",
    "3.9",
    "-0.5",
    "007",
    "n/a",
    "",
    " 1",
    "+1",
    "1e3",
    "3.",
    "１２",
    str(INT_MAX + 1),
    "9" * 400,
]


def generate_tables(seed: int, size: int = 1500) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    row_factories = {
        "line_counts": generator.reading,
        "crossings": generator.crossing,
        "detections": generator.detection,
    }
    lines = [
        generator.line(feed, make_row())
        for feed, make_row in row_factories.items()
        for _ in range(size // 3)
    ]
    return {
        **{
            feed: generator.with_copies([make_row() for _ in range(size)])
            for feed, make_row in row_factories.items()
        },
        "feed_export": [
            {"line_no": 3 * index - 5, **line}
            for index, line in enumerate(generator.with_copies(lines))
        ],
        "master_client": [
            {"id": 1, "name": ' Café "One", Ltd '},
            {"id": 7, "name": None},
            {"id": -3, "name": ""},
        ],
        "master_zone": [{"id": 2, "zone_name": "店"}, {"id": 9, "zone_name": "Unused"}],
    }


class _RowGenerator(random.Random):
    def mostly(self, default, *edge_cases, rate: float = 0.08):
        return self.choice([*edge_cases, None]) if self.random() < rate else default

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 20
        self.shuffle(rows)
        return rows

    def moment(self) -> datetime:
        if self.random() < 0.1:
            return local_time("2024-02-28 00:00") + timedelta(
                seconds=self.uniform(0, 14 * 86400)
            )
        seconds = self.choice(STEP_SECONDS) + self.choice(JITTER_SECONDS)
        jitter = timedelta(seconds=seconds, microseconds=self.choice([0, 0, 0, 1, -1]))
        return local_time(self.choice(ANCHOR_TIMES)) + jitter

    def item(self, event_time: datetime) -> dict:
        return {
            "id": f"{self.getrandbits(48):012x}",
            "created_at": self.mostly(
                event_time + timedelta(seconds=self.choice(ARRIVAL_DELAYS)), rate=0.03
            ),
            "client_id": self.mostly(1, 7, -3, BIGINT_MAX),
            "zone_id": self.mostly(self.choice([1, 1, 1, 2]), 0, rate=0.04),
            "device_id": self.mostly(
                self.choice([1, 1, 1, 2]), BIGINT_MAX, BIGINT_MAX - 1, rate=0.04
            ),
        }

    def time_text(self, timestamp: datetime) -> str | None:
        zero_offset = self.choice(["Z", " Z", "-00:00", "+0000"])
        variants = [
            timestamp.isoformat("T"),
            timestamp.strftime("%Y-%m-%d %H:%M:%S.%f %z"),
            timestamp.replace(tzinfo=None).isoformat(" ", "milliseconds"),
            timestamp.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
            + zero_offset,
            timestamp.astimezone(
                timezone(timedelta(minutes=self.choice([-1080, -210, 1080])))
            ).isoformat(),
        ]
        valid_text = (
            self.choice(variants)
            if self.random() < 0.25
            else timestamp.astimezone(LOCAL_TZ).isoformat(" ")
        )
        return self.mostly(valid_text, *INVALID_TIMESTAMPS)

    def reading(self) -> dict:
        event_time = self.moment()
        return {
            **self.item(event_time),
            "recording_time": self.mostly(event_time, rate=0.03),
            "camera_type": self.mostly("far", "near", "FAR", "far ", ""),
            **{
                counter: self.mostly(
                    self.randrange(7), -1, -1, INT_MAX, -INT_MAX - 1, None
                )
                for counter in COUNTER_COLUMNS
            },
        }

    def crossing(self) -> dict:
        event_time = self.moment()
        return {
            **self.item(event_time),
            "activity_date": self.mostly(event_time, rate=0.03),
            "activity": self.mostly(self.choice(["in", "out"]), "pass", "IN", "out "),
            "gender": self.mostly(
                self.choice(["female", "male"]),
                None,
                None,
                *EDGE_CASE_STRINGS,
                rate=0.2,
            ),
        }

    def detection(self) -> dict:
        event_time = self.moment()
        # Most object IDs are specific to one time bucket, so that short tracks start and end close together.
        time_bucket = round(event_time.timestamp() / 100) % 10**6
        object_id = (
            self.randrange(3)
            if self.random() < 0.3
            else time_bucket * 10 + self.randrange(6)
        )
        return {
            **self.item(event_time),
            "updated_at": self.mostly(event_time),
            "recording_time": self.time_text(event_time),
            "session_id": self.mostly(
                SESSION_ID,
                SESSION_ID.upper(),
                SESSION_ID[:-1] + "0",
                SESSION_ID + "\n",
                "",
            ),
            "object_id": self.mostly(
                str(object_id),
                "002",
                "-1",
                "7.0",
                "1\n",
                " 1",
                "１",
                str(INT_MAX),
                str(INT_MAX + 1),
            ),
            "camera_type": self.mostly(self.choice(["near", "far"]), "Near", "far "),
            "gender": self.mostly(
                self.choice(["Man", "Woman"]), None, "man", "Man ", "", rate=0.25
            ),
            "age": self.mostly(
                self.randrange(23, 28),
                -1,
                0,
                99,
                100,
                INT_MAX,
                -INT_MAX - 1,
                None,
                rate=0.2,
            ),
            "emotion": self.mostly(
                self.choice(["happy", "sad"]),
                None,
                None,
                "Happy",
                *EDGE_CASE_STRINGS[-2:],
                "",
                rate=0.2,
            ),
            "confidence": self.mostly(
                self.choice([0.25, 0.5, 0.7, 1.0]),
                float("nan"),
                float("inf"),
                -2.0,
                rate=0.3,
            ),
        }

    def line(self, feed: str, row: dict) -> dict:
        for name, value in row.items():
            if isinstance(value, datetime):
                row[name] = self.time_text(value)
            elif isinstance(value, int | float):
                row[name] = self.mostly(value, *EDGE_CASE_NUMBERS, rate=0.03)
        fields = [(name, value) for name, value in row.items() if self.random() > 0.005]
        payload = to_payload(dict(self.sample(fields, len(fields))) | {"note": "extra"})
        malformed = [
            payload[:-1],
            payload[:40],
            payload + "}",
            payload + " x",
            f"[{payload}]",
            payload.replace('"', "'"),
            f"{payload},{payload}",
        ]
        malformed += [
            payload + ',"x":1',
            payload + '],"x":[1',
            payload + ',{"seal":0}]',
        ]
        non_string_ids = [
            payload.replace('"id": {', f'"id": {{"S": {value}, "N": "7"}}, "old": {{')
            for value in NON_STRING_JSON_VALUES
        ]
        empty_payloads = [
            "",
            "{}",
            "null",
            '{"Item":null}',
            '{"Item":[]}',
            '{"Item":"x"}',
            '{"Item":{}}',
        ]
        raw_feed = self.mostly(feed, feed.upper(), rate=0.02) or ""
        return {
            "feed": raw_feed,
            "payload": self.mostly(
                payload, *malformed, *empty_payloads, *non_string_ids, rate=0.12
            ),
        }
