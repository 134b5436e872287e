"""A small synthetic test dataset in which nearly every value is an edge case."""

import datetime
import random
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fadeout.schema import DEFAULT_FEATURE_PAGES
from fadeout.sources.dataset import TABLE_SCHEMAS
from tests.support import CHURN_PAGE, DAY, as_json, at

_MIDNIGHT_TIMESTAMPS = [
    at(day) for day in ("2024-11-28", "2024-12-01", "2024-12-15", "2025-01-01")
]
_FIELD_CHOICES = {
    "ts": [
        None,
        -1,
        1_730_000_000,
        *(
            midnight + offset
            for midnight in _MIDNIGHT_TIMESTAMPS
            for offset in (-1, 0, 1, 9999)
        ),
    ],
    "userid": [None, "", " ", " 208", *["208"] * 14, *map(str, range(24))],
    "sessionid": [None, 0, 1, 1, 2, -3, 2**40],
    "page": [
        None,
        "",
        "Home ",
        "nextsong",
        "Cancel",
        CHURN_PAGE,
        *DEFAULT_FEATURE_PAGES,
        *["NextSong"] * 20,
    ],
    "iteminsession": [None, 0, 0, 1, 7, -(2**31), 2**31 - 1],
    "auth": [None, "Logged In"],
    "status": [None, "200"],
    "level": [None, "", "free", "free", "paid", "paid", "Paid"],
    "location": [None, "", "a", "a,", "a, B-C", "a,B", "a, b, c", ","],
    "useragent": [
        None,
        "",
        "x/8",
        "M (Box) G",
        "M ( ;Tab; C)",
        "M ((Box)",
        "M (",
        "(\vA\nB",
    ],
    "registration": [
        None,
        at("2024-01-31") - 1,
        at("2024-10-01"),
        at("2025-03-01") + DAY // 2,
    ],
    "gender": [None, None, "", "F", "M", "unknown"],
    "artist": [None, "", 'q"\\\t\n', "é", "é", "\U0001f3b5", "Ｚ"],
    "length": [None, None, 0.0, 0.1, 1e9, 245.25],
}

# Deliberately corrupted messages.
MALFORMED_PAYLOADS = [
    "",
    " \t",
    "{}",
    "null",
    "12",
    "upstream timed out",
    '[{"ts": 1}]',
    '{"ts": 1, "userId": "2"',
    '{"ts": 1} trailing',
    '{"ts": 1}{"ts": 2}',
    "{'ts': 1}",
    '{"userid": "3", "sessionid": 1}',
    ' {"ts": "noon", "userId": 4, "sessionId": 1, "status": 200, "extra": {"page": "x"}} ',
    '{"userId": "5", "sessionId": 1, "itemInSession": 3000000000, "length": 7}',
    '{"userId": "5", "sessionId": "s-1", "page": true, "song": {"a": [1, 2]}}',
    '{"ts": 1.5, "userId": "6", "sessionId": 1, "length": "3:02"}',
]


def write_dataset(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each dataset table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        table = pyarrow.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pyarrow.parquet.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, duplicates and skew: one user has a third of the events."""
    rng = random.Random(seed)

    def generate_events(count: int, existing_events: list[dict]) -> list[dict]:
        new_events = [
            {name: rng.choice(choices) for name, choices in _FIELD_CHOICES.items()}
            for _ in range(count)
        ]
        return new_events + rng.choices(new_events + existing_events, k=count // 4)

    null_ts_events = [
        {"userid": "untimed", "sessionid": 1, "page": page}
        for page in (None, CHURN_PAGE)
    ]
    activity_log = generate_events(500, []) + null_ts_events
    new_user_event = {
        **activity_log[0],
        "userid": "new",
        "sessionid": 1,
        "gender": "N",
        "page": "Gift Card v2.0",
    }
    payloads = [
        *map(as_json, generate_events(200, activity_log)),
        *MALFORMED_PAYLOADS,
        as_json(new_user_event),
    ]
    message_values = [
        *(payload.encode() for payload in payloads),
        None,
        b'{"userId": "\xff"}',
    ]
    part_dates = [None, "", "20241227", "20250102", "20251231"]
    scores = [None, -1.0, 0.0, 0.3, 0.5, 0.5, 0.7, 1.0, 1.5, float("nan")]
    return {
        "activity_log": [
            {**row, "part_date": rng.choice(part_dates)} for row in activity_log
        ],
        "activity_batch": [
            {**row, "batch_id": rng.choice([-1, 3, 20])}
            for row in [*generate_events(120, activity_log), new_user_event]
        ],
        "topic_messages": [
            {
                "msg_partition": rng.choice([0, 0, 0, 5]),
                "msg_offset": 3 * index,
                "msg_time": datetime.datetime(2025, 1, 8, tzinfo=datetime.UTC),
                "value": value,
            }
            for index, value in enumerate(message_values)
        ],
        "export_lines": [
            {
                "file_name": f"feed {rng.randrange(6)}.json",
                "line_no": index,
                "line": payload,
            }
            for index, payload in enumerate(payloads)
        ],
        "legacy_scores": [
            {"userid": "untimed", "model_name": "one class", "score": 0.2},
            *(
                {
                    "userid": row["userid"],
                    "model_name": model,
                    "score": rng.choice(scores),
                }
                for model in ("a", "b")
                for row in activity_log[:90]
            ),
        ],
    }
