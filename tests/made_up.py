"""Small test tables. All users, locations, stack traces and corrupt payloads are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from apptrail.functions.times import (
    DAY_MS,
    MIN_VALID_TIME_MS,
    HOUR_MS,
    MAX_VALID_TIME_MS,
    MINUTE_MS,
)
from apptrail.schemas import TABLE_SCHEMAS
from apptrail.streaming.job import JobSettings

NEW_YEAR_MS = 1_704_067_200_000

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us"),
}


def timestamp_from_ms(ms: int, micros: int = 0) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms, microseconds=micros)


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with nulls."""
    columns = (column.split() for column in TABLE_SCHEMAS[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all tables to `folder` and return its path. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def publish_messages(settings: JobSettings, messages: list[dict]) -> None:
    topic_dir = Path(settings.topic.path)
    write_rows(
        topic_dir / f"{len(list(topic_dir.iterdir()))}.parquet",
        "log_messages",
        messages,
    )


def append(root: Path, bucket: str, *lines: str, end: str = "\r\n") -> None:
    (root / bucket).parent.mkdir(parents=True, exist_ok=True)
    with open(root / bucket, "ab") as file:
        file.write("".join(line + end for line in lines).encode())


@contextmanager
def blocked(folder: Path) -> Iterator[None]:
    """Simulate a crash by creating a file where the job needs a directory, and assert it fails."""
    folder.parent.mkdir(parents=True, exist_ok=True)
    folder.touch()
    with pytest.raises(PySparkException, match="directory"):
        yield
    folder.unlink()


def make_startup_line(**overrides: object) -> str:
    record = {"userId": "u1", "appId": "a", "appVersion": "1", "city": "Elm"}
    return json.dumps({**record, "startTimeInMs": NEW_YEAR_MS, **overrides})


def make_messages(
    lines: Sequence[str | bytes | None], first_offset: int = 0, **columns
) -> list[dict]:
    """Build messages with consecutive offsets in a single partition."""
    return [
        {
            "topic": "logs",
            "partition_id": 0,
            "msg_offset": first_offset + n,
            "msg_value": line.encode() if isinstance(line, str) else line,
            "arrived_at": timestamp_from_ms(NEW_YEAR_MS),
            **columns,
        }
        for n, line in enumerate(lines)
    ]


def make_history_rows(rows: Sequence[dict], **columns) -> list[dict]:
    """Build typed log rows, defaulting to sequential IDs and a `received_at` of 2024-01-01."""
    defaults = {
        "received_at": timestamp_from_ms(NEW_YEAR_MS),
        "page_view_cnt": 0,
        "page_visit_index": 0,
    }
    return [{"log_id": n, **defaults, **columns, **row} for n, row in enumerate(rows)]


# Low cardinality forces key collisions, timestamp ties and times one millisecond off a boundary.
# U+FF5E and the emoji sort differently by code point and by UTF-16 code unit.
USERS = ["shared"] * 6 + ["u1", "u2", "u3", "U1", " u1", "", "用户", None]
APPS = ["a"] * 6 + ["b", "b", "A", "", "～", "😀", None]
CITIES = ["Elm"] * 4 + [
    "elm",
    "",
    "null",
    "new_town",
    "2024-01-01_x",
    "青湾",
    "～",
    "😀",
]
CITIES += ["a\nb", "currentPage", "Oak", "Ash", None]
VERSIONS = ["1.9", "1.9", "1.9", "1.10", "", None]
PAGES = ["home", "cart", "checkout", "payment", "order_done"] * 3 + [
    "item/1",
    "item/2",
    "Cart",
]
PAGES += ["", None]
ERROR_MAJORS = ["Memory"] * 4 + ["Network", "network", "", None]
ERROR_DETAILS = [
    "OomFault: 12 bytes at 0xFF3a\r\n\tat a.b(C:1) \r\n\tat d.e(F:22)\r\n\tat g.h(I:3)",
    "OomFault: 7 bytes at 0x0\n  at a.b(C:9)\n\tat d.e(F:2)\t\n\tat other",
    "NetFault: 0x 10x1 0X1 ٣ appVersion\n\n",
    "no colon\rhere currentPage",
    "",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    1,
    1_704_067_200,
    2**63 - 1,
    -(2**63),
    MAX_VALID_TIME_MS,
    MAX_VALID_TIME_MS + 1,
]
EDGE_CASE_TIMESTAMPS += [MIN_VALID_TIME_MS, MIN_VALID_TIME_MS - 1, 600_000_000_000]
DURATIONS = [0, 1, 1, 5, MINUTE_MS, 30 * MINUTE_MS, HOUR_MS, DAY_MS, DAY_MS + 1, -1]
DURATIONS += [2**63 - 1, None]
ARRIVAL_MINUTES = [0, 0, 0, 1, 9, 10, 59, 60, 61, 70, 71, 25 * 60 - 1, 25 * 60, 44_640]
EXTRA_KEYS = ["channel", "City", "errorMajor", "currentPage", "appVersion", "", "é"]
EDGE_CASE_NUMBERS = [
    "12",
    " 12 ",
    "1.9",
    "-1.9",
    "1e3",
    "",
    " ",
    "n/a",
    "+1",
    "01",
    "1d",
    "0x1",
    "NaN",
]
EDGE_CASE_NUMBERS += [1.9, -0.5, 1e3, True, [1], {}, 2**31, 2**63, -(2**63), None]
NON_STRING_VALUES = [7, -1.5, True, {"b": 1, "a": [None, "é"]}, [], None]
INVALID_PAYLOADS = [
    None,
    b"",
    b"null",
    b"{}",
    b"[]",
    b"heartbeat 42",
    b"\x1f\x8b\xff city",
    b"\r\n",
    b"a\r",
]
INVALID_PAYLOADS += [
    b"\nb\r\r\nc",
    b"\xf0\x9f\x98 \xed\xa0\x80 \xe2\x82 \xc0\xaf",
    b"appVersion errorMajor",
]


def _generate_timestamp(rng: random.Random) -> int | None:
    if rng.random() < 0.06:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    day = rng.choice([0, 0, 0, 0, 1, 1, 2, 3, 6, 7, 8, 14, 29, 30, 31, 45, 59, 60])
    offset_ms = rng.choice([0, 0, 0, 1, 2, 3, 32, 47]) * 30 * MINUTE_MS
    offset_ms += rng.choice([0, 1, 2]) * MINUTE_MS + rng.choice([-1, 0, 0, 1])
    return NEW_YEAR_MS + day * DAY_MS + offset_ms


def _generate_record(rng: random.Random, log_type: str) -> dict:
    common_fields = {
        "userId": rng.choice(USERS),
        "appId": rng.choice(APPS),
        "appPlatform": rng.choice(["ios", "android", "", None]),
    }
    if log_type == "startup":
        return common_fields | {
            "appVersion": rng.choice(VERSIONS),
            "startTimeInMs": _generate_timestamp(rng),
            "activeTimeInMs": rng.choice(DURATIONS),
            "city": rng.choice(CITIES),
        }
    if log_type == "page":
        return common_fields | {
            "pageViewCntInSession": rng.choice([0, 1, 3, 3, 3, 3]),
            "currentPage": rng.choice(PAGES),
            "pageVisitIndex": rng.choice([-1, 0, 0, 1, 1, 2, 2, 3]),
            "nextPage": rng.choice([*PAGES, "only/next"]),
            "stayDurationInSecs": rng.choice([0, 1, 2, 30, 86_400, 86_401, -5, None]),
            "createTimeInMs": _generate_timestamp(rng),
        }
    return common_fields | {
        "errorMajor": rng.choice(ERROR_MAJORS),
        "errorInDetail": rng.choice(ERROR_DETAILS),
        "createTimeInMs": _generate_timestamp(rng),
    }


def generate_edge_case_payload(rng: random.Random) -> bytes | None:
    """Generate a payload of a random log type. About half are malformed or edge cases."""
    record = _generate_record(rng, rng.choice(["startup", "startup", "page", "error"]))
    key = rng.choice(list(record))
    fault = rng.randrange(32)
    if fault < 3:
        del record[key]
    elif fault < 7:
        is_numeric = key.endswith(("Ms", "Secs", "Index", "Session"))
        record[key] = rng.choice(EDGE_CASE_NUMBERS if is_numeric else NON_STRING_VALUES)
    elif fault < 9:
        extra_key = rng.choice(EXTRA_KEYS)
        record[extra_key] = rng.choice(["1", None, 4, False, {"city": "Nested"}, ["x"]])
    text = json.dumps(
        record, ensure_ascii=rng.random() < 0.3, indent=1 if fault == 9 else None
    )
    mutations = {
        9: text.replace("\n", "\r\n"),
        10: f'{text[:-1]}, "{key}": {rng.choice(["null", "5"])}}}',
        11: text[: rng.randrange(len(text))],
        12: rng.choice(
            [text.replace('"', "'"), f"[{text}]", f"{text[:-1]},}}", f"// x\n{text}"]
        ),
        13: rng.choice([f" \t\n{text}\n", f"{text} # retry", text + text]),
        14: text.replace(key, f"\\u{ord(key[0]):04x}{key[1:]}"),
    }
    if fault == 15:
        return rng.choice(INVALID_PAYLOADS)
    payload = mutations.get(fault, text).encode()
    return payload.replace(b"lm", b"\xe9") if fault == 16 else payload


def _pick_resent_payload(rng: random.Random, messages: Sequence[dict]) -> bytes | None:
    return rng.choice(messages)["msg_value"]


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for topic, partition, offset in [
        ("logs", 0, 0),
        ("logs", 1, 2**32 - 99),
        ("Logs", 0, 65_400),
    ]:
        for _ in range(500):
            offset += rng.choice([1] * 30 + [2, 9, 70_000])
            is_resent = rows and rng.random() < 0.1
            minute = rng.choice(ARRIVAL_MINUTES)
            arrived_at = timestamp_from_ms(
                NEW_YEAR_MS + minute * MINUTE_MS,
                rng.choice([-1, 0, 0, 999, 59_999_999]),
            )
            rows.append(
                {
                    "topic": topic,
                    "partition_id": partition,
                    "msg_offset": offset,
                    "msg_key": rng.choice(USERS),
                    "msg_value": (
                        _pick_resent_payload(rng, rows)
                        if is_resent
                        else generate_edge_case_payload(rng)
                    ),
                    "arrived_at": arrived_at,
                }
            )
    return rows


def _commits(rng: random.Random, messages: Sequence[dict]) -> list[dict]:
    commits = []
    for commit_id in rng.sample(range(300_000), 80):
        message = rng.choice(messages[:1000])
        boundary_offset = message["msg_offset"] + rng.choice([0, 1])
        commits.append(
            {
                "commit_id": commit_id,
                "group_id": rng.choice(["g1", "g1", "G1", "other", "third", ""]),
                "topic": rng.choice([message["topic"]] * 5 + ["retired"]),
                "partition_id": message["partition_id"],
                "until_offset": rng.choice([boundary_offset] * 6 + [0, 2**40]),
                "committed_at": timestamp_from_ms(NEW_YEAR_MS - commit_id),
            }
        )
    return commits


def _generate_cells(rng: random.Random) -> list[dict]:
    days = [
        "2024-01-01",
        "2024-01-02",
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
    ]
    days += ["1582-10-10", "2024-1-1", "٢٠٢٤-01-01", "2024-01-01\n"]
    columns = [("info", "count"), ("StatisticData", "clickCount")] * 4
    columns += [("INFO", "count"), ("info", "clickCount")]
    cells = {}
    for _ in range(300):
        key_parts = rng.sample([rng.choice(days), rng.choice(CITIES) or ""], 2)
        total = rng.choice([0, 1, 2, 3, -7, 2**40]).to_bytes(8, "big", signed=True)
        cells["_".join(key_parts), *rng.choice(columns)] = rng.choice(
            [total] * 9 + [total[4:], b""]
        )
    return [
        {
            "row_key": k,
            "col_family": f,
            "qualifier": q,
            "cell_value": value,
            "written_at": timestamp_from_ms(0),
        }
        for (k, f, q), value in cells.items()
    ]


def _archive(rng: random.Random, messages: Sequence[dict]) -> list[dict]:
    rows = []
    for message in messages:
        if message["msg_value"] is not None and message["arrived_at"].month != 2:
            arrival_bucket = f"{message['arrived_at']:%Y%m/%d/%H%M}"
            edge_case_buckets = [
                "202312/31/2300",
                "202312/99/0005",
                "202401/1/0000",
                f"{arrival_bucket}\n",
                "",
                "٢02401/01/0000",
            ]
            bucket = rng.choice([arrival_bucket] * 12 + edge_case_buckets)
            line = message["msg_value"].decode(errors="replace")
            rows += [{"bucket_path": bucket, "line": line}] * rng.choice(
                [0, 1, 1, 1, 2]
            )
    return rows


def _generate_history(
    rng: random.Random, table: str, log_type: str, n_records: int
) -> list[dict]:
    columns = [column.split()[0] for column in TABLE_SCHEMAS[table].split(",")][2:]
    rows = []
    for log_id in rng.sample(range(10 * n_records), n_records):
        is_resent = rows and rng.random() < 0.1
        fields = (
            rng.choice(rows)
            if is_resent
            else dict(zip(columns, _generate_record(rng, log_type).values()))
        )
        day = rng.choice([0, 1, 7, 8, 31, 47, 54, 55, 60])
        received_ms = NEW_YEAR_MS + day * DAY_MS + rng.choice([0, MINUTE_MS, HOUR_MS])
        row = fields | {
            "log_id": log_id,
            "received_at": timestamp_from_ms(received_ms, rng.choice([0, 700])),
        }
        rows += [row] * rng.choice([1] * 9 + [3])
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables with many nulls, duplicates, ties, hot keys and boundary values."""
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    return {
        "log_messages": messages,
        "offset_commits": _commits(rng, messages),
        "counter_cells": _generate_cells(rng),
        "archive_lines": _archive(rng, messages),
        "startup_logs": _generate_history(rng, "startup_logs", "startup", 1200),
        "page_visit_logs": _generate_history(rng, "page_visit_logs", "page", 1500),
        "error_logs": _generate_history(rng, "error_logs", "error", 900),
    }
