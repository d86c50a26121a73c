"""Test that the fast path skips JSON parsing for simple lines and matches full decoding."""

from __future__ import annotations

import json
import random

import pytest

from apptrail.operators import records
from apptrail.operators.dispositions import (
    COUNTED,
    OTHER_KIND,
    PROFILES,
    UNFILTERED,
    disposition,
    with_fast_path_disposition,
)
from apptrail.schemas import STARTUP
from apptrail.sinks.job_tables import COUNTER_TOTALS
from apptrail.sinks.store import Store
from apptrail.sources.tables import create_local_df
from apptrail.streaming.counters import online
from tests.comparing import to_multiset
from tests.made_up import (
    NEW_YEAR_MS,
    publish_messages,
    make_messages,
    make_startup_line,
)


def generate_corrupted_lines() -> list[str]:
    """Generate synthetic JSON lines, randomly adding edge-case fields and corrupting the text."""
    rng = random.Random(3)
    keys = [
        *STARTUP.keys,
        "currentPage",
        "errorMajor",
        "cityx",
        "cit",
        "",
        "\\u0063ity",
    ]
    values = [
        '"Elm"',
        '""',
        '"é😀 "',
        '"a\\nb"',
        '"a\\qb"',
        '"a\tb"',
        '"$1\\\\"',
        '"}"',
        '"7"',
    ]
    values += [
        '"appVersion"',
        '"\ufdd0\ufdef1.5\ufdd0\ufdef"',
        "null",
        "true",
        "{}",
        "1.5",
    ]
    values += ["0", "-0", "007", "-5", "9" * 18, "9" * 19, "9" * 1200, str(NEW_YEAR_MS)]
    lines = []
    for _ in range(6000):
        fields = [
            f'"{key}":{json.dumps(value)}'
            for key, value in json.loads(make_startup_line()).items()
        ]
        fields = rng.sample(fields, rng.choice([3, 5, 5]))
        for _ in range(rng.randrange(3)):
            field = f'"{rng.choice(keys)}":{rng.choice(values)}'
            fields.insert(rng.randrange(len(fields) + 1), field)
        line = "{" + rng.choice([",", ", "]).join(fields) + "}"
        if rng.random() < 0.3:
            position = rng.randrange(len(line) + 1)
            mutation = rng.choice(["", *'",:{}\\ \n0'])
            line = line[:position] + mutation + line[position + rng.randrange(2) :]
        lines.append(line)
    return lines


@pytest.mark.parametrize("profile", PROFILES, ids=lambda profile: profile.name)
def test_fast_path_matches_full_decoding_for_text_lines(spark, profile):
    lines = [
        make_startup_line(),
        '{"errorMajor":"a\\nb"}',
        None,
        "",
        "{}",
        *generate_corrupted_lines(),
    ]
    rows = ({"n": n, "line": line} for n, line in enumerate(lines))
    lines_df = create_local_df(spark, rows, "n int, line string")
    decoded_df = records.with_fields(lines_df, [STARTUP]).withColumn(
        "reason", disposition(profile)
    )
    expected_rows, actual_rows = (
        sorted(df.select("n", "reason", *STARTUP.columns).collect())
        for df in (decoded_df, with_fast_path_disposition(lines_df, profile))
    )
    assert [row.reason for row in actual_rows[:5]] == [
        COUNTED,
        OTHER_KIND,
        None,
        None,
        None,
    ]
    assert sum(row.reason is not None for row in actual_rows) > 1000
    for row, expected in zip(actual_rows, expected_rows, strict=True):
        assert row.reason in (None, expected.reason), lines[row.n]
        assert row.reason != COUNTED or row == expected, lines[row.n]


def test_counter_parses_only_lines_that_miss_fast_path(spark, settings, monkeypatch):
    fallback_lines = [make_startup_line(city="É"), make_startup_line(extra=1), "junk"]
    fast_path_lines = [
        make_startup_line(),
        json.dumps({"userId": "u1", "currentPage": "home"}),
    ]
    publish_messages(settings, make_messages(fast_path_lines * 20 + fallback_lines))
    parsed_lines = []
    original_with_fields = records.with_fields

    def with_fields_spy(lines, kinds):
        parsed_lines.extend(row.line for row in lines.select("line").collect())
        return original_with_fields(lines, kinds)

    monkeypatch.setattr(records, "with_fields", with_fields_spy)
    online.start_counter(spark, settings, UNFILTERED).awaitTermination()
    assert sorted(parsed_lines) == sorted(fallback_lines)
    store = Store(spark, settings.store)
    assert to_multiset(store.read(COUNTER_TOTALS)) == to_multiset(
        [("Elm_2024-01-01", 20), ("É_2024-01-01", 1)]
    )
    reasons = store.read(online.QUARANTINE).select("msg_offset", "reason")
    assert to_multiset(reasons) == to_multiset(
        [(41, "unknown_field"), (42, "malformed")]
    )
