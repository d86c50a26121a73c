"""Test record decoding and dispositions using synthetic malformed and edge-case lines."""

from __future__ import annotations

import json
import random
import re
from decimal import Decimal

import pytest

from apptrail.functions.lines import contains_any
from apptrail.operators import records
from apptrail.operators.dispositions import (
    UNFILTERED,
    VALIDATED,
    count_by_day_and_city,
    counted_startups,
    disposition,
)
from apptrail.schemas import PAGE_VISIT, RECORD_KINDS, STARTUP, Field, RecordKind
from tests.comparing import to_multiset
from tests.made_up import NEW_YEAR_MS, generate_edge_case_payload, make_startup_line

JSON_NUMBER = re.compile(
    r"\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*", re.ASCII
)
BITS = {"int": 31, "bigint": 63}


def make_lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "n bigint, line string")


def make_payloads_df(spark, payloads):
    df = spark.createDataFrame(list(enumerate(payloads)), "n bigint, msg_value binary")
    return records.with_line(df)


def reference_field_value(record: dict, field: Field):
    value = record.get(field.key)
    if not field.is_number:
        is_string_or_null = value is None or isinstance(value, str)
        return (
            value
            if is_string_or_null
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )
    if value is None or isinstance(value, str) and not value.strip():
        defaults_to_zero = (
            field.zero_if_null or field.zero_if_absent and field.key not in record
        )
        return 0 if defaults_to_zero else None
    if not JSON_NUMBER.fullmatch(str(value)):
        raise ValueError(value)
    number = int(Decimal(str(value)))
    if not -(2 ** BITS[field.type]) <= number < 2 ** BITS[field.type]:
        raise ValueError(value)
    return number


def reference_decode(payload: bytes | None, kind: RecordKind) -> tuple | None:
    """Decode one payload with Python's JSON parser as a reference for the Spark decoder."""
    line = (payload or b"").decode(errors="replace")
    try:
        record, _ = json.JSONDecoder().raw_decode(line.lstrip(" \t\r\n"))
        if not isinstance(record, dict) or set(record) - set(kind.keys):
            return None
        values = tuple(reference_field_value(record, field) for field in kind.fields)
    except ValueError:
        return None
    return values if kind.marker in line or not kind.needs_marker else None


@pytest.mark.parametrize("kind", RECORD_KINDS, ids=lambda kind: kind.name)
def test_decoding_matches_reference_parser(spark, kind):
    rng = random.Random(7)
    payloads = [generate_edge_case_payload(rng) for _ in range(6000)]
    decoded_df = records.decode(make_payloads_df(spark, payloads), kind).select(
        "n", *kind.columns
    )
    expected = [
        (n, *values)
        for n, p in enumerate(payloads)
        if (values := reference_decode(p, kind))
    ]
    assert len(expected) > 1000
    assert to_multiset(decoded_df) == to_multiset(expected)


def test_decoding_fuzzed_json_matches_reference_parser(spark):
    """Spark's parser can recover from some syntax errors; it must not yield a partial record."""
    rng = random.Random(11)
    valid_line = make_startup_line(
        city='a"b\\é', appPlatform={"x": ["y", None]}, activeTimeInMs="12"
    )
    payloads = []
    for _ in range(20_000):
        line = valid_line
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(line))
            mutation = rng.choice(["", *"\"\\{}[],:/ \t\n\x00u.-x'"])
            line = line[:position] + mutation + line[position + rng.choice([0, 1]) :]
        payloads.append(line.encode())
    decoded_df = records.decode(make_payloads_df(spark, payloads), STARTUP).select(
        "n", *STARTUP.columns
    )
    expected = [
        (n, *row)
        for n, p in enumerate(payloads)
        if (row := reference_decode(p, STARTUP))
    ]
    assert 1000 < len(expected) < 10_000
    assert to_multiset(decoded_df) == to_multiset(expected)


def test_invalid_bytes_become_replacement_characters(spark):
    rng = random.Random(3)
    alphabet = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe9\xed\xef\xf0\xf4\xf5\xff"
    payloads = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(5000)]
    expected = [
        (n, payload.decode(errors="replace")) for n, payload in enumerate(payloads)
    ]
    assert to_multiset(
        make_payloads_df(spark, payloads).select("n", "line")
    ) == to_multiset(expected)


def test_decimals_are_truncated_without_floating_point_rounding(spark):
    cases = {
        "1709143565847.99999": 1709143565847,
        "1709146469672000.9": 1709146469672000,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        '" 9223372036854775807.9 "': 2**63 - 1,
        "-0": 0,
        "1.5E2": 150,
        "1e-400": 0,
    }
    invalid_literals = [
        "9223372036854775808.0",
        "1e400",
        "NaN",
        '"Infinity"',
        '"1e999999999"',
    ]
    lines = [
        f'{{"startTimeInMs": {literal}}}' for literal in [*cases, *invalid_literals]
    ]
    decoded_df = records.decode(make_lines_df(spark, lines), STARTUP).select(
        "n", "start_time_ms"
    )
    assert to_multiset(decoded_df) == to_multiset(enumerate(cases.values()))


def test_page_visit_defaults_distinguish_missing_from_null(spark):
    null_fields = dict.fromkeys(
        ["currentPage", "pageVisitIndex", "stayDurationInSecs", "createTimeInMs"]
    )
    lines = ['{"currentPage": "home"}', json.dumps(null_fields)]
    decoded_df = records.decode(make_lines_df(spark, lines), PAGE_VISIT)
    numeric_df = decoded_df.select(
        "n", "page_view_cnt", "page_visit_index", "stay_secs", "create_time_ms"
    )
    assert to_multiset(numeric_df) == to_multiset(
        [(0, 0, 0, 0, 0), (1, 0, 0, None, None)]
    )


DISPOSITIONS = [
    (make_startup_line(), "counted", "counted"),
    (make_startup_line(), "counted", "counted"),
    (
        make_startup_line(startTimeInMs=NEW_YEAR_MS + 16 * 3_600_000),
        "counted",
        "counted",
    ),
    (
        make_startup_line(
            appVersion=None, city="new_town", startTimeInMs="1704153600000"
        ),
        "counted",
        "counted",
    ),
    (make_startup_line(city=None), "counted", "missing_required"),
    (make_startup_line(userId=None), "counted", "missing_required"),
    (make_startup_line(appId=None), "counted", "missing_required"),
    (f'{{"city": "Elm", "startTimeInMs": {NEW_YEAR_MS}}}', "counted", "no_marker"),
    (make_startup_line(city=""), "counted", "counted"),
    (
        f'{{"city": "currentPage", "startTimeInMs": {NEW_YEAR_MS}}}',
        "counted",
        "counted",
    ),
    (make_startup_line(startTimeInMs=None), "bad_time", "bad_time"),
    (make_startup_line(startTimeInMs=2**63 - 1), "bad_time", "bad_time"),
    (make_startup_line(startTimeInMs="soon"), "bad_type", "bad_type"),
    (make_startup_line(extra=1), "unknown_field", "unknown_field"),
    ('{"currentPage": null}', "other_kind", "other_kind"),
    (
        '{"errorMajor": "E1", "errorInDetail": "bad appVersion"}',
        "other_kind",
        "other_kind",
    ),
    (make_startup_line()[:-9], "malformed", "malformed"),
    ("heartbeat 42", "malformed", "no_marker"),
    (None, "malformed", "no_marker"),
]


def test_each_line_gets_first_matching_disposition(spark):
    lines_df = make_lines_df(spark, [line for line, _, _ in DISPOSITIONS])
    decoded_df = records.with_fields(lines_df, [STARTUP])
    dispositions_df = decoded_df.select(
        "line", disposition(UNFILTERED), disposition(VALIDATED)
    )
    assert to_multiset(dispositions_df) == to_multiset(DISPOSITIONS)


@pytest.mark.parametrize(
    ("profile", "zone", "elm", "others"),
    [
        (UNFILTERED, "UTC", [("2024-01-01", 6)], ["", "currentPage", "null"]),
        (VALIDATED, "UTC", [("2024-01-01", 3)], ["", "currentPage"]),
        (
            VALIDATED,
            "Asia/Shanghai",
            [("2024-01-01", 2), ("2024-01-02", 1)],
            ["", "currentPage"],
        ),
    ],
)
def test_counts_respect_profile_and_time_zone(spark, profile, zone, elm, others):
    lines_df = make_lines_df(spark, [line for line, _, _ in DISPOSITIONS])
    expected = [(day, "Elm", count) for day, count in elm]
    expected += [("2024-01-01", city, 1) for city in others] + [
        ("2024-01-02", "new_town", 1)
    ]
    assert to_multiset(
        count_by_day_and_city(counted_startups(lines_df, profile), zone)
    ) == to_multiset(expected)


def test_contains_any_matches_keywords_literally(spark):
    lines_df = make_lines_df(
        spark, ["it's", "a\\b", "100%", "${x}", "青湾", "plain", None]
    )
    matched_df = lines_df.filter(
        contains_any("line", ["'", "\\", "%", "${x}", "湾", "PLAIN", "."])
    )
    assert sorted(row.n for row in matched_df.collect()) == [0, 1, 2, 3, 4]
    assert lines_df.filter(contains_any("line", [])).count() == 0


def test_numeric_literals_are_decoded_exactly(spark):
    kind = RECORD_KINDS[0]
    cases = {
        '{"appVersion":1.10}': ("1.10", None),
        '{"appVersion": 12345678.9 ,"startTimeInMs":-0.9}': ("12345678.9", 0),
        '{"appVersion":1e400,"startTimeInMs":"1e-00001"}': ("1e400", 0),
        '{"appVersion":{"a": [1.50, 2E+3], "b": ":1.0,"}}': (
            '{"a":[1.50,2E+3],"b":":1.0,"}',
            None,
        ),
        '{"city":"a","city":"b","startTimeInMs":1709164799999.99999}': (
            None,
            1709164799999,
        ),
        '{"startTimeInMs":0.99999999999999999999999}': (None, 0),
        '{"startTimeInMs":9.223372036854775807e18}': (None, 2**63 - 1),
        '{"startTimeInMs":0.00012E+0006,"appVersion":"\\",1.0,"}': ('",1.0,', 120),
        '{"startTimeInMs":0e99999999999}': (None, 0),
    }
    invalid_lines = [
        '{"startTimeInMs":1e19}',
        '{"startTimeInMs":1e99999999999}',
        '{"city":1.}',
        '{"city":01.5}',
    ]
    decoded_df = records.decode(make_lines_df(spark, [*cases, *invalid_lines]), kind)
    assert {
        row.line: (row.app_version, row.start_time_ms) for row in decoded_df.collect()
    } == cases
