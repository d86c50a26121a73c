"""Test that fast-path validation agrees with the parser and only unmatched messages are parsed."""

from __future__ import annotations

import json
import random

from apptrail.functions.times import MIN_VALID_TIME_MS, MAX_VALID_TIME_MS
from apptrail.operators.dispositions import with_usable_kind
from apptrail.operators.plain_records import matches_valid_payload
from apptrail.operators.records import with_line
from apptrail.plans.records import quarantine
from apptrail.schemas import POSITION_SCHEMA, RECORD_KINDS
from tests.comparing import to_multiset
from tests.made_up import make_startup_line
from tests.test_plain_records import generate_corrupted_lines
from tests.test_plain_startups import make_payloads_df


def generate_edge_case_payloads() -> list[bytes | None]:
    """Generate synthetic payloads for every record kind, many of them deliberately corrupted."""
    values = [
        '"a"',
        '""',
        '"é😀"',
        '"a\\n\\"b\\\\"',
        '"\\ud800"',
        '"\\u12"',
        '"\\q"',
        '"a\tb"',
    ]
    values += ['"a:1.5,"', '"\ufdd0\ufdef1\ufdd0\ufdef"', '"' + "\\n" * 8000 + '"']
    values += ["null", "true", "{}"]
    numbers = [
        0,
        -7,
        2**31 - 1,
        2**31,
        2**63,
        MIN_VALID_TIME_MS - 1,
        MAX_VALID_TIME_MS + 1,
    ]
    numbers += ["-0", "07", "1.", "1.5", "1e30", "1." + "5" * 1200]
    numbers += [
        f"{sign}{'9' * n}.9" for sign in ("", "-") for n in (9, 10, 13, 14, 15, 18, 19)
    ]
    values += [
        template.format(number) for number in numbers for template in ("{}", '"{}"')
    ]
    keys = sorted({key for kind in RECORD_KINDS for key in kind.keys})
    leading_fields = (
        '"startTimeInMs":5',
        '"currentPage":"home"',
        '"errorMajor":"x"',
        '"userId":"u"',
    )
    lines = [
        f'{{{field},"{key}":{value}}}'
        for field in leading_fields
        for key in keys
        for value in values
    ]
    lines += [
        '{"city":"Elm"} "startTimeInMs":5',
        '{"city":"\\"startTimeInMs\\":5"}',
        "{}",
        "",
    ]
    payloads = [line.encode() for line in (*lines, *generate_corrupted_lines())]
    rng = random.Random(5)
    corruptions = [
        b"\xff",
        b"\xc3",
        b"\xe2\x82",
        b"\xf0\x9f",
        b"\xc0\xa2",
        b"\0",
        b'"',
        b"\\",
        b",",
    ]
    for payload in rng.sample(payloads, 5000):
        index = rng.randrange(len(payload) + 1)
        payloads.append(payload[:index] + rng.choice(corruptions) + payload[index:])
    return [None, *payloads]


def test_payloads_accepted_by_fast_path_are_accepted_by_parser(spark):
    messages_df = make_payloads_df(spark, generate_edge_case_payloads()).withColumn(
        "is_sure", matches_valid_payload("msg_value")
    )
    rows = with_usable_kind(with_line(messages_df)).collect()
    assert {row.is_sure for row in rows} == {True, False}
    assert [row.msg_value for row in rows if row.is_sure and not row.kind] == []
    assert {row.kind for row in rows if row.is_sure} == {
        kind.name for kind in RECORD_KINDS
    }


def test_parses_only_messages_not_matched_by_fast_path(spark, monkeypatch):
    # Synthetic messages. The last three are deliberately invalid.
    error_line = json.dumps(
        {"errorMajor": "x", "errorInDetail": "Fault\n\tat currentPage"}
    )
    fast_path_lines = [
        make_startup_line(),
        error_line,
        '{"currentPage":"é","nextPage":null,"pageVisitIndex":"1.5"}',
    ]
    fallback_lines = [
        '{"startTimeInMs":1e3}',
        None,
        "heartbeat",
        '{"startTimeInMs":null}',
    ]
    rows = [
        ("logs", 0, offset, line and line.encode())
        for offset, line in enumerate(fallback_lines + fast_path_lines)
    ]
    rows += [
        rows[2],
        rows[-1],
        ("logs", 1, 0, fast_path_lines[0].encode()),
        ("logs", None, 0, None),
    ]
    parsed_lines = set()

    def spy_on_parser(lines_df):
        parsed_lines.update(row.line for row in lines_df.collect())
        return with_usable_kind(lines_df)

    monkeypatch.setattr(quarantine, "with_usable_kind", spy_on_parser)
    messages_df = spark.createDataFrame(rows, f"{POSITION_SCHEMA}, msg_value binary")
    assert to_multiset(quarantine.check_partitions(messages_df)) == to_multiset(
        [
            ("logs", 0, 9, 4, 1, 8, False),
            ("logs", 1, 1, 0, None, 0, True),
            ("logs", None, 1, 0, None, 0, True),
        ]
    )
    assert parsed_lines == set(fallback_lines)
