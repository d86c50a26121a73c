"""Test that the counters' fast path handles benign payload variants and matches full decoding."""

from __future__ import annotations

import json

import pytest

from apptrail.operators import records
from apptrail.operators.dispositions import (
    COUNTED,
    OTHER_KIND,
    PROFILES,
    UNFILTERED,
    disposition,
    count_fast_path_messages,
    with_fast_path_disposition,
)
from apptrail.schemas import STARTUP
from apptrail.sources.tables import create_local_df
from tests.comparing import to_multiset
from tests.made_up import NEW_YEAR_MS, make_startup_line
from tests.test_plain_records import generate_corrupted_lines


def make_payloads_df(spark, payloads: list[bytes | None]):
    rows = ({"n": n, "msg_value": payload} for n, payload in enumerate(payloads))
    return create_local_df(spark, rows, "n int, msg_value binary")


@pytest.mark.parametrize("profile", PROFILES, ids=lambda profile: profile.name)
def test_fast_path_matches_full_decoding_for_binary_payloads(spark, profile):
    record = json.loads(make_startup_line())
    fast_path_cases = {
        json.dumps(record, indent=2): COUNTED,
        f" {make_startup_line()} and more": COUNTED,
        json.dumps(record | {"activeTimeInMs": None}): COUNTED,
        json.dumps(record | {"startTimeInMs": str(NEW_YEAR_MS)}): COUNTED,
        '{"city":null,' + make_startup_line()[1:]: COUNTED,
        '{"currentPage":"home","stayDurationInSecs":1.5} and more': OTHER_KIND,
    }
    # These synthetic payloads are deliberately corrupted; many contain invalid UTF-8.
    ambiguous_lines = [
        make_startup_line() + '"city":"Oak"',
        make_startup_line()[:-1] + ',"city":null}',
    ]
    cities = [
        bytes([first_byte, second_byte, *[0x80] * n_trailing_bytes])
        for first_byte in range(0x7F, 0x100)
        for second_byte in (0x41, 0x80, 0x8F, 0x90, 0x9F, 0xA0, 0xB7, 0xBF)
        for n_trailing_bytes in range(3)
    ]
    payloads = [
        line.encode()
        for line in (*fast_path_cases, *ambiguous_lines, *generate_corrupted_lines())
    ]
    payloads += [
        None,
        *(make_startup_line().encode().replace(b"Elm", city) for city in cities),
    ]
    messages = make_payloads_df(spark, payloads)
    decoded_df = records.with_fields(records.with_line(messages), [STARTUP])
    fast_path_df = with_fast_path_disposition(messages, profile, line="msg_value")
    expected_rows, actual_rows = (
        sorted(df.select("n", "reason", *STARTUP.columns).collect())
        for df in (decoded_df.withColumn("reason", disposition(profile)), fast_path_df)
    )
    assert [row.reason for row in actual_rows[: len(fast_path_cases)]] == list(
        fast_path_cases.values()
    )
    for row, expected in zip(actual_rows, expected_rows, strict=True):
        assert row.reason in (None, expected.reason), payloads[row.n]
        assert row.reason != COUNTED or row == expected, payloads[row.n]


def test_only_counts_and_unclassified_payloads_are_shuffled(spark):
    payloads = [
        b"junk",
        None,
        *[make_startup_line().encode(), b'{"errorMajor":"x"}'] * 5,
    ]
    counts = count_fast_path_messages(
        make_payloads_df(spark, payloads), UNFILTERED, "UTC", [], ["n"]
    )
    assert to_multiset(counts.select("n", "city", "n_messages")) == to_multiset(
        [(0, None, 1), (1, None, 1), (None, "Elm", 5)]
    )
