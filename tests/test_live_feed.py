"""Tests that, during catch-up, the live feed decodes only lines the fast path cannot classify."""

from __future__ import annotations

from dataclasses import replace

from apptrail.operators.dispositions import counted_startups
from apptrail.sinks.store import Store
from apptrail.streaming.counters import running
from tests.comparing import to_multiset
from tests.made_up import publish_messages, make_messages, make_startup_line


def test_each_trigger_counts_both_fast_path_and_decoded_startups(
    spark, settings, monkeypatch
):
    plain_line = make_startup_line()
    incomplete_line = make_startup_line(city=None)
    escaped_line = plain_line.replace("Elm", "\\u0045lm")
    lines = (
        [plain_line] * 4
        + [escaped_line] * 2
        + [incomplete_line, '{"errorMajor":"x"}', plain_line]
    )
    publish_messages(settings, make_messages(lines))
    decoded_batches = []

    def spy_counted_startups(lines_df):
        decoded_batches.append(
            sorted(row.line for row in lines_df.select("line").collect())
        )
        return counted_startups(lines_df)

    monkeypatch.setattr(running, "counted_startups", spy_counted_startups)
    limited_settings = replace(settings, max_messages_per_batch=3)
    running.start_running_counts(
        spark, limited_settings, publish_updates=True
    ).awaitTermination()
    assert decoded_batches == [
        [plain_line] * 3,
        sorted([escaped_line, incomplete_line]),
    ]
    feed_df = Store(spark, settings.store).read(running.UPDATES).drop("day")
    assert to_multiset(feed_df) == to_multiset(
        [(1, "Elm", 3), (2, "Elm", 6), (3, "Elm", 7)]
    )
