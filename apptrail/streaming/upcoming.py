"""Buffer the head of a consumer's backlog so that one backlog scan can plan many batches."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Row

# Intervals are never empty, so a message limit also bounds the intervals buffered on the driver.
MESSAGES_AHEAD = 200_000
BATCHES_AHEAD = 32

Partition = tuple[str, int]


def plan_read_ahead_counts(
    counts: Mapping[Partition, int], unread_counts: Mapping[Partition, int]
) -> dict[Partition, int]:
    """Return per-partition read-ahead counts: one batch's ``counts``, or more if limits allow."""
    n_batches = min(BATCHES_AHEAD, max(1, MESSAGES_AHEAD // sum(counts.values())))
    return {
        key: min(unread_counts[key], count * n_batches) for key, count in counts.items()
    }


def merge_batch_ranges(batches: Sequence[Sequence[Row]]) -> list[Row]:
    """Merge the offset ranges of consecutive batches into one range per partition."""
    by_partition: dict[Partition, list[Row]] = defaultdict(list)
    for batch_ranges in batches:
        for offset_range in batch_ranges:
            by_partition[offset_range[:2]].append(offset_range)
    return [
        _build_offset_range(key, ranges, sum(r.n_messages for r in ranges))
        for key, ranges in by_partition.items()
    ]


def _build_offset_range(
    key: Partition, intervals: Sequence[Mapping], n_messages: int
) -> Row:
    return Row(
        topic=key[0],
        partition_id=key[1],
        from_offset=intervals[0]["from_offset"],
        until_offset=intervals[-1]["until_offset"],
        n_messages=n_messages,
        files=sorted({file for interval in intervals for file in interval["files"]}),
    )


class PendingIntervals:
    """Per-partition queues of unread offset intervals, with the ``files`` that contain them."""

    def __init__(self, intervals: Iterable[Row] = ()) -> None:
        self._queues: dict[Partition, deque[dict]] = defaultdict(deque)
        self._held: Counter[Partition] = Counter()
        for row in sorted(intervals, key=lambda row: row.from_offset):
            self._queues[row.topic, row.partition_id].append(row.asDict())
            self._held[row.topic, row.partition_id] += (
                row.until_offset - row.from_offset
            )

    def covers(self, counts: Mapping[Partition, int]) -> bool:
        return all(self._held[key] >= count for key, count in counts.items())

    def take(self, counts: Mapping[Partition, int]) -> tuple[list[Row], list[dict]]:
        """Dequeue one batch and return its per-partition offset ranges and its intervals."""
        dequeued = {
            key: list(self._first(key, count)) for key, count in counts.items() if count
        }
        ranges = [
            _build_offset_range(key, intervals, counts[key])
            for key, intervals in dequeued.items()
        ]
        return ranges, [
            interval for intervals in dequeued.values() for interval in intervals
        ]

    def _first(self, key: Partition, count: int) -> Iterator[dict]:
        queue = self._queues[key]
        self._held[key] -= count
        while count:
            interval = queue.popleft()
            split_offset = min(
                interval["until_offset"], interval["from_offset"] + count
            )
            if split_offset < interval["until_offset"]:
                queue.appendleft(interval | {"from_offset": split_offset})
            count -= split_offset - interval["from_offset"]
            yield interval | {"until_offset": split_offset}
