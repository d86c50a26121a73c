"""Store tables written by both the streaming and the batch jobs."""

from __future__ import annotations

from apptrail.operators.offsets import POSITIONS_SCHEMA
from apptrail.schemas import PARTITION
from apptrail.sinks.store import Table

# Partition expressions for tables looked up by a date string, alone or embedded in a row key.
PARTITION_BY_DAY = "crc32(day)"
PARTITION_BY_ROW_KEY_DAY = (
    "crc32(regexp_extract(string(row_key), '[0-9]{4}-[0-9]{2}-[0-9]{2}', 0))"
)
# Partition expression for tables looked up by archive bucket.
PARTITION_BY_BUCKET_DAY = "bigint(replace(left(bucket_path, 9), '/', ''))"

COUNTER_TOTALS = Table(
    "totals",
    "row_key string, click_count bigint",
    key=("row_key",),
    partition=PARTITION_BY_ROW_KEY_DAY,
)
OFFSETS = Table("offsets", POSITIONS_SCHEMA, key=PARTITION, always_whole=True)

# Idempotency token for the commit that imports the totals from the counter cells.
CELLS_TOKEN = "counter-cells"
