"""Parquet tables that support batched key lookups without a full table scan.

Rows are sharded and sorted by key hash, and written in small pages with Bloom filters. A lookup
prunes to the shards of its keys and pushes down a predicate for each key. Parquet skips row groups
whose Bloom filter excludes the key and reads one page from each of the others, so the cost scales
with the batch size rather than the table size.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.folders import Folder
from apptrail.operators.joins import broadcast_if_small
from apptrail.session import defaulting
from apptrail.workspace import checkpointed

SHARD_ROWS = 1 << 20
PAGE_ROWS = 128
# Above this many keys, a full table scan is cheaper than planning the pushdown predicates.
MAX_PUSHDOWN_KEYS = 16_384

_KEYS_PER_SCAN = 512
_ROW_GROUP_ROWS = 1 << 16
_METADATA_FILE = "_shape.json"
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": _ROW_GROUP_ROWS,
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.enable.dictionary": False,
    "parquet.bloom.filter.enabled#key_hash": True,
    "parquet.bloom.filter.expected.ndv#key_hash": _ROW_GROUP_ROWS,
}
# A longer IN list is pushed down as one predicate, and page indexes use only its min and max.
_IN_FILTER_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_KEYS_PER_SCAN)
}


class LookupTable:
    """A write-once table at ``path`` that is looked up by the ``key`` columns."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema, self._key = schema, list(key)
        self._opened: tuple[DataFrame, dict] | None = None

    def exists(self) -> bool:
        return self._folder.exists()

    def publish(self, rows: DataFrame) -> None:
        """Write the table atomically. ``rows`` is counted first to choose the number of shards."""
        n_rows = rows.count()
        n_shards = n_rows // SHARD_ROWS + 1
        rows = rows.withColumn("key_hash", F.xxhash64(*self._key))
        rows = rows.withColumn("shard", F.pmod("key_hash", F.lit(n_shards)))
        rows = rows.repartition(n_shards, "shard").sortWithinPartitions(
            "shard", "key_hash"
        )
        with self._folder.publishing() as staging:
            rows.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
                staging.path, mode="append", partitionBy="shard"
            )
            (staging / _METADATA_FILE).write_text(
                json.dumps({"n_rows": n_rows, "n_shards": n_shards})
            )

    def matching(self, probe_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``probe_df``, which should be cached."""
        table_df, metadata = self._open()
        max_keys = min(MAX_PUSHDOWN_KEYS, metadata["n_rows"] // PAGE_ROWS)
        keys = broadcast_if_small(probe_df).select(self._key)
        hashes = [
            key_hash
            for (key_hash,) in probe_df.select(F.xxhash64(*self._key)).take(
                max_keys + 1
            )
        ]
        if len(hashes) > max_keys:
            return table_df.join(keys, self._key, "left_semi").drop("key_hash", "shard")
        hashes = sorted(
            set(hashes), key=lambda key_hash: key_hash % metadata["n_shards"]
        )
        scans = [table_df.limit(0)]
        for start in range(0, len(hashes), _KEYS_PER_SCAN):
            hash_batch = hashes[start : start + _KEYS_PER_SCAN]
            shards = {key_hash % metadata["n_shards"] for key_hash in hash_batch}
            predicate = f"shard IN ({_long_literals(shards)}) AND key_hash IN ({_long_literals(hash_batch)})"
            scans.append(table_df.filter(predicate))
        matched_df = reduce(DataFrame.union, scans).join(keys, self._key, "left_semi")
        with defaulting(self._spark, _IN_FILTER_PUSHDOWN_SETTINGS):
            return checkpointed(matched_df.drop("key_hash", "shard"))

    def _open(self) -> tuple[DataFrame, dict]:
        """Return the table and its metadata. It is immutable, so files are listed only once."""
        if self._opened is None:
            reader = self._spark.read.schema(
                f"{self._schema}, key_hash bigint, shard bigint"
            )
            metadata = json.loads((self._folder / _METADATA_FILE).read_text())
            self._opened = reader.parquet(self._folder.path), metadata
        return self._opened


def _long_literals(values: Sequence[int] | set[int]) -> str:
    return ", ".join(f"{value}L" for value in values)
