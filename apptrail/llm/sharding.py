"""Proportional stratified interleaving: shards that each mirror the mixture of sources.

The rows of every source are shuffled by a seeded hash and spread evenly over the interval from 0
to 1. Sorted by that fraction, any stretch of rows holds each source in proportion, so the order is
simply cut into equal parts. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apptrail.llm.corpus import ceil_div, stored

# Rows are numbered in ranges of about this many, so no task sorts a whole source.
RANGE_ROWS = 20_000
MIN_RANGES = 256


def assign_stratified_shards(
    rows: DataFrame, n_shards: int, source: str = "source", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in it from 0, replacing columns of those names.

    Shard sizes differ by at most one row, and a source's count in a shard is within three of its
    share. The result depends on the rows and the seed, not on how they are partitioned. Every row
    is kept: a null source is a source like any other, all columns but maps enter the hash, null
    or not, and identical rows take neighbouring ranks. Texts may be of any length, and an empty
    table gives no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    rows = rows.drop("shard", "slot")
    total = rows.count()
    ranges = max(MIN_RANGES, ceil_div(total, RANGE_ROWS))
    hashable = [F.col(f"`{name}`") for name, kind in rows.dtypes if "map<" not in kind]
    drawn = rows.select(
        F.struct("*").alias("row"),
        F.col(source).alias("source"),
        _hash_to_unit_interval(F.lit(seed), *hashable).alias("draw"),
    )
    ranked = _with_row_numbers(
        stored(drawn, "drawn-rows"), "draw", ranges, within="source"
    )
    # A phase for each source keeps many small sources from meeting at the same fraction.
    fraction = (
        F.col("number") + _hash_to_unit_interval(F.lit(seed), F.col("source"))
    ) / F.col("total")
    spread = ranked.select(
        "row", "draw", fraction.alias("fraction"), F.lit(0).alias("corpus")
    )
    placed = _with_row_numbers(
        stored(spread, "ranked-rows"), "fraction", ranges, within="corpus"
    )
    shard = f"number * {n_shards} DIV total"
    slot = f"number - (({shard}) * total + {n_shards - 1}) DIV {n_shards}"
    return placed.selectExpr(
        "row.*", f"CAST({shard} AS INT) AS shard", f"{slot} AS slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a folder ``shard=N`` per shard, whose files hold its slots in their names' order."""
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(path)


def _hash_to_unit_interval(*columns: Column) -> Column:
    """A number in [0, 1) that looks random and depends only on the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _with_row_numbers(
    rows: DataFrame, order: str, ranges: int, within: str
) -> DataFrame:
    """Add each row's ``number`` from 0 in its group and the group's ``total``.

    ``order`` is spread evenly over [0, 1]. Rows are numbered within ranges of it, and only the
    ranges' counts are added up along a whole group.
    """
    rows = rows.withColumn("range", F.floor(F.col(order) * ranges))
    group = Window.partitionBy(within)
    before = F.sum("count").over(group.orderBy("range")) - F.col("count")
    offsets = (
        rows.groupBy(within, "range")
        .count()
        .select(
            F.col(within).alias("group"),
            F.col("range").alias("group_range"),
            before.alias("before"),
            F.sum("count").over(group).alias("total"),
        )
    )
    in_range = F.row_number().over(
        Window.partitionBy(within, "range").orderBy(order, "draw")
    )
    same = F.col(within).eqNullSafe(F.col("group")) & (
        F.col("range") == F.col("group_range")
    )
    return rows.join(offsets, same).withColumn("number", F.col("before") + in_range - 1)
