"""Schema drift: the JSON keys and value types observed in client payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.lines import UNKNOWN_KIND, decode_payload
from apptrail.operators.records import with_json_entries
from apptrail.schemas import ERROR, PAGE_VISIT, RECORD_KINDS, STARTUP
from apptrail.sources.tables import read_messages

# The parser returns every value as text. Prefix each JSON string, including keys, with a tag
# before parsing so that a value's type can be inferred from its first character.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"
_TYPE_OF_VALUE = f"""CASE
    WHEN json_value IS NULL THEN 'null'
    WHEN startswith(json_value, '{_STRING_TAG}') THEN 'string'
    WHEN startswith(json_value, '{{') THEN 'object'
    WHEN startswith(json_value, '[') THEN 'array'
    WHEN json_value IN ('true', 'false') THEN 'boolean'
    ELSE 'number' END"""


def profile_json_keys(messages: DataFrame) -> DataFrame:
    """Return the message count and first arrival time per record kind, top-level key and JSON type.

    The kind is inferred from marker keys. ``known`` is true if the key is in that kind's schema.
    """
    tagged_lines = messages.select(
        F.expr("unix_millis(arrived_at) AS arrived_ms"),
        F.regexp_replace(
            decode_payload("msg_value"), _JSON_STRING, f'"{_STRING_TAG}$1"'
        ).alias("line"),
    )
    when_clauses = " ".join(
        f"WHEN array_contains(json_keys, '{_STRING_TAG}{kind.marker}') THEN '{kind.name}'"
        for kind in (ERROR, PAGE_VISIT, STARTUP)
    )
    is_known_key = F.lit(False)
    for kind in RECORD_KINDS:
        is_known_key |= (F.col("kind") == kind.name) & F.col("json_key").isin(kind.keys)
    return (
        with_json_entries(tagged_lines)
        .withColumn("kind", F.expr(f"CASE {when_clauses} ELSE '{UNKNOWN_KIND}' END"))
        .selectExpr("*", "posexplode(json_keys) AS (place, tagged_key)")
        .filter("array_position(json_keys, tagged_key) = place + 1")
        .withColumn("json_value", F.expr("json_values[place]"))
        .groupBy("kind", "tagged_key", F.expr(f"{_TYPE_OF_VALUE} AS json_type"))
        .agg(
            F.expr("count(*) AS n_messages"), F.expr("min(arrived_ms) AS first_seen_ms")
        )
        .withColumn(
            "json_key", F.expr(f"substring(tagged_key, {len(_STRING_TAG) + 1})")
        )
        .select(
            "kind",
            "json_key",
            "json_type",
            "n_messages",
            "first_seen_ms",
            is_known_key.alias("known"),
        )
    )


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's keys and value types per record kind, and when each was first seen."""
    return profile_json_keys(read_messages(spark, data_dir))
