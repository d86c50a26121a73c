"""Parse multiple record kinds into a single stream of user events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.functions.conditions import all_not_null
from apptrail.functions.lines import may_have_key
from apptrail.functions.times import is_clock_set
from apptrail.operators import records
from apptrail.schemas import RecordKind


def parse_user_events(lines: DataFrame, kinds: Sequence[RecordKind]) -> DataFrame:
    """Parse lines that decode as one of ``kinds`` and have a user id, app id and valid event time.

    The result has the typed columns, the name of the first matching ``kind`` and ``time_ms``.
    """
    prefilter_keys = [
        kind.marker if kind.needs_marker else kind.time_key for kind in kinds
    ]
    candidates = lines.filter(may_have_key("line", *prefilter_keys))
    kind_name = F.coalesce(
        *(F.when(records.decodes_as(kind), kind.name) for kind in kinds)
    )
    time_cases = " ".join(
        f"WHEN '{kind.name}' THEN {kind.time_column}" for kind in kinds
    )
    return (
        records.with_fields(candidates, kinds)
        .withColumn("kind", kind_name)
        .withColumn("time_ms", F.expr(f"CASE kind {time_cases} END"))
        .filter(all_not_null("app_id", "user_id") & is_clock_set("time_ms"))
    )
