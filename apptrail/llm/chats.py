"""Chat formatting with deduplication of cumulative snapshots, using only built-in functions.

Chat services often log the whole conversation again after every turn, each time under a new id.
Training on all those snapshots would repeat the early turns many times. A rolling hash over the
turns gives every conversation prefix a key. A conversation whose final key matches a proper prefix
of another is a snapshot, and an anti-join removes it before rendering.

Turns have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows with a null
``conv_id`` are dropped. Null turn numbers sort first, a null role becomes ``unknown`` and null text
is treated as empty. Duplicate rows count once, and ties on turn number are broken by role and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.functions.times import floor_div
from apptrail.llm.corpus import prepare_for_skew_join, stored
from apptrail.operators.timeline import Timeline

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Rolling hashes are computed in blocks of this many turns, so long conversations span tasks.
PART_TURNS = 4096

_HASH_COLUMNS = ("hash_0", "hash_1")
_ESCAPED_TURN_SQL = r"replace(role || '\n' || text, '<|im_', '<| im_')"
_RENDERED_TURN_SQL = rf"'{TURN_START}' || {_ESCAPED_TURN_SQL} || '{TURN_END}\n'"


def format_chats(turns: DataFrame) -> DataFrame:
    """Render the conversations that are not a proper prefix of another, with one row per turn.

    Each row has ``conv_id``, the turn's zero-based ``position``, ``n_turns``, ``copies``, ``text``
    and ``start``, the text's character offset in the rendered conversation. Conversations and
    texts may be of any length, and empty input produces no rows.

    Identical conversations are deduplicated to the smallest id, with their count in ``copies``.
    Each turn is wrapped in the turn markers, with its role on the first line. Markers inside a turn
    are escaped with a space, so text cannot impersonate another speaker.
    """
    indexed_turns = _add_turn_positions(turns)
    return indexed_turns.join(
        stored(_find_maximal_conversations(indexed_turns), "maximal-chats"), "conv_id"
    ).selectExpr(
        "conv_id",
        "position",
        "n_turns",
        "copies",
        "start",
        f"{_RENDERED_TURN_SQL} AS text",
    )


def _add_turn_positions(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and add their ``position`` and ``start`` offset."""
    normalized = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("number"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    length_expr = f"length({_RENDERED_TURN_SQL})"
    timeline = Timeline.sampled(normalized, ["conv_id"], ["number", "role", "text"])
    running_totals = timeline.with_running(
        place=("sum", "1"), stop=("sum", length_expr)
    ).rows
    position_exprs = "place - 1 AS position", f"stop - {length_expr} AS start"
    return stored(
        running_totals.selectExpr("conv_id", *position_exprs, "role", "text"), "chats"
    )


def _find_maximal_conversations(indexed_turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``copies`` for conversations that no other extends."""
    prefixes = stored(_compute_prefix_hashes(indexed_turns), "turn-prefixes")
    conversations = prefixes.filter("position = n_turns - 1").groupBy(
        *_HASH_COLUMNS, "n_turns"
    )
    conversations = conversations.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    proper_prefixes = (
        prefixes.filter("position < n_turns - 1").select(*_HASH_COLUMNS).distinct()
    )
    return conversations.join(proper_prefixes, list(_HASH_COLUMNS), "left_anti").drop(
        *_HASH_COLUMNS
    )


def _compute_prefix_hashes(indexed_turns: DataFrame) -> DataFrame:
    """Return one row per turn with the 128-bit hash of the conversation prefix ending there.

    The prefix hash is a running sum of per-turn hashes, each of which includes the turn's position.
    """
    digest_expr = "sha2(concat(length(role), ':', role, text), 256)"
    turn_hashes = (
        f"xxhash64('{hash_col}', position, {digest_expr}) AS {hash_col}_step"
        for hash_col in _HASH_COLUMNS
    )
    turn_hashes = indexed_turns.selectExpr("conv_id", "position", *turn_hashes)
    timeline = Timeline.in_blocks(
        turn_hashes, ["conv_id"], ["position"], floor_div("position", PART_TURNS)
    )
    sums = {
        hash_col: ("sum", f"CAST({hash_col}_step AS decimal(19))")
        for hash_col in _HASH_COLUMNS
    }
    turn_counts = prepare_for_skew_join(
        indexed_turns.groupBy("conv_id").agg(F.count("*").alias("n_turns"))
    )
    prefix_hashes = timeline.with_running(**sums).rows.join(turn_counts, "conv_id")
    return prefix_hashes.select("conv_id", "position", "n_turns", *_HASH_COLUMNS)
