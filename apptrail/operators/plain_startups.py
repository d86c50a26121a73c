"""Recognising the lines that a counter need not parse, a whole Arrow batch at a time.

They begin with one flat JSON object in valid UTF-8 that has no escape in a key, and no quote
follows it. In a startup each field is also null, a string without escapes or an integer that fits.
There ``"key":`` can only be a key, so a field is found by a search for those bytes.

Arrow matches a pattern as an automaton, in one step a byte. Java's matcher, which
``plain_records.py`` uses where no Python worker is wanted, takes several times as long.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from apptrail.operators.plain_records import MAX_PLAIN_BYTES
from apptrail.schemas import STARTUP

_SPACE = r"[ \t\r\n]*"
_ASCII = r'[^\x00-\x1f"\\\x80-\xff]'
# UTF-8 without the 64 code points around U+FDD0, which begins the full decoder's own marks.
_NON_ASCII = (
    r"(?:[\xc2-\xdf]|\xe0[\xa0-\xbf]|\xed[\x80-\x9f]|\xef[\x80-\xb6\xb8-\xbf]"
    r"|(?:[\xe1-\xec\xee]|\xf0[\x90-\xbf]|[\xf1-\xf3][\x80-\xbf]|\xf4[\x80-\x8f])[\x80-\xbf])"
    r"[\x80-\xbf]"
)
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_INTEGER = "(?:-?[1-9][0-9]{0,17}|0)"
_VALUE_PATTERNS = {
    "string": f'(?:"(?:{_ASCII}|{_NON_ASCII})*"|null)',
    "bigint": f'(?:{_INTEGER}|"{_INTEGER}"|null)',
}
_ANY_VALUE = rf'(?:"(?:{_ASCII}|{_NON_ASCII}|{_ESCAPE})*"|{_INTEGER}(?:\.[0-9]{{1,18}})?|null|true|false)'
_CAPTURE_PATTERNS = {
    "string": rf'\A{_SPACE}"(?P<value>[^"]*)',
    "bigint": rf'\A{_SPACE}"?(?P<value>-?[0-9]+)',
}

# These functions travel with the job, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_plain_startup(
    line: str,
    columns: Sequence[str],
    required: Sequence[str],
    other_keys: Sequence[str],
) -> Column:
    """A struct of ``is_other`` and some startup ``columns``, for a line as text or as bytes.

    For a plain startup with a value in all ``required`` text columns, the columns are those that
    full decoding gives. For all other lines they are null. ``is_other`` is true for a plain line
    with one of ``other_keys`` at its top level.
    """
    fields = {field.column: (field.key, field.type) for field in STARTUP.fields}
    member = (
        "(?:"
        + "|".join(
            _member_pattern(key, _VALUE_PATTERNS[name]) for key, name in fields.values()
        )
        + ")"
    )
    any_member = _member_pattern(f"{_ASCII}*", _ANY_VALUE)
    marker = _member_pattern("|".join(other_keys), _ANY_VALUE)
    startup = _object_pattern(f"{member}(?:,{member})*")
    other = _object_pattern(f"(?:{any_member},)*{marker}(?:,{any_member})*")

    def recognise(lines: pa.Array) -> pa.Array:
        is_short = pc.less_equal(pc.binary_length(lines), MAX_PLAIN_BYTES)
        is_startup = pc.and_(is_short, pc.match_substring_regex(lines, startup))
        others, places = _filter_with_indices(lines, pc.and_not(is_short, is_startup))
        is_other = pc.match_substring_regex(others, other).take(places)
        startups, places = _filter_with_indices(lines, is_startup)
        for column in required:
            rest = _after_key(startups, fields[column][0])
            places = _mask_indices(
                places, pc.match_substring_regex(rest, rf'\A{_SPACE}"').take(places)
            )
        values = (
            _extract_field(startups, *fields[column]).take(places) for column in columns
        )
        return pa.StructArray.from_arrays([is_other, *values], ["is_other", *columns])

    schema = ", ".join(
        ["is_other boolean", *(f"{name} {fields[name][1]}" for name in columns)]
    )
    # Otherwise every filter on the result could get a call of its own.
    return F.arrow_udf(recognise, schema).asNondeterministic()(
        F.col(line).cast("binary")
    )


def _member_pattern(keys: str, value: str) -> str:
    return f'{_SPACE}"(?:{keys})":{_SPACE}{value}{_SPACE}'


def _object_pattern(members: str) -> str:
    return rf'\A{_SPACE}\{{{members}\}}[^"]*\z'


def _filter_with_indices(
    lines: pa.Array, condition: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """The lines that meet a condition, and every line's place among them, or null."""
    counts = pc.cumulative_sum(condition.fill_null(False).cast(pa.int32()))
    return lines.filter(condition), _mask_indices(pc.subtract(counts, 1), condition)


def _mask_indices(places: pa.Array, condition: pa.Array) -> pa.Array:
    return pc.if_else(condition, places, pa.scalar(None, places.type))


def _after_key(startups: pa.Array, key: str) -> pa.Array:
    """What follows the last such key. Without one it is the line, which begins with no value."""
    parts = pc.split_pattern(startups, f'"{key}":', max_splits=1, reverse=True)
    return parts.values.take(pc.subtract(parts.offsets[1:], 1))


def _extract_field(startups: pa.Array, key: str, type_name: str) -> pa.Array:
    found = pc.extract_regex(_after_key(startups, key), _CAPTURE_PATTERNS[type_name])
    text = pc.struct_field(found, "value").cast(pa.string())
    return text if type_name == "string" else text.cast(pa.int64())
