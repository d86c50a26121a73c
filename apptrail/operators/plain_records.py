"""Fast path that skips the JSON parser wherever the result is guaranteed to be identical.

A line is *plain* if it is a single flat JSON object with no surrounding text and no escapes in its
keys. In a plain *record*, each field is also a string without escapes or an in-range integer. A
non-capturing regex validates this. In such a line ``"key":`` can only be a key, so fields are
extracted by substring search. All other lines need the full decoder in ``records.py``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.functions.times import MIN_VALID_TIME_MS, MAX_VALID_TIME_MS
from apptrail.schemas import RECORD_KINDS, STARTUP, Field, RecordKind

# Well below the JSON parser's limits on key and value length.
MAX_PLAIN_BYTES = 1 << 14

# Java regex matches enumerated characters in one lookup, but tests ranges and negations in turn.
_PRINTABLE = (chr(code) for code in range(0x20, 0x7F) if chr(code) not in '"\\')
_ASCII = (
    "["
    + "".join(f"\\{char}" if char in "[]^&-" else char for char in _PRINTABLE)
    + "]*"
)
# U+FDD0 prefixes the sentinels that the full decoder strips from values.
_NON_ASCII = r"[^\x00-\x7e\x{fdd0}]+"
_MAX_SAFE_DIGITS = {"int": 9, "bigint": 18}
_MAX_TIMESTAMP_DIGITS = len(str(min(-MIN_VALID_TIME_MS, MAX_VALID_TIME_MS))) - 1
# An escape sequence or non-ASCII characters. Excludes U+FFFD, which may stand for invalid bytes.
_ESCAPE_OR_NON_ASCII = r'(?:\\["\\/bfnrt]|\\u[0-9a-fA-F]{4}|[^\x00-\x7e\x{fffd}]+)'

_PLAIN_VALUES = {
    "string": f'"{_ASCII}(?:"|(?:{_NON_ASCII}{_ASCII})++")',
    **{
        name: f"(?:-?[1-9][0-9]{{0,{n - 1}}}|0)" for name, n in _MAX_SAFE_DIGITS.items()
    },
}


def with_plain_fields(
    lines: DataFrame, kind: RecordKind, prefix: str = ""
) -> DataFrame:
    """Add ``is_plain_record`` and the typed columns of ``kind``, whose names start with ``prefix``.

    A plain record contains only keys defined by ``kind``, and its typed columns match the full
    decoder's output. They are null for all other lines.
    """
    matches_schema = F.when(
        F.octet_length("line") <= MAX_PLAIN_BYTES,
        _is_flat_object(_member_pattern(kind)),
    )
    # The explode ensures that the regex is evaluated only once per line.
    return lines.select(
        "*", F.explode(F.array(matches_schema)).alias("is_of_kind")
    ).selectExpr(
        "* EXCEPT (is_of_kind)",
        "is_of_kind IS TRUE AS is_plain_record",
        *(
            f"if(is_of_kind, {_typed_field_sql(field)}, NULL) AS {prefix}{field.column}"
            for field in kind.fields
        ),
    )


def matches_valid_payload(payload_col: str) -> Column:
    """Test by regex whether a payload is guaranteed to decode, with a valid date if a startup.

    No field is extracted, so this accepts more than plain records: escapes, nulls, fractions,
    quoted numbers and trailing text. Payloads that do not match may still be valid. Never null.
    """
    line = F.col(payload_col).cast("string")
    is_record = F.lit(False)
    for kind in RECORD_KINDS:
        required_key = kind.marker if kind.needs_marker else kind.time_key
        is_record |= line.contains(_key_prefix(required_key)) & line.rlike(
            _valid_object_pattern(kind)
        )
    return F.when(F.octet_length(payload_col) <= MAX_PLAIN_BYTES, is_record).otherwise(
        False
    )


def _valid_object_pattern(kind: RecordKind) -> str:
    """Build a regex for a valid JSON object of ``kind``.

    Trailing text may not contain quotes, so ``"key":`` can only be one of the object's keys.
    """
    keys_by_pattern: dict[str, list[str]] = {}
    for field in kind.fields:
        keys_by_pattern.setdefault(_valid_value_pattern(field), []).append(field.key)
    members = "|".join(
        f'(?:{"|".join(keys)})": ?(?:{pattern})'
        for pattern, keys in keys_by_pattern.items()
    )
    return rf'\A *\x7b(?:"(?:{members})(?:, ?(?=")|(?=\x7d)))++\x7d[^"]*\z'


def _valid_value_pattern(field: Field) -> str:
    if not field.is_number:
        return f'"{_ASCII}(?:"|(?:{_ESCAPE_OR_NON_ASCII}{_ASCII})++")|null'
    needs_date = field.key == STARTUP.time_key
    max_digits = _MAX_TIMESTAMP_DIGITS if needs_date else _MAX_SAFE_DIGITS[field.type]
    number = rf"(?:-?[1-9][0-9]{{0,{max_digits - 1}}}|0)(?:\.[0-9]{{1,18}})?"
    return f'{number}|"{number}"' + ("" if needs_date else "|null")


def _is_flat_object(member_pattern: str) -> Column:
    """Test whether the line is a JSON object whose members all match ``member_pattern``.

    The pattern must omit the key's opening quote.
    """
    # Braces are hex-escaped because ``explain("codegen")`` fails on unbalanced ones.
    return F.col("line").rlike(
        rf'\A\x7b(?:"{member_pattern}(?:, ?(?=")|(?=\x7d)))++\x7d\z'
    )


def _member_pattern(kind: RecordKind) -> str:
    keys_by_type: dict[str, list[str]] = {}
    for field in kind.fields:
        keys_by_type.setdefault(field.type, []).append(field.key)
    members = (
        f'(?:{"|".join(keys)})": ?{_PLAIN_VALUES[type_name]}'
        for type_name, keys in keys_by_type.items()
    )
    return f"(?:{'|'.join(members)})"


def _key_prefix(key: str) -> str:
    return f'"{key}":'


def _typed_field_sql(field: Field) -> str:
    """Build SQL that extracts a field from a plain record. Duplicate keys use the last value."""
    suffix = f"substring_index(line, '{_key_prefix(field.key)}', -1)"
    if field.is_number:
        value = (
            f"{field.type}(substring_index(substring_index({suffix}, ',', 1), '}}', 1))"
        )
    else:
        value = f"""substring_index(substring_index({suffix}, '"', 2), '"', -1)"""
    default = "0" if field.zero_if_absent or field.zero_if_null else "NULL"
    return f"if(contains(line, '{_key_prefix(field.key)}'), {value}, {default})"
