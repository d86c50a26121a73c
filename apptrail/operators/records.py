"""Decode JSON log lines into typed records, for both batch and streaming DataFrames.

A line is *well-formed* if it starts with a complete standard JSON object. Trailing text is
ignored, and duplicate keys resolve to the last value. A line *decodes* as a record kind if it is
well-formed, has no keys outside that kind's schema, and all its numeric fields are valid. A valid
numeric field is null, blank, or a bare or quoted JSON number that fits the column type after
truncation toward zero. Text fields keep JSON strings as is and store other values as compact JSON.

Each line is parsed at most once, regardless of how many kinds it is validated against.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.functions.lines import contains_any, decode_payload, text_literal
from apptrail.operators.plain_records import with_plain_fields
from apptrail.schemas import Field, RecordKind
from apptrail.session import split_codegen_stage

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_NUMBER = text_literal(
    r"\A\s*(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\s*\z"
)
# Failed casts throw an exception internally, so only cast values known to be integers.
_SHORT_INTEGER = text_literal(r"\A(?:0|-?[1-9][0-9]{0,17})\z")
_BLANK = text_literal(r"\A\s*\z")
_OBJECT_START = r'\A\s*\{\s*["}]'

# The parser reads fractional numbers as doubles, which can lose precision. In the few affected
# lines, quote them first and add sentinels (Unicode noncharacters) so they can be unquoted later.
_FRACTION_SENTINEL = "\ufdd0\ufdef"
_FRACTION = (
    r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,}\]])"
)
_MAY_HAVE_FRACTION = r"[:,\[]\s*-?[0-9]+[.eE]"
_UP_TO_FRACTION = (
    rf'(?s)\G((?:[^":,\[]++|"(?:[^"\\]++|\\.)*+"|[:,\[](?!\s*+{_FRACTION}))*+'
    rf"[:,\[]\s*+)({_FRACTION})"
)
_WRAPPED_FRACTION = text_literal(
    f'"{_FRACTION_SENTINEL}([-+.0-9eE]+){_FRACTION_SENTINEL}"|\\A{_FRACTION_SENTINEL}([-+.0-9eE]+){_FRACTION_SENTINEL}\\z'
)


def with_line(messages: DataFrame) -> DataFrame:
    """Add a ``line`` column containing each message's payload decoded as text."""
    return messages.withColumn("line", decode_payload("msg_value"))


def decode(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Filter to the lines that decode as ``kind`` and add its typed columns.

    Plain records (``plain_records.py``) take a fast path: the JSON parser receives null for them.
    """
    if kind.needs_marker:
        lines = lines.filter(contains_any("line", [kind.marker]))
    parser_input = with_plain_fields(lines, kind, prefix="plain_").withColumns(
        {"whole_line": F.col("line"), "line": F.expr("if(is_plain_record, NULL, line)")}
    )
    records = with_fields(split_codegen_stage(parser_input), [kind])
    records = records.filter(F.col("is_plain_record") | decodes_as(kind))
    return records.selectExpr(
        *(
            "whole_line AS line" if name == "line" else f"`{name}`"
            for name in lines.columns
        ),
        *(
            f"if(is_plain_record, plain_{name}, {name}) AS {name}"
            for name in kind.columns
        ),
    )


def with_json_entries(lines: DataFrame) -> DataFrame:
    """Add ``json_keys`` and ``json_values`` in reverse order, or null for malformed lines.

    Apply :func:`restore_fractions` to a value before using it as text.

    Parsing is wrapped in a single-row generator to block predicate pushdown. Otherwise, each
    pushed-down filter would evaluate its own copy of the parse expression.
    """
    quoted = F.regexp_replace(
        "line", _UP_TO_FRACTION, f'$1"{_FRACTION_SENTINEL}$2{_FRACTION_SENTINEL}"'
    )
    json_text = F.when(F.col("line").rlike(_MAY_HAVE_FRACTION), quoted).otherwise(
        F.col("line")
    )
    # Pre-check the line: a parser exception costs as much as parsing many valid lines.
    may_be_object = F.col("line").contains("}") & F.col("line").rlike(_OBJECT_START)
    entries = F.from_json(
        F.when(may_be_object, json_text), "map<string,string>", STRICT_JSON
    )
    return lines.select("*", F.explode(F.array(entries)).alias("entries")).selectExpr(
        "* EXCEPT (entries)",
        "reverse(map_keys(entries)) AS json_keys",
        "reverse(map_values(entries)) AS json_values",
    )


def restore_fractions(value: str) -> str:
    """Return SQL that restores the original fractional numbers in a ``json_values`` element."""
    unwrapped = f"regexp_replace({value}, {_WRAPPED_FRACTION}, '$1$2')"
    return f"if(contains({value}, {text_literal(_FRACTION_SENTINEL)}), {unwrapped}, {value})"


def with_fields(lines: DataFrame, kinds: Sequence[RecordKind]) -> DataFrame:
    """Add the typed columns of ``kinds`` to every line, for use with the predicates below.

    If several kinds share a column, the first kind's defaults apply.
    """
    fields = list(
        {field.column: field for kind in kinds[::-1] for field in kind.fields}.values()
    )
    numeric_fields = [field for field in fields if field.is_number]
    typed_exprs = [f"{_with_default(field)} AS {field.column}" for field in fields]
    validity_exprs = [
        f"{_numbers_valid_sql(kind)} AS {_numbers_valid_column(kind)}" for kind in kinds
    ]
    raw_records = (
        with_json_entries(lines)
        .selectExpr(
            "*", *(f"{_last_value(field)} AS {field.column}" for field in fields)
        )
        .withColumns(
            {field.column: F.expr(restore_fractions(field.column)) for field in fields}
        )
    )
    # As with parsing, wrap the typed columns in a generator so they are evaluated only once.
    return (
        split_codegen_stage(raw_records)
        .selectExpr(
            "*",
            *(
                f"{_number_parts(field)} AS {field.column}_parts"
                for field in numeric_fields
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{_to_integer_sql(field)} AS {_number(field)}"
                for field in numeric_fields
            ),
        )
        .selectExpr(
            *(f"`{column}`" for column in lines.columns),
            "json_keys",
            f"inline(array(struct({', '.join(typed_exprs + validity_exprs)})))",
        )
    )


def is_well_formed() -> Column:
    return F.expr("json_keys IS NOT NULL")


def has_any_key(keys: Sequence[str]) -> Column:
    return F.expr(f"arrays_overlap(json_keys, {_key_array(keys)})")


def has_unknown_key(kind: RecordKind) -> Column:
    return F.expr(f"size(array_except(json_keys, {_key_array(kind.keys)})) > 0")


def has_valid_numbers(kind: RecordKind) -> Column:
    return F.expr(_numbers_valid_column(kind))


def decodes_as(kind: RecordKind) -> Column:
    """Return whether a row from :func:`with_fields` is a valid ``kind`` record. Never null."""
    is_valid = is_well_formed() & has_valid_numbers(kind) & ~has_unknown_key(kind)
    return (
        contains_any("line", [kind.marker]) & is_valid
        if kind.needs_marker
        else is_valid
    )


def _key_array(keys: Sequence[str]) -> str:
    return f"array({', '.join(map(text_literal, keys))})"


def _last_value(field: Field) -> str:
    return f"get(json_values, int(array_position(json_keys, '{field.key}')) - 1)"


def _number_parts(field: Field) -> str:
    """Return SQL for a number's sign, digits, fraction and exponent; null for short integers."""
    text = field.column
    return f"""CASE
        WHEN {text} NOT RLIKE {_SHORT_INTEGER} AND {text} RLIKE {_JSON_NUMBER}
        THEN split(regexp_replace({text}, {_JSON_NUMBER}, '$1,$2$3,$3,$4'), ',') END"""


def _to_integer_sql(field: Field) -> str:
    """Return SQL that casts the field to its integer type by truncation, or null if invalid."""
    text = field.column
    parts = f"{field.column}_parts"
    digits = f"ltrim('0', {parts}[1])"
    integer_length = f"length({digits}) - length({parts}[2]) + coalesce(try_cast({parts}[3] AS double), 0)"
    return f"""try_cast(CASE
        WHEN {parts} IS NULL THEN if({text} RLIKE {_SHORT_INTEGER}, {text}, NULL)
        WHEN {digits} = '' THEN '0'
        ELSE concat({parts}[0], '0', rpad({digits}, int(least(greatest({integer_length}, 0), 20)), '0'))
        END AS {field.type})"""


def _numbers_valid_sql(kind: RecordKind) -> str:
    return " AND ".join(
        f"({_number(field)} IS NOT NULL OR {field.column} IS NULL OR {field.column} RLIKE {_BLANK})"
        for field in kind.fields
        if field.is_number
    )


def _with_default(field: Field) -> str:
    if field.zero_if_null:
        return f"coalesce({_number(field)}, 0)"
    if field.zero_if_absent:
        return f"if(array_contains(json_keys, '{field.key}'), {_number(field)}, 0)"
    return _number(field) if field.is_number else field.column


def _number(field: Field) -> str:
    return f"{field.column}_number"


def _numbers_valid_column(kind: RecordKind) -> str:
    return f"{kind.name}_numbers_convert"
