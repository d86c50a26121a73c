"""Payload decoding and substring matching for raw, unparsed log lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from apptrail.schemas import RECORD_KINDS

UNKNOWN_KIND = "unknown"


def text_literal(text: str) -> str:
    """Return ``text`` as a SQL expression, hex-encoded to avoid escaping."""
    return f"string(X'{text.encode().hex()}')"


def decode_payload(payload: str) -> Column:
    """Decode a payload as UTF-8, replacing each invalid byte sequence with U+FFFD."""
    return F.expr(f"make_valid_utf8(string({payload}))")


def contains_any(line: str, keywords: Iterable[str]) -> Column:
    """Check whether any keyword is a literal substring of the line. False for null lines."""
    predicate = " OR ".join(
        f"contains({line}, {text_literal(keyword)})" for keyword in keywords
    )
    return F.expr(f"{line} IS NOT NULL AND ({predicate or 'false'})")


def may_have_key(line: str, *keys: str) -> Column:
    """Build a cheap prefilter that matches every line with any of the JSON keys, even escaped."""
    return contains_any(line, (*keys, "\\u"))


def detect_record_kind(line: str) -> Column:
    """Return the first record kind whose marker occurs anywhere in the line, including values."""
    cases = " ".join(
        f"WHEN contains({line}, '{kind.marker}') THEN '{kind.name}'"
        for kind in RECORD_KINDS
    )
    return F.expr(f"CASE {cases} ELSE '{UNKNOWN_KIND}' END")
