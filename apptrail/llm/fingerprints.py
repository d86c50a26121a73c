"""Homomorphic multiset hashes of paragraphs, implemented with built-in column functions.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the lane-wise sum of those
vectors modulo 2^32. A fingerprint therefore depends on paragraph multiplicity but not order, and
can be updated incrementally from just the added or removed paragraphs.

A paragraph is a non-empty line, compared verbatim. Null or empty text has no paragraphs and an
all-zero fingerprint. The functions accept texts of any length and preserve rows and other columns.
The hash is intended for duplicate detection and is not secure against adversarial input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 64
MODULUS = 1 << 32
# Each paragraph adds a signed value of this many bits to a lane. This leaves headroom before a sum
# wraps, so the sums also act as a random projection of the multiset for estimating similarity.
ENTRY_BITS = 16


def fingerprint(text: Column) -> Column:
    """Return the text's fingerprint as an array of ``LANES`` integers below the modulus."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_digest(lanes: Column, digest: Column) -> Column:
        return F.transform(lanes, lambda total, lane: total + _lane_hash(digest, lane))

    zeros = F.array_repeat(F.lit(0).cast("long"), LANES)
    return F.aggregate(
        digests, zeros, add_digest, lambda lanes: F.transform(lanes, _reduce_modulo)
    )


def inserted(lanes: Column, text: Column) -> Column:
    """Return the fingerprint after inserting the paragraphs of ``text`` at any position."""
    return F.zip_with(
        lanes, fingerprint(text), lambda total, delta: _reduce_modulo(total + delta)
    )


def subtract_paragraphs(lanes: Column, text: Column) -> Column:
    """Return the fingerprint after removing the paragraphs of ``text``."""
    return F.zip_with(
        lanes, fingerprint(text), lambda total, delta: _reduce_modulo(total - delta)
    )


def aggregate_fingerprints(
    df: DataFrame, fingerprint_col: str, *keys: str
) -> DataFrame:
    """Combine row fingerprints into one fingerprint per group, such as per source.

    Lanes are partially aggregated before the shuffle, so groups may be of any size. Null
    fingerprints are ignored.
    """
    sums = (
        F.sum(F.col(fingerprint_col)[lane].cast("decimal(20)")) for lane in range(LANES)
    )
    totals = F.array(
        *(F.coalesce(total % MODULUS, F.lit(0)).cast("long") for total in sums)
    )
    return df.groupBy(*keys).agg(totals.alias(fingerprint_col))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the multisets' cosine similarity, from 0 to 1. Equal fingerprints score 1."""

    def dot(a: Column, b: Column) -> Column:
        products = F.zip_with(a, b, lambda x, y: _to_signed(x) * _to_signed(y))
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    cosine = F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def as_hex(lanes: Column) -> Column:
    """Format a fingerprint as lowercase hex, with eight digits per lane."""
    return F.lower(
        F.array_join(F.transform(lanes, lambda lane: F.lpad(F.hex(lane), 8, "0")), "")
    )


def _lane_hash(digest: Column, lane: Column) -> Column:
    return F.shiftright(F.xxhash64(lane, digest), 64 - ENTRY_BITS)


def _reduce_modulo(total: Column) -> Column:
    return total.bitwiseAND(MODULUS - 1)


def _to_signed(lane: Column) -> Column:
    return (_reduce_modulo(lane + MODULUS // 2) - MODULUS // 2).cast("double")
