"""Group spelling variants by mapping rare words to much more frequent words at edit distance 1.

Comparing all pairs of vocabulary blocks would take quadratic time. However, two neighbours (words
one edit apart) are identical outside a *window* of positions containing the edit. For each word
length, the positions are split into two windows, and words are grouped by their prefix and suffix
around each window. Oversized groups are split recursively, down to a single position, where group
size is bounded by the alphabet size. Each pair belongs to exactly one group, which is compared in
dense tiles (``edit_tiles``). Groups emit one row per word rather than one per pair.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.llm.batches import map_partitions
from apptrail.llm.corpus import documents, prepare_for_skew_join, stored
from apptrail.llm.edit_tiles import find_neighbours

# Groups with more words than this are split. Affects only work distribution, not the result.
GROUP_WORDS = 256

_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_GROUP_KEYS = ("outside", "longer", "low", "high")


@dataclass(frozen=True)
class VariantRules:
    """Vocabulary thresholds and the minimum frequency ratio of a preferred form to its variant."""

    min_length: int = 6
    min_count: int = 5
    form_ratio: int = 5

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.form_ratio <= 1:
            raise ValueError("min_length must be positive and form_ratio above 1")


def extract_word_occurrences(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of Latin-1 letters, lowercasing A-Z.

    Null and empty texts produce no rows. Text length is unbounded; IDs and other columns are
    handled as in ``corpus.documents``.
    """
    tokens = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"{_LETTER_PATTERN}{{{min_length:d},}}+"), 0
    )
    is_ascii = F.octet_length("run") == F.length("run")
    lowercased = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = F.when(is_ascii, F.lower("run")).otherwise(lowercased).alias("word")
    return (
        documents(docs)
        .select("doc_id", F.explode(tokens).alias("run"))
        .select("doc_id", word)
    )


def find_spelling_variants(
    occurrences: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` per eligible word.

    ``occurrences`` has one row per occurrence of a ``word``. Duplicate rows are all counted, null
    words and other columns are ignored, and empty input produces empty output. Words may be of any
    length and script.

    ``form`` is the word's most frequent neighbour, with ties broken by code point order, or null
    if that neighbour is not frequent enough. ``root`` is the last word in the chain of forms.
    """
    words = occurrences.select(F.make_valid_utf8("word").alias("word"))
    words = words.groupBy("word").agg(F.count("*").alias("n"))
    is_eligible = (F.length("word") >= rules.min_length) & (
        F.col("n") >= rules.min_count
    )
    words = stored(words.filter(is_eligible), "vocabulary")
    has_form = -F.col("best.rarity") >= rules.form_ratio * F.col("n")
    words = words.join(_find_similar_words(words), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"),
        F.when(has_form, -F.col("best.rarity")).alias("form_n"),
    )
    words = stored(words, "word-forms")
    return words.join(_resolve_roots(words), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _find_similar_words(words: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` and ``best`` neighbour for each word that has any."""
    members = _build_candidate_groups(words).repartition("outside")
    members = members.sortWithinPartitions(*_GROUP_KEYS, F.desc("n"), "word")
    matches = map_partitions(
        members,
        _compare_group_members,
        "word string, n_near long, rarity long, near string",
    )
    return matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct("rarity", "near")).alias("best")
    )


def _build_candidate_groups(words: DataFrame) -> DataFrame:
    """Return the members of all groups that could contain a matching pair.

    Each word is considered as both the longer and the shorter word of a pair.
    """
    pending = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) + 1)) AS longer"
    ).selectExpr("*", "0 AS low", "longer AS high")
    split_expr = (
        "stack(2, low, (low + high) DIV 2, (low + high) DIV 2, high) AS (low, high)"
    )
    key_expr = "xxhash64(longer, low, high, left(word, low), right(word, longer - high)) AS outside"
    needs_split = (F.col("size") > GROUP_WORDS) & (F.col("high") - F.col("low") > 1)
    final_groups = []
    while not final_groups or not pending.isEmpty():
        bounds = pending.selectExpr(
            "word", "n", "longer", "bigint(low)", "bigint(high)"
        )
        members = bounds.selectExpr("word", "n", "longer", split_expr).filter(
            "low < high"
        )
        members = members.selectExpr("*", key_expr)
        group_sizes = members.groupBy("outside").agg(
            F.expr("count(*) AS size"),
            F.expr("any(length(word) = longer) AS has_longer"),
        )
        group_sizes = prepare_for_skew_join(
            group_sizes.filter("size > 1 AND has_longer")
        )
        members = stored(members.join(group_sizes, "outside"), "word-groups")
        final_groups.append(
            members.filter(~needs_split).select(*_GROUP_KEYS, "word", "n")
        )
        pending = members.filter(needs_split)
    return reduce(DataFrame.union, final_groups)


def _compare_group_members(members: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each matched word's neighbour count and best neighbour within its group.

    Groups must be sorted by descending frequency, then word, so the first neighbour is the best.
    """
    for (_, longer_length, low, high), rows in groupby(
        members, lambda row: row[: len(_GROUP_KEYS)]
    ):
        *_, words, frequencies = zip(*rows)
        neighbour_counts, best_indices = find_neighbours(
            words, longer_length, range(low, high)
        )
        for word, count, best_index in zip(
            words, neighbour_counts.tolist(), best_indices.tolist()
        ):
            if count:
                yield word, count, -frequencies[best_index], words[best_index]


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer doubling.

    Frequencies grow geometrically along a chain of forms, so this converges in a few iterations.
    """
    edges = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = edges.join(edges.toDF("root", "further"), "root", "left")
        if joined.filter("further IS NOT NULL").isEmpty():
            return edges
        edges = stored(
            joined.selectExpr("word", "coalesce(further, root) AS root"), "word-roots"
        )
