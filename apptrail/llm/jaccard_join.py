"""An exact Jaccard join on word shingles, using rare-first prefix filtering.

With all shingles ordered from rare to frequent, two similar sets must share one in their prefixes.
Sets are joined on prefix shingles, candidate pairs are pruned by the length and position filters,
and each remaining pair goes through the suffix filter and is verified once.

Identical sets are deduplicated to their minimum id. When only groups are needed, near-duplicates
are not compared exhaustively either: each set is first compared with the centre set of each prefix
shingle, and the full join then skips pairs that are already in the same connected component.

Words are runs of bytes other than ASCII whitespace, with A to Z lowercased. A text with fewer
words than a shingle is one shingle; a null or blank text has none and matches nothing. Texts may
be of any length; ids and other columns are handled as in ``corpus.documents``.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.llm.batches import flat_map
from apptrail.llm.components import find_connected_components
from apptrail.llm.corpus import documents, prepare_for_skew_join, stored
from apptrail.llm.frequencies import map_with_counts
from apptrail.llm.shingle_sets import (
    ORDERED_SET_SCHEMA,
    ordered_set,
    shingles,
    verified,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.75
# Salt frequent prefix shingles into tiles of about this many sets to spread the join across tasks.
TILE_SETS = 1000
# If more than this many sets share a prefix shingle and a label, they are not joined to each other.
CROWD_SETS = 32


class SimilarPairs(NamedTuple):
    """``links`` between representatives, and ``members`` mapping documents to representatives."""

    links: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> SimilarPairs:
    """Return all similar pairs of distinct sets, as ``id_a < id_b`` and their ``similarity``.

    ``members`` has ``doc_id``, ``n_shingles`` and ``representative``. The number of pairs is
    quadratic in the size of a near-duplicate group; ``group_near_duplicates`` avoids most of them.
    """
    join = _SimilarityJoin(docs, threshold, shingle_words)
    singletons = join.prefixes.withColumn("label", F.col("doc_id"))
    return SimilarPairs(
        join.verify(join.across_labels(singletons, singletons)), join.members
    )


def group_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and connected component (minimum id)."""
    join = _SimilarityJoin(docs, threshold, shingle_words)
    with_centres = join.prefixes.select(
        F.struct("doc_id", "size", "position").alias("a"), F.col("centre").alias("b")
    )
    centre_pairs = stored(join.filtered(with_centres), "central-pairs")
    initial_labels = find_connected_components(
        join.verify(centre_pairs).drop("similarity")
    )

    non_centres = join.prefixes.filter("doc_id != centre.doc_id")
    non_centres = _with_component_label(non_centres, "doc_id", initial_labels, "label")
    non_centres = stored(
        _with_component_label(
            non_centres, "centre.doc_id", initial_labels, "centre_label"
        ),
        "prefixes",
    )
    candidates = join.across_labels(
        non_centres.filter("label != centre_label"), non_centres
    )
    links = join.verify(candidates.join(centre_pairs, ["id_a", "id_b"], "left_anti"))
    for side in ("a", "b"):
        links = _with_component_label(
            links, f"id_{side}", initial_labels, f"label_{side}"
        )
    final_labels = find_connected_components(links.select("label_a", "label_b"))

    members = _with_component_label(
        join.members, "representative", initial_labels, "label"
    )
    members = _with_component_label(members, "label", final_labels, "component_id")
    return members.select("doc_id", "n_shingles", "component_id")


def _with_component_label(
    rows: DataFrame, id_column: str, labels: DataFrame, name: str
) -> DataFrame:
    """Add each id's component label as column ``name``, defaulting to the id itself."""
    joined = rows.join(
        labels.toDF("labelled", name), F.col(id_column) == F.col("labelled"), "left"
    )
    return joined.withColumn(name, F.coalesce(name, id_column)).drop("labelled")


class _SimilarityJoin:
    """Candidate generation, filtering and verification over a corpus's ordered shingle sets."""

    def __init__(self, docs: DataFrame, threshold: float, width: int) -> None:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        build_ordered_set = partial(ordered_set, width=width, threshold=self.threshold)
        sets = map_with_counts(
            documents(docs),
            partial(shingles, width=width),
            build_ordered_set,
            ORDERED_SET_SCHEMA,
        )
        sets = stored(sets, "shingle-sets")
        self.sets = sets.filter("set_key IS NOT NULL")

        representatives = self.sets.groupBy("set_key").agg(
            F.min("doc_id").alias("representative")
        )
        representatives = stored(representatives, "representatives")
        columns = "doc_id", "size AS n_shingles"
        self.members = (
            self.sets.join(representatives, "set_key")
            .selectExpr(*columns, "representative")
            .union(sets.filter("set_key IS NULL").selectExpr(*columns, "doc_id"))
        )
        distinct_sets = self.sets.join(
            representatives.selectExpr("representative AS doc_id"), "doc_id"
        )
        self.prefixes = stored(self._shared_prefixes(distinct_sets), "prefixes")

    def _shared_prefixes(self, sets: DataFrame) -> DataFrame:
        """Return one row per set and shared prefix ``token``, with the token's ``centre``.

        The centre is the set in which the token occurs earliest relative to the set's size, that
        is, the one with the smallest fraction of rarer tokens.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        prefix_length = (
            f"size - (size * {numerator} + {denominator - 1}) DIV {denominator} + 1"
        )
        entries = sets.selectExpr(
            "doc_id",
            "size",
            f"{prefix_length} - size(prefix) AS own",
            "posexplode(prefix) AS (index, token)",
        ).selectExpr("token", "doc_id", "size", "own + index AS position")
        entry = F.struct(
            F.expr("position / size").alias("depth"), "doc_id", "size", "position"
        )
        token_stats = entries.groupBy("token").agg(
            F.min(entry).dropFields("depth").alias("centre"), F.count("*").alias("sets")
        )
        return entries.join(
            prepare_for_skew_join(token_stats.filter("sets > 1")), "token"
        )

    def across_labels(self, probes: DataFrame, entries: DataFrame) -> DataFrame:
        """Return candidate probe-entry pairs that share a prefix token but not a label."""
        return self.filtered(
            self.meetings(probes, entries).filter("a.label != b.label")
        )

    def meetings(self, probes: DataFrame, entries: DataFrame) -> DataFrame:
        """Join each probe ``a`` to the entries ``b`` in its token's eligible buckets (``shelf``).

        A large group of entries with the same label gets its own bucket; all others share one. A
        probe skips its own label's bucket and any bucket that fails the length or position filter.
        """
        large_groups = (
            entries.filter(F.col("sets") > CROWD_SETS).groupBy("token", "label").count()
        )
        large_groups = large_groups.filter(F.col("count") > CROWD_SETS)
        large_groups = stored(
            large_groups.selectExpr("token", "label", "string(label) AS shelf"),
            "crowds",
        )
        entries = entries.join(large_groups, ["token", "label"], "left").fillna(
            "", ["shelf"]
        )
        bucket_stats = entries.groupBy("token", "shelf").agg(
            F.ceil(F.count("*") / TILE_SETS).alias("tiles"),
            F.expr("min(size) AS smallest"),
            F.expr("max(size) AS largest"),
            F.expr("max(size - position) AS most_left"),
        )
        bucket_stats = stored(bucket_stats, "shelves")

        entry = F.struct("doc_id", "size", "position", "label")
        all_salts = F.expr("explode(sequence(0, tiles - 1)) AS tile")
        entry_salt = F.expr("pmod(xxhash64(doc_id), coalesce(tiles, 1)) AS tile")
        bucketed_probes = probes.join(bucket_stats, "token").filter(self._shelf_fits())
        bucketed_entries = entries.join(
            bucket_stats.filter("tiles > 1"), ["token", "shelf"], "left"
        )
        return bucketed_probes.select(
            "token", "shelf", entry.alias("a"), all_salts
        ).join(
            bucketed_entries.select("token", "shelf", entry.alias("b"), entry_salt),
            ["token", "shelf", "tile"],
        )

    def filtered(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct id pairs whose entries pass the length and position filters."""
        candidates = pairs.filter(
            F.expr("a.doc_id != b.doc_id") & self._lengths_fit() & self._positions_fit()
        )
        id_exprs = (
            "least(a.doc_id, b.doc_id) AS id_a",
            "greatest(a.doc_id, b.doc_id) AS id_b",
        )
        return candidates.selectExpr(*id_exprs).distinct()

    def _shelf_fits(self) -> Column:
        """Build the length and position filters against a bucket's best-case bounds."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_overlap = "least(size - position, most_left)"
        return F.expr(
            f"""shelf != string(label)
            AND size * {denominator} >= smallest * {numerator} AND largest * {denominator} >= size * {numerator}
            AND {max_overlap} * {numerator + denominator} >= (size + smallest) * {numerator}"""
        )

    def _lengths_fit(self) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.expr(
            f"least(a.size, b.size) * {denominator} >= greatest(a.size, b.size) * {numerator}"
        )

    def _positions_fit(self) -> Column:
        """Check that both sets can reach the required overlap from their first common token on."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_overlap = "least(a.size - a.position, b.size - b.position)"
        return F.expr(
            f"{max_overlap} * {numerator + denominator} >= (a.size + b.size) * {numerator}"
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            side_sets = self.sets.selectExpr(
                f"doc_id AS id_{side}", f"size AS size_{side}", f"tokens AS {side}"
            )
            pairs = pairs.join(side_sets, f"id_{side}")
        set_pairs = pairs.select("id_a", "size_a", "a", "id_b", "size_b", "b")
        verify_pair = partial(verified, threshold=self.threshold)
        return flat_map(
            set_pairs, verify_pair, "id_a long, id_b long, similarity double"
        )
