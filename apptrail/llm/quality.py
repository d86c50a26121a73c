"""A quality classifier trained by co-training a text-content and a page-metadata model.

Each labelled fault type, such as low quality or toxicity, gets one logistic model per view. In
every round both models score all unlabelled documents, and each model's most confident predictions
become pseudo-labels for the other. The views are then calibrated on held-out labels and combined
by multiplying their odds.

Only the training set is bounded, by ``CoTrainingConfig``. Feature extraction, pseudo-label
selection and scoring cover all documents and never shuffle their texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.llm.batches import flat_map
from apptrail.llm.corpus import deduplicate_by_doc_id, stored, to_utf8_bytes
from apptrail.llm.logistic import LinearModel, calibrate, fit_logistic
from apptrail.llm.quality_views import (
    FEATURES_SCHEMA,
    VIEWS,
    extract_words,
    views,
    hash_word_features,
)

# A cue word's association with a fault must reach this G statistic, and nearly all labelled texts
# containing the word must have the fault.
CUE_EVIDENCE = 16.0
CUE_PURITY = 0.9


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training limits and the document rejection threshold.

    At most ``max_labelled`` labelled documents are sampled by id hash, and one in
    ``held_out_every`` is held out for calibration. Each round, a view's pseudo-label limit grows by
    ``growth`` times the number of labels. A pseudo-label needs a predicted probability of at least
    ``confidence``.
    """

    max_labelled: int = 20_000
    held_out_every: int = 4
    rounds: int = 3
    growth: float = 0.2
    confidence: float = 0.98
    reject_above: float = 0.5


def score_quality(
    docs: DataFrame, faults: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, a ``<fault>_probability`` per fault, and ``keep``.

    ``faults`` has ``doc_id`` and a boolean column per fault; null means unlabelled, and true takes
    precedence when rows conflict. A fault without both positive and negative examples has
    probability 0. A text that is null or has no words is scored but never kept. ``source`` and
    ``lang`` may be null or absent. Texts may be of any length; ids and other columns are handled
    as in ``corpus.documents``.
    """
    fault_names = [name for name in faults.columns if name != "doc_id"]
    docs = _prepare_documents(docs)
    sample = _sample_labelled_documents(docs, faults, fault_names, config)
    cues = _learn_cue_words(docs, sample, len(fault_names))
    features = flat_map(docs, partial(views, cues=cues), FEATURES_SCHEMA)
    features = stored(
        features.join(F.broadcast(sample), "doc_id", "left"), "quality-views"
    )
    labelled = features.where("held_out IS NOT NULL").toArrow().to_pandas()
    unlabelled = features.where("held_out IS NULL AND has_words")
    learners = [
        _TwoViewLearner(labelled.sort_values("doc_id"), i)
        for i in range(len(fault_names))
    ]
    _co_train(
        [learner for learner in learners if learner.can_learn], unlabelled, config
    )

    probs = [learner.probability() for learner in learners]
    keep = reduce(
        lambda acc, prob: acc & (prob <= config.reject_above), probs, F.col("has_words")
    )
    prob_columns = (
        prob.alias(f"{name}_probability") for name, prob in zip(fault_names, probs)
    )
    return features.select("doc_id", *prob_columns, keep.alias("keep"))


def _prepare_documents(docs: DataFrame) -> DataFrame:
    metadata = {
        c: F.col(c) if c in docs.columns else F.lit(None) for c in ("source", "lang")
    }
    metadata = [
        F.make_valid_utf8(value.cast("string")).alias(name)
        for name, value in metadata.items()
    ]
    deduplicated = deduplicate_by_doc_id(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *metadata)
    )
    return deduplicated.withColumn("text", to_utf8_bytes("text"))


def _sample_labelled_documents(
    docs: DataFrame, faults: DataFrame, fault_names: list[str], config: CoTrainingConfig
) -> DataFrame:
    """Sample at most ``max_labelled`` rows with ``doc_id``, ``fault_<i>`` and ``held_out``."""
    label_aggs = (
        F.max(F.col(name).cast("double")).alias(f"fault_{i}")
        for i, name in enumerate(fault_names)
    )
    labels = faults.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *label_aggs
    )
    hash_ordered = labels.join(docs, "doc_id", "left_semi").orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    held_out = F.pmod(F.hash("doc_id"), F.lit(config.held_out_every)) == 0
    return stored(
        hash_ordered.limit(config.max_labelled).withColumn("held_out", held_out),
        "labels",
    )


def _learn_cue_words(docs: DataFrame, sample: DataFrame, n_faults: int) -> list[dict]:
    """Return the hashed words that predict each fault, with their log odds ratios."""
    fault_columns = [f"fault_{i}" for i in range(n_faults)]
    texts = docs.join(F.broadcast(sample.where("NOT held_out")), "doc_id")
    # Deduplicate by text so that copies count as a single observation.
    texts = texts.groupBy("text").agg(
        F.array(*map(F.max, fault_columns)).alias("faults")
    )
    word_features = flat_map(
        texts,
        lambda text, labels: [(labels, [-1, *hash_word_features(extract_words(text))])],
        "faults array<double>, words array<int>",
    )
    count_aggs = (
        F.count_if(F.col("faults")[i] == label).alias(f"{name}_{i}")
        for i, (name, label) in product(range(n_faults), (("bad", 1), ("good", 0)))
    )
    word_counts = (
        word_features.select("faults", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*count_aggs)
    )
    word_counts = stored(word_counts, "cue-counts")
    # The sentinel word -1 is added to every text, so its row holds the totals.
    totals = word_counts.where("word = -1").first()
    cues = []
    for i in range(n_faults):
        bad, good = F.col(f"bad_{i}"), F.col(f"good_{i}")
        n_bad, n_good = (
            totals[f"{name}_{i}"] + 1 if totals else 1 for name in ("bad", "good")
        )
        g_statistic = sum(
            2
            * observed
            * F.log(
                F.greatest(observed, F.lit(1)) / ((bad + good) * n / (n_bad + n_good))
            )
            for observed, n in ((bad, n_bad), (good, n_good))
        )
        weight = F.log((bad + 0.5) / n_bad) - F.log((good + 0.5) / n_good)
        candidates = word_counts.where((bad > 0) & (bad >= CUE_PURITY * (bad + good)))
        scored = candidates.select(
            "word", weight.alias("weight"), g_statistic.alias("evidence")
        )
        significant = scored.where(
            (F.col("evidence") >= CUE_EVIDENCE) & (F.col("weight") > 0)
        )
        cues.append(dict(significant.select("word", "weight").collect()))
    return cues


class _TwoViewLearner:
    """The content and metadata models for one fault."""

    def __init__(self, labelled: pd.DataFrame, number: int) -> None:
        examples = labelled.rename(columns={f"fault_{number}": "label"}).dropna(
            subset="label"
        )
        self.training = examples[~examples.held_out]
        self.held_out = examples[examples.held_out]
        self.can_learn = self.training.label.nunique() == 2
        self.models: dict[str, LinearModel] = {}

    def fit(self, view: str, pseudo_labels: pd.DataFrame | None = None) -> None:
        """Fit a view on the labels and the other view's ``pseudo_labels``, then calibrate it."""
        rows = self.training[[view, "label"]]
        if pseudo_labels is not None and len(pseudo_labels):
            rows = pd.concat([rows, pseudo_labels[[view, "label"]]])
        model = fit_logistic(np.stack(rows[view]).astype(float), rows.label.to_numpy())
        if len(self.held_out):
            model = calibrate(
                model, np.stack(self.held_out[view]), self.held_out.label.to_numpy()
            )
        self.models[view] = model

    def confident(
        self,
        view: str,
        unlabelled: DataFrame,
        pseudo_label_ratio: float,
        confidence: float,
    ) -> DataFrame:
        """Return a view's most confident pseudo-labels with the other view's features.

        The limit for each class is proportional to its count in the training set.
        """
        selections, (student_view,) = [], set(VIEWS) - {view}
        for label, sign in ((1.0, 1), (0.0, -1)):
            margin = self.models[view].column(view) * sign
            candidates = unlabelled.withColumn("sureness", margin)
            candidates = candidates.where(
                F.col("sureness") >= log(confidence / (1 - confidence))
            )
            limit = int(pseudo_label_ratio * (self.training.label == label).sum()) + 1
            top_docs = candidates.orderBy(F.desc("sureness"), "doc_id").limit(limit)
            selections.append(
                top_docs.selectExpr(
                    "doc_id", f"{student_view} AS features", f"{label}D AS label"
                )
            )
        return reduce(DataFrame.union, selections)

    def probability(self) -> Column:
        """Return the probability from the product of the views' odds, counting the prior once."""
        if not self.can_learn:
            return F.lit(0.0)
        prior = self.training.label.mean()
        log_odds = sum(self.models[view].column(view) for view in VIEWS) - log(
            prior / (1 - prior)
        )
        return (1 + F.tanh(log_odds / 2)) / 2


def _co_train(
    learners: list[_TwoViewLearner], unlabelled: DataFrame, config: CoTrainingConfig
) -> None:
    """Run co-training, reselecting pseudo-labels each round so early errors can be corrected."""
    teachers = list(product(learners, VIEWS))
    for learner, view in teachers:
        learner.fit(view)
    for round_number in range(1, config.rounds + 1 if teachers else 0):
        pseudo_label_ratio = config.growth * round_number
        selections = (
            learner.confident(
                view, unlabelled, pseudo_label_ratio, config.confidence
            ).withColumn("teacher", F.lit(i))
            for i, (learner, view) in enumerate(teachers)
        )
        pseudo_labels = (
            reduce(DataFrame.union, selections)
            .toArrow()
            .to_pandas()
            .sort_values("doc_id")
        )
        for teacher_id, (learner, view) in enumerate(teachers):
            (student_view,) = set(VIEWS) - {view}
            learner.fit(
                student_view,
                pseudo_labels[pseudo_labels.teacher == teacher_id].rename(
                    columns={"features": student_view}
                ),
            )
