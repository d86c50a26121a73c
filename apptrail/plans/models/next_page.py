"""Next-page prediction for prefetching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.functions.conditions import all_not_null
from apptrail.operators.joins import broadcast_if_small
from apptrail.operators.ranking import top_per_group, with_share
from apptrail.plans.models.holdout import (
    first_held_out_day,
    is_validation,
    received_before,
)
from apptrail.plans.pages.traffic import APP_PAGE, EXIT_PAGE, count_page_transitions
from apptrail.sources.history import deduplicate_records, read_page_visits
from apptrail.workspace import checkpointed

TEST_DAYS = 7

# Candidate smoothing weights for the page-family prior, as pseudocounts of page transitions.
FAMILY_WEIGHTS = (0, 2, 20)

_APP_FAMILY = ("app_id", "family")


def page_family(page_column: str) -> Column:
    """Mask numbers in a page name, so that ``item/7`` and ``item/12`` map to the same family."""
    return F.regexp_replace(page_column, "[0-9]+", "#")


def predict_next_pages(training: DataFrame, views: DataFrame) -> DataFrame:
    """Add ``predicted_page`` to ``views`` using a Markov model of the transitions in ``training``.

    Most pages have sparse data, so their counts are smoothed with those of their family, using the
    weight that did best for that family on the validation split. An unseen page falls back to the
    family-level prediction, then to the app-level one.
    """
    transitions = _family_transitions(training)
    lookups = {
        "by_page": _predict_per_weight(transitions)
        .join(_select_best_weights(training), list(_APP_FAMILY), "left")
        .filter("weight = coalesce(best_weight, 0)")
        .select(*APP_PAGE, "next_page"),
        "by_family": _top_next_page(
            _sum_transitions(transitions, _APP_FAMILY), _APP_FAMILY, "n_moves"
        ),
        "by_app": _top_next_page(
            _sum_transitions(transitions, ("app_id",)), ("app_id",), "n_moves"
        ),
    }
    predictions = views.withColumn("family", page_family("current_page"))
    for name, lookup in lookups.items():
        lookup = broadcast_if_small(lookup.withColumnRenamed("next_page", name))
        predictions = predictions.join(lookup, lookup.drop(name).columns, "left")
    return predictions.select(
        *views.columns, F.coalesce(*lookups).alias("predicted_page")
    )


def _family_transitions(visits: DataFrame) -> DataFrame:
    return checkpointed(
        count_page_transitions(visits).withColumn("family", page_family("current_page"))
    )


def _predict_per_weight(transitions: DataFrame) -> DataFrame:
    """Predict each page's next page for every smoothing ``weight``.

    Candidates are the page's observed next pages and its family's most frequent next page.
    """
    family_priors = with_share(
        _sum_transitions(transitions, _APP_FAMILY), _APP_FAMILY, "n_moves"
    ).drop("n_moves")
    pages = transitions.select(*APP_PAGE, "family").distinct()
    family_predictions = pages.join(
        _top_next_page(family_priors, _APP_FAMILY, "share"), list(_APP_FAMILY)
    )
    candidates = (
        transitions.unionByName(family_predictions.withColumn("n_moves", F.lit(0)))
        .join(family_priors, [*_APP_FAMILY, "next_page"])
        .withColumn("weight", F.explode(F.lit(list(FAMILY_WEIGHTS))))
        .withColumn("score", F.expr("n_moves + weight * share"))
    )
    return _top_next_page(candidates, (*APP_PAGE, "family", "weight"), "score")


def _select_best_weights(training: DataFrame) -> DataFrame:
    """Select the weight with the most validation hits per family, breaking ties by lowest weight."""
    predictions = _predict_per_weight(
        _family_transitions(training.filter(~is_validation()))
    )
    hits = predictions.join(
        count_page_transitions(training.filter(is_validation())),
        [*APP_PAGE, "next_page"],
    )
    hits = hits.groupBy(*_APP_FAMILY, "weight").agg(F.sum("n_moves").alias("hits"))
    best_weight = F.expr("max_by(weight, struct(hits, -weight)) AS best_weight")
    return checkpointed(hits.groupBy(*_APP_FAMILY).agg(best_weight))


def _sum_transitions(transitions: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return transitions.groupBy(*key, "next_page").agg(F.expr("sum(n_moves) AS n_moves"))


def _top_next_page(
    candidates: DataFrame, key: tuple[str, ...], score_column: str
) -> DataFrame:
    return top_per_group(candidates, key, score_column, ["next_page"], places=1).select(
        *key, "next_page"
    )


def predict_last_week(visits: DataFrame) -> DataFrame:
    """Predict each transition received in the last week with a model trained on earlier weeks."""
    is_training = received_before(first_held_out_day(visits, TEST_DAYS))
    transitions = visits.filter(all_not_null(*APP_PAGE)).filter(
        f"next_page != '{EXIT_PAGE}'"
    )
    holdout = deduplicate_records(
        transitions.filter(~is_training), *APP_PAGE, "next_page"
    )
    return predict_next_pages(transitions.filter(is_training), holdout)


def next_page_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted next page for the last week's views."""
    return predict_last_week(read_page_visits(spark, data_dir))
