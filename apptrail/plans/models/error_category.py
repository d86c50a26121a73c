"""Error category prediction from stack traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.operators.ranking import mode_per_group
from apptrail.plans.models.holdout import (
    first_held_out_day,
    is_validation,
    received_before,
)
from apptrail.sources.history import deduplicate_records, read_errors
from apptrail.workspace import checkpointed, staged

TEST_DAYS = 7

# A dotted name, such as a stack frame's method, is tokenised as one word.
_WORD = r"[\p{L}\p{N}][\p{L}\p{N}._]*"
# Smoothing pseudocount: score each word as if also seen this many times in other categories.
_UNCERTAINTY_PENALTY = 2


def predict_categories(errors: DataFrame) -> DataFrame:
    """Predict a category for the last week's errors and for all unlabelled errors.

    The default is the most frequent category for the exception (the text before the colon). The
    trace's most predictive word is used instead if the exception is unseen, or if the word model
    did significantly better for that exception on the validation split. Both models are lookup
    tables applied with joins, so they support any number of categories.
    """
    examples = _build_examples(errors)
    training = examples.filter("is_training")
    validation = _with_candidate_predictions(
        training.filter(~is_validation()), training.filter(is_validation())
    )
    wins, losses = (
        F.expr(
            f"count_if({correct} <=> error_major AND NOT {incorrect} <=> error_major)"
        )
        for correct, incorrect in (
            ("by_word", "by_exception"),
            ("by_exception", "by_word"),
        )
    )
    model_selection = validation.groupBy("exception").agg(
        (wins - losses > 2 * F.sqrt(wins + losses)).alias("trust")
    )
    global_mode = mode_per_group(
        training.withColumn("all", F.lit(0)), ["all"], "error_major"
    ).first()
    predictions = F.when(F.col("trust"), F.col("by_word")), "by_exception", "by_word"
    fallback = F.lit(global_mode and global_mode.error_major).cast("string")
    return (
        _with_candidate_predictions(training, examples.filter("NOT is_training"))
        .join(checkpointed(model_selection), "exception", "left")
        .select(
            "log_id",
            "error_major",
            F.coalesce(*predictions, fallback).alias("predicted_major"),
        )
    )


def _with_candidate_predictions(training: DataFrame, errors: DataFrame) -> DataFrame:
    """Add ``by_exception`` and ``by_word``; each is null if its features are unseen in training."""
    exception_modes = mode_per_group(training, ["exception"], "error_major").toDF(
        "exception", "by_exception"
    )
    word_groups = training.select(
        "error_major", F.explode("words").alias("word")
    ).groupBy("word", "error_major")
    purity = F.max("count") / (F.sum("count") + _UNCERTAINTY_PENALTY)
    rule = F.struct(purity, F.max(F.struct("count", "error_major")).alias("best"))
    rules = word_groups.count().groupBy("word").agg(rule.alias("rule"))
    word_predictions = errors.select("log_id", F.explode("words").alias("word")).join(
        rules, "word"
    )
    word_predictions = word_predictions.groupBy("log_id").agg(
        F.max("rule")["best"]["error_major"].alias("by_word")
    )
    return (
        errors.drop("words")
        .join(word_predictions, "log_id", "left")
        .join(exception_modes, "exception", "left")
    )


def _build_examples(errors: DataFrame) -> DataFrame:
    """Return deduplicated errors with hashed ``exception`` and ``words``, and ``is_training``."""
    is_before_cutoff = received_before(first_held_out_day(errors, TEST_DAYS))
    detail = F.expr("coalesce(error_detail, '')")
    words = F.array_distinct(F.regexp_extract_all(detail, F.lit(_WORD), 0))
    derived_columns = {
        "is_training": is_before_cutoff & F.expr("coalesce(error_major, '') != ''"),
        "exception": F.xxhash64(F.substring_index(detail, ":", 1)),
        "words": F.transform(words, lambda word: F.xxhash64(word)),
    }
    return staged(
        deduplicate_records(
            errors.withColumns(derived_columns), "error_major", *derived_columns
        ),
        "traces",
    )


def error_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported and predicted category of each error outside the training set."""
    return predict_categories(read_errors(spark, data_dir))
