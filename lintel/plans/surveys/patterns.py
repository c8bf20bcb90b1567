"""Frequent itemset mining, respondent clustering and answer imputation for survey selections."""

import math
from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.operators.itemsets import frequent_itemsets
from lintel.operators.kmeans import cluster_baskets
from lintel.plans.surveys.responses import (
    RESPONDENT_KEY,
    VIEWING_SURVEY_ID,
    get_latest_ballots,
    format_selections,
    read_listed_responses,
)
from lintel.sources.scratch import materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, min_percent: int
) -> DataFrame:
    """Find the itemsets in each survey's baskets whose support meets both ``min_count`` and ``min_percent``."""

    def get_min_support(basket_count: int) -> int:
        return max(min_count, math.ceil(basket_count * min_percent / 100))

    return frequent_itemsets(baskets, "survey_id", "items", get_min_support).select(
        "survey_id",
        F.col("itemset").alias("picks"),
        F.col("count").alias("respondents"),
        (F.col("count") / F.col("total")).alias("support"),
    )


def impute(ballots: DataFrame, question_num: str, train_before: date) -> DataFrame:
    """Predict a single-choice answer for each held-out respondent, using naive Bayes on their other selections."""
    target_labels = F.flatten(
        F.filter("ballot", lambda answer: answer["question_num"] == question_num)[
            "picks"
        ]
    )
    other_answers = F.filter(
        "ballot", lambda answer: answer["question_num"] != question_num
    )
    actual_label = F.when(F.size(target_labels) == 1, target_labels[0]).alias(
        "actual_label"
    )
    examples = materialize(
        ballots.select(
            "respondent",
            "create_date",
            actual_label,
            format_selections(other_answers).alias("items"),
        )
    )
    features = HashingTF(
        inputCol="items", outputCol="features", numFeatures=1 << 14
    ).transform(examples)
    is_training = (
        F.col("actual_label").isNotNull() & (F.col("create_date") < train_before)
    ).eqNullSafe(True)
    training = features.filter(is_training)
    holdout = features.filter(~is_training)
    if training.isEmpty():
        return holdout.select(
            "respondent",
            "actual_label",
            F.lit(None).cast("string").alias("predicted_label"),
        )
    indexer = StringIndexer(inputCol="actual_label", outputCol="label").fit(training)
    model = NaiveBayes(smoothing=0.01).fit(indexer.transform(training))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(holdout)).select(
        "respondent", "actual_label", "predicted_label"
    )


def survey_frequent_pick_sets(
    spark: SparkSession, source: str, min_count: int = 20, min_percent: int = 15
) -> DataFrame:
    """Find frequent selection itemsets of any size per survey, using each respondent's latest response.

    An itemset must appear in at least ``min_count`` responses and in at least ``min_percent`` percent of them.
    """
    ballots = get_latest_ballots(read_listed_responses(spark, source))
    return find_frequent_itemsets(
        ballots.select("survey_id", format_selections().alias("items")),
        min_count,
        min_percent,
    )


def survey_respondent_segments(
    spark: SparkSession, source: str, count: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster each survey's respondents into segments with similar selections.

    Segment IDs are not comparable across surveys. ``squared_distance`` is measured to the segment's centroid, so
    lower values indicate more typical members.
    """
    ballots = get_latest_ballots(read_listed_responses(spark, source)).filter(
        F.size(F.flatten("ballot.offered")) > 0
    )
    baskets = materialize(
        ballots.select(*RESPONDENT_KEY, format_selections().alias("items"))
    )
    return cluster_baskets(baskets, "survey_id", "items", count, seed)


def survey_answer_imputation(
    spark: SparkSession,
    source: str,
    survey_id: str = VIEWING_SURVEY_ID,
    question_num: str = "q2",
    train_before: date = date(2024, 11, 4),
) -> DataFrame:
    """Return the predicted and actual answers to one question for all respondents outside the training set.

    The model is trained on responses dated before ``train_before`` with exactly one selection for the question. The
    actual answer is null if the question was skipped or has multiple selections.
    """
    responses = read_listed_responses(spark, source).filter(
        F.col("survey_id") == survey_id
    )
    return impute(get_latest_ballots(responses), question_num, train_before)
