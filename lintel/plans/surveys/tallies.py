"""Survey aggregates: choice counts, crosstabs, response rates by division and nonresponse weights."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.operators.cooccurrence import cooccurrences
from lintel.operators.joins import join_null_safe, lookup_join
from lintel.plans.surveys.responses import (
    choice_questions,
    get_latest_ballots,
    deduplicate_staff,
    count_submissions,
    read_listed_responses,
    with_questions,
)
from lintel.sources.catalog import read_table
from lintel.sources.scratch import materialize

CHOICE_KEY = ["survey_id", "question_num", "label"]


def explode_ballots(ballots: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode to one row per ballot and offered choice, with an ``is_picked`` flag."""
    offered = ballots.select("survey_id", F.inline("ballot"), *extra_cols).withColumn(
        "label", F.explode("offered")
    )
    return offered.select(
        *CHOICE_KEY,
        F.array_contains("picks", F.col("label")).alias("is_picked"),
        *extra_cols,
    )


def build_crosstab(ballots: DataFrame, surveys: DataFrame) -> DataFrame:
    """Compute counts and lift for co-occurring labels from two questions, among respondents who answered both.

    Each basket holds a ballot's selections plus one marker per answered question. Co-occurrences of selections and
    markers then give all four counts in a single pass.
    """

    def encode_items(answer: Column, index: Column) -> Column:
        marker = index.cast("string")
        selections = F.transform(
            answer["picks"], lambda label: F.concat(marker, F.lit(":"), label)
        )
        return F.when(
            F.size(answer["picks"]) > 0, F.array_append(selections, marker)
        ).otherwise(F.array())

    def get_question_index(item_col: str) -> Column:
        return F.substring_index(item_col, ":", 1).cast("int")

    def decode_item(item_col: str) -> list[Column]:
        question = F.get(choice_questions(), get_question_index(item_col))[
            "question_num"
        ]
        return [
            question.alias(f"question_{item_col}"),
            F.get(F.split(item_col, ":", 2), 1).alias(f"label_{item_col}"),
        ]

    baskets = ballots.select(
        "survey_id", F.flatten(F.transform("ballot", encode_items)).alias("items")
    )
    pairs = cooccurrences(baskets, "survey_id", "items").where(
        get_question_index("a") < get_question_index("b")
    )
    counts = materialize(
        with_questions(pairs, surveys).select(
            "survey_id", *decode_item("a"), *decode_item("b"), "together"
        )
    )
    question_pair_key = ["survey_id", "question_a", "question_b"]

    def select_counts(output_col: str, *label_cols: str) -> DataFrame:
        filter_a, filter_b = (
            F.col(name).isNotNull() == (name in label_cols)
            for name in ("label_a", "label_b")
        )
        return counts.where(filter_a & filter_b).select(
            *question_pair_key, *label_cols, F.col("together").alias(output_col)
        )

    crosstab = select_counts("both_picked", "label_a", "label_b")
    for margin in (
        select_counts("picked_a", "label_a"),
        select_counts("picked_b", "label_b"),
        select_counts("base"),
    ):
        crosstab = lookup_join(crosstab, margin, margin.columns[:-1], "inner")
    lift = (F.col("both_picked") / F.col("picked_a")) * (
        F.col("base") / F.col("picked_b")
    )
    return crosstab.select(
        *counts.columns[:-1],
        "both_picked",
        "picked_a",
        "picked_b",
        "base",
        lift.alias("lift"),
    )


def compute_raking_weights(
    respondents: DataFrame, population: DataFrame, num_iterations: int
) -> DataFrame:
    """Weight each survey's respondents towards the population's marginal distributions of division and grade.

    Iterative proportional fitting assigns the same weight to everyone in a (division, grade) cell, so Spark counts
    the respondents per cell and the iterations run only on that small aggregate.
    """
    margins = ["division", "grade"]
    cells = respondents.groupBy("survey_id", *margins).agg(F.count("*").alias("people"))
    for margin in margins:
        cells = cells.join(
            population.groupBy(margin).agg(F.count("*").alias(f"{margin}_staff")),
            margin,
        )

    def fit_weights(pdf: pd.DataFrame) -> pd.DataFrame:
        staff_counts = {margin: pdf[f"{margin}_staff"] for margin in margins}
        covered_totals = {
            margin: staff_counts[margin].groupby(pdf[margin]).first().sum()
            for margin in margins
        }
        weighted_counts = pdf["people"].astype(float)
        for _ in range(num_iterations):
            for margin in margins:
                target_counts = (
                    staff_counts[margin] / covered_totals[margin] * pdf["people"].sum()
                )
                weighted_counts *= target_counts / weighted_counts.groupby(
                    pdf[margin]
                ).transform("sum")
        return pdf[["survey_id", *margins]].assign(
            weight=weighted_counts / pdf["people"]
        )

    schema = "survey_id string, division string, grade string, weight double"
    weights = materialize(cells.groupBy("survey_id").applyInPandas(fit_weights, schema))
    weighted = lookup_join(respondents, weights, ["survey_id", *margins], "inner")
    return weighted.select("survey_id", "respondent", *margins, "weight")


def survey_choice_tally(spark: SparkSession, source: str) -> DataFrame:
    """Count how often each choice was offered and selected in respondents' latest responses, by division and overall.

    ``is_total`` distinguishes the overall row from the row for respondents with a null division.
    """
    divisions = deduplicate_staff(read_table(spark, source, "survey_staff")).select(
        "respondent", "division"
    )
    ballots = get_latest_ballots(read_listed_responses(spark, source)).join(
        divisions, "respondent", "left"
    )
    by_division = (
        explode_ballots(ballots, "division")
        .groupBy(*CHOICE_KEY, "division")
        .agg(F.count("*").alias("offered"), F.count_if("is_picked").alias("picked"))
    )
    counts = by_division.groupingSets(
        [[*CHOICE_KEY, "division"], CHOICE_KEY], *CHOICE_KEY, "division"
    ).agg(
        (F.grouping("division") == 1).alias("is_total"),
        F.sum("offered").alias("offered"),
        F.sum("picked").alias("picked"),
    )
    share = (F.col("picked") / F.col("offered")).alias("share")
    return counts.select(
        *CHOICE_KEY, "is_total", "division", "offered", "picked", share
    )


def survey_choice_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate each choice question against every later one, using each respondent's latest response.

    ``base`` counts the respondents with a selection in both questions, and all counts are limited to them. A ``lift``
    above 1 means that two labels co-occur more often than expected under independence.
    """
    return build_crosstab(
        get_latest_ballots(read_listed_responses(spark, source)),
        read_table(spark, source, "surveys"),
    )


def survey_response_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the response rate per survey and division, including divisions with no responses.

    Only staff on the roster are counted. ``resubmitters`` is the number of respondents with multiple submissions.
    """
    roster = deduplicate_staff(read_table(spark, source, "survey_staff"))
    divisions = (
        roster.groupBy("division")
        .agg(F.count("*").alias("staff"))
        .agg(F.collect_list(F.struct("*")))
    )
    surveys = read_table(spark, source, "surveys").select(
        "survey_id", divisions.scalar().alias("divisions")
    )
    staff_counts = surveys.select("survey_id", F.inline("divisions"))
    respondent_counts = (
        count_submissions(read_listed_responses(spark, source))
        .join(roster, "respondent")
        .groupBy("survey_id", "division")
        .agg(
            F.count("*").alias("respondents"),
            F.count_if(F.col("submissions") > 1).alias("resubmitters"),
        )
    )
    counts = join_null_safe(
        staff_counts, respondent_counts, ["survey_id", "division"], "left"
    ).fillna(0)
    rate = (F.col("respondents") / F.col("staff")).alias("response_rate")
    return counts.select(
        "survey_id", "division", "staff", "respondents", "resubmitters", rate
    )


def survey_raking_weights(
    spark: SparkSession, source: str, sweeps: int = 20
) -> DataFrame:
    """Compute a raking weight per survey and respondent to correct for uneven response rates by division and grade.

    Weights average 1 within a survey. ``sweeps`` is the number of iterations, each of which adjusts for division and
    then grade. Staff with a null division or grade are excluded.
    """
    population = deduplicate_staff(read_table(spark, source, "survey_staff")).dropna(
        subset=["division", "grade"]
    )
    respondents = (
        read_listed_responses(spark, source)
        .select("survey_id", "respondent")
        .distinct()
    )
    return compute_raking_weights(
        materialize(respondents.join(population, "respondent")), population, sweeps
    )
