"""Cluster Chinese and English free-text answers into themes using community detection.

A theme is a group of terms and answers that co-occur more often than expected by chance. Themes are built per question
from every term that appears in at least two of its answers, so high-volume questions do not dominate low-volume ones.
The algorithm is deterministic, and the number of themes is derived from the data.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.functions.text import extract_terms
from lintel.operators.communities import detect_communities
from lintel.operators.joins import lookup_join
from lintel.operators.ranking import top_per_group
from lintel.plans.surveys.responses import (
    RESPONDENT_KEY,
    extract_latest_responses,
    open_answers,
    read_listed_responses,
)
from lintel.sources.scratch import materialize
from lintel.sources.tables import Warehouse

# Placeholder answers (lowercased, letters only), and Chinese particles that are treated as word separators.
PLACEHOLDERS = [
    "",
    "na",
    "nil",
    "none",
    "nothing",
    "null",
    "nocomment",
    "沒有",
    "冇",
    "無",
]
PARTICLES = "的了嘅嗎呢"

# Fallback themes for placeholder and unclustered answers. Each question's other themes start at 1, largest first.
NO_COMMENT_THEME = (0, "(no comment)")
OTHER_THEME = (-1, "(other)")

KEYWORDS_PER_THEME = 8


def with_terms(answers: DataFrame) -> DataFrame:
    """Add the distinct ``terms`` of each ``answer``, or null for a placeholder.

    Stop words are removed unless the answer contains no other terms.
    """
    tokens = F.sort_array(
        F.array_distinct(
            extract_terms(F.translate("answer", PARTICLES, " " * len(PARTICLES)))
        )
    )
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    remover = StopWordsRemover(
        inputCol="words", outputCol="terms", stopWords=stop_words, caseSensitive=True
    )
    has_content = ~F.regexp_replace(F.lower("answer"), r"\P{L}+", "").isin(PLACEHOLDERS)
    terms = F.when(
        has_content,
        F.when(F.size("terms") > 0, F.col("terms")).otherwise(F.col("words")),
    )
    return (
        remover.transform(answers.withColumn("words", tokens))
        .withColumn("terms", terms)
        .drop("words")
    )


def assign_themes(answers: DataFrame) -> DataFrame:
    """Add a ``theme`` and its ``keywords`` to each ``answer``, clustering per ``survey_id`` and ``question_num``."""
    question_hash = F.xxhash64("survey_id", "question_num")
    keys = {"graph": question_hash, "wording": F.xxhash64(question_hash, "terms")}
    tokenized = materialize(with_terms(answers).withColumns(keys))
    occurrences = (
        tokenized.groupBy(*keys, "terms")
        .count()
        .select(*keys, "count", F.explode("terms").alias("node"))
    )
    doc_freqs = materialize(
        occurrences.groupBy("graph", "node")
        .agg(F.sum("count").alias("usage"))
        .filter("usage > 1")
    )
    occurrences = materialize(
        lookup_join(occurrences, doc_freqs, ["graph", "node"], "inner")
    )
    vocabulary = materialize(
        doc_freqs.join(
            detect_communities(_build_term_edges(occurrences)), ["graph", "node"]
        )
    )
    assignments = materialize(
        _assign_communities(
            lookup_join(occurrences, vocabulary.drop("usage"), ["graph", "node"])
        )
    )
    assignments = lookup_join(
        assignments,
        materialize(_describe_communities(assignments, vocabulary)),
        ["graph", "community"],
    )
    theme = F.coalesce(
        "found",
        F.when(F.col("terms").isNull(), _theme_struct(*NO_COMMENT_THEME)),
        _theme_struct(*OTHER_THEME),
    )
    themed_answers = lookup_join(
        tokenized, assignments.select("wording", "found"), ["wording"]
    )
    return themed_answers.withColumn("chosen", theme).select(
        *answers.columns, "chosen.*"
    )


def summarize_themes(themed_answers: DataFrame) -> DataFrame:
    """Return each theme's answer count, share of its question's answers and most frequent answer as ``quote``."""
    theme_key = ["survey_id", "question_num", "theme", "keywords"]
    most_frequent_answer = F.min(
        F.struct(-F.col("count"), F.length("answer"), "answer")
    )["answer"]
    return (
        themed_answers.groupBy(*theme_key, "answer")
        .count()
        .groupBy(*theme_key)
        .agg(F.sum("count").alias("answers"), most_frequent_answer.alias("quote"))
        .withColumn(
            "share",
            F.col("answers")
            / F.sum("answers").over(Window.partitionBy("survey_id", "question_num")),
        )
        .select(*theme_key, "answers", "share", "quote")
    )


def survey_open_answer_themes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the theme of every open answer in each respondent's latest response and return a summary per question."""
    latest_responses = extract_latest_responses(
        read_listed_responses(spark, source), open_answers().alias("answers")
    )
    answers = latest_responses.select(
        *RESPONDENT_KEY,
        "answer_id",
        F.explode("answers").alias("question_num", "answer")
    ).dropna()
    return summarize_themes(
        Warehouse(spark, target).table("answer_themes").replace(assign_themes(answers))
    )


def _build_term_edges(occurrences: DataFrame) -> DataFrame:
    """Build edges from each answer's rarest (most informative) term to each of its terms, avoiding all-pairs expansion."""
    rarest_term = F.min_by("node", F.struct("usage", "node")).over(
        Window.partitionBy("wording")
    )
    return occurrences.select(
        "graph", rarest_term.alias("origin"), "node", F.col("count").alias("weight")
    )


def _assign_communities(occurrences: DataFrame) -> DataFrame:
    """Assign each term set to the ``community`` containing the most of its terms, breaking ties by rarest term."""
    group_cols = ["graph", "wording", "count"]
    votes = occurrences.groupBy(*group_cols, "community").agg(
        F.struct(F.count("*"), -F.min("usage")).alias("votes")
    )
    return votes.groupBy(*group_cols).agg(
        F.max_by("community", F.struct("votes", "community")).alias("community")
    )


def _describe_communities(assignments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the theme number and keywords for each community with at least one assigned answer."""
    community_key = ["graph", "community"]
    top_terms = top_per_group(
        vocabulary, community_key, [F.desc("usage"), "node"], KEYWORDS_PER_THEME
    )
    keywords = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "node")))["node"], ", "
    ).alias("keywords")
    sizes = assignments.groupBy(*community_key).agg(F.sum("count").alias("size"))
    theme_num = (
        F.row_number()
        .over(Window.partitionBy("graph").orderBy(F.desc("size"), "community"))
        .alias("theme")
    )
    communities = sizes.join(
        top_terms.groupBy(*community_key).agg(keywords), community_key
    )
    return communities.select(
        *community_key, F.struct(theme_num, "keywords").alias("found")
    )


def _theme_struct(theme_num: int, keywords: str) -> Column:
    return F.struct(F.lit(theme_num).alias("theme"), F.lit(keywords).alias("keywords"))
