"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the output of the previous stage. ``run`` materializes every stage's output as Parquet in the shared
checkpoint directory, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.llm.language import fit_language_model, filter_by_language_score
from lintel.llm.mixing import mix
from lintel.llm.queries import (
    MIX_PARAMS,
    NEAR_DEDUP_PARAMS,
    MIN_REPEAT_BYTES,
    is_held_out,
    packed_pieces,
    read_corpus_table,
)
from lintel.llm.simhash import drop_near_duplicates
from lintel.llm.substring_dedup import drop_duplicate_substrings
from lintel.sources.scratch import materialize_and_release


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters (including null and empty ones) or match no trained language."""
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs, **NEAR_DEDUP_PARAMS)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that occur in an earlier document, drop empty documents, and recompute ``n_chars``."""
    return drop_duplicate_substrings(docs, MIN_REPEAT_BYTES).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled documents keep their original id."""
    return mix(docs, **MIX_PARAMS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning each piece with its tokens and its position in a sequence."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs
