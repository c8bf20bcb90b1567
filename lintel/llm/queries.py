"""Queries that run the corpus operators with production settings on the tables in a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.llm.columns import null_to_empty
from lintel.llm.extraction import extract_articles, fit_extractor, labelled_layouts
from lintel.llm.language import fit_language_model, identify_languages
from lintel.llm.mixing import plan_mix
from lintel.llm.neighbours import build_index, search
from lintel.llm.packing import pack, explode_pieces
from lintel.llm.simhash import near_duplicate_groups
from lintel.llm.substring_dedup import mark_duplicate_substrings

MIN_REPEAT_BYTES = 50
NEAR_DEDUP_PARAMS = {"shingle_words": 3, "max_distance": 3}
MIX_PARAMS = {"weights": (3, 1, 2), "total_factor": 1.5, "max_copies": 2}
VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 4096
NUM_NEIGHBOURS = 20
QUERY_STEP = 20


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and the SHA-256 of the remaining text."""
    docs = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    num_bytes = F.octet_length(null_to_empty("text")).cast("long")
    return mark_duplicate_substrings(docs, MIN_REPEAT_BYTES).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout split."""
    docs = read_corpus_table(spark, source, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20, excluding self-matches."""
    vectors = read_corpus_table(spark, source, "embeddings")
    return search(
        build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_STEP == 0),
        NUM_NEIGHBOURS,
    )


def page_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, source, "pages").select("page_id", "url", "html")
    articles = extract_articles(pages, fit_extractor(labelled_layouts(spark)))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return, per document, its source's target size and the number of words it contributes to the data mix."""
    mix_plan = plan_mix(
        read_corpus_table(spark, source, "documents").select(
            "doc_id", "source", "text"
        ),
        **MIX_PARAMS,
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_documents(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return packed_pieces(
        read_corpus_table(spark, source, "documents"), tokenizer_dir
    ).drop("tokens")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and return the pieces with their tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    pieces = explode_pieces(
        pack(docs, vocab_path, EOS_TOKEN_ID, SEQUENCE_TOKENS, by_word=True)
    )
    checksum = F.crc32("tokens").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tokens",
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the smallest document id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, source, "documents"), **NEAR_DEDUP_PARAMS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
