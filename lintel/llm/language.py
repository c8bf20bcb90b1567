"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, shared by two texts,
normalised so that self-similarity is 1. The Nyström method (Williams and Seeger, 2001) approximates the full
kernel matrix from a few landmark texts, and a one-vs-rest ridge regression is fitted for each language.

Tasks compute the kernel against the landmarks and accumulate the fixed-size normal equations. A text's scores are
its kernel row times the coefficients. That row is itself the product of the text and landmark presence features, so
the two constant factors are multiplied once and a batch of texts is scored with a single matrix product.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.llm.arrays import limit_arrow_batch_size
from lintel.operators.joins import lookup_join
from lintel.operators.ranking import top_per_group
from lintel.sources.scratch import materialize
from lintel.sources.sizes import repartition_small_input

UNDETERMINED = "und"
# An odd multiplier with well-mixed bits: 2 ** 32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CHARS_PER_BATCH = 1 << 18
TEXTS_PER_BATCH = 16
FITTING_TASKS = 8
# Each training text is augmented with an excerpt of one of these lengths so that short texts score well.
EXCERPT_WORDS = (1, 2, 4, 8, 16, 32, 64)


@dataclass(frozen=True)
class Spectrum:
    """Feature hasher mapping lowercased character n-grams of length 1 to ``longest`` to ``2 ** bits`` features."""

    longest: int = 4
    bits: int = 16

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """Return a boolean matrix with one row per text, marking the features that occur in it."""
        features = np.zeros((len(texts), 1 << self.bits), bool)
        for row, text in zip(features, texts):
            text = f" {text.lower()} "
            for start in range(0, len(text), CHARS_PER_BATCH):
                chunk = text[start : start + CHARS_PER_BATCH + self.longest - 1]
                code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
                hashes = np.ones(len(code_points) + 1, np.uint32)
                for offset in range(min(self.longest, len(code_points))):
                    hashes = (hashes[:-1] + code_points[offset:]) * HASH_MULTIPLIER
                    row[(hashes >> (32 - self.bits)).astype(np.intp)] = True
        return features

    def signatures(self, texts: Sequence[str]) -> np.ndarray:
        """Return the ``presence`` matrix packed into 64-bit words."""
        return np.packbits(self.presence(texts), axis=1).view(np.uint64)


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier. ``weights`` has one row per ``spectrum`` feature and one column per language."""

    spectrum: Spectrum
    languages: tuple[str, ...]
    weights: np.ndarray

    def outputs(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's regression output per language: near 1 for its own language and near 0 for the others."""
        features = self.spectrum.presence(texts)
        feature_counts = np.array([np.count_nonzero(row) for row in features])
        return (features.astype(np.float32) @ self.weights) / np.sqrt(feature_counts)[
            :, None
        ]


def presence_kernel(signatures: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the normalised kernel between texts and landmarks, both given as ``Spectrum.signatures``."""
    shared_counts = np.array(
        [
            np.bitwise_count(landmarks & row).sum(axis=1, dtype=np.uint32)
            for row in signatures
        ]
    )
    text_counts, landmark_counts = (
        np.bitwise_count(rows).sum(axis=1) for rows in (signatures, landmarks)
    )
    return shared_counts / np.sqrt(np.outer(text_counts, landmark_counts))


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    landmarks: int = 512,
    reg_param: float = 0.01,
    spectrum: Spectrum = Spectrum(),
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``, using at most ``texts_per_language`` distinct texts per language.

    Texts are sampled by hash, and the ``landmarks`` are split evenly across languages. Rows with a null label or no
    letters are ignored. If no rows remain, the returned model has no languages.
    """
    sample_df = materialize(_sample_per_language(labelled_df, texts_per_language))
    languages = tuple(
        sorted(
            row.lang
            for row in sample_df.filter(F.col("place") == 1).select("lang").collect()
        )
    )
    if not languages:
        return LanguageModel(
            spectrum, (), np.zeros((1 << spectrum.bits, 0), np.float32)
        )
    signatures = _landmark_signatures(
        sample_df.filter(F.col("place") <= max(landmarks // len(languages), 1)),
        spectrum,
    )
    eigenvalues, eigenvectors = np.linalg.eigh(presence_kernel(signatures, signatures))
    is_significant = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    gram, moments = _normal_equations(sample_df, signatures, languages, spectrum)
    regularised = whitening.T @ gram @ whitening + reg_param * np.eye(
        whitening.shape[1]
    )
    coefficients = whitening @ np.linalg.solve(regularised, whitening.T @ moments)
    weights = np.zeros((1 << spectrum.bits, len(languages)))
    for signature, coefficient in zip(signatures, coefficients):
        feature_indices = np.flatnonzero(np.unpackbits(signature.view(np.uint8)))
        weights[feature_indices] += coefficient / np.sqrt(len(feature_indices))
    return LanguageModel(spectrum, languages, weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` (0 to 1) columns, based only on each row's full ``text``.

    The score is the top language's share of the positive outputs. It is lower when those sum to less than 1, as they
    do for out-of-distribution text. Ties are broken by language order. Null texts and texts with no letters get
    ``und`` with score 0, as do all texts if the model has no languages.
    """
    prediction = _predict_language(docs, model)
    return repartition_small_input(limit_arrow_batch_size(docs)).withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep rows whose text contains a letter and scores at least ``min_score`` for some language.

    Rows are returned unchanged. If the model has no languages, only texts with no letters are dropped.
    """
    with_letters_df = limit_arrow_batch_size(docs).filter(_has_letter())
    return (
        with_letters_df.filter(_predict_language(docs, model)["score"] >= min_score)
        if model.languages
        else with_letters_df
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    spectrum = model.spectrum
    languages = model.languages
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scorer = LanguageModel(spectrum, languages, broadcast_weights.value)
        label_indices = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(texts.is_valid())
        for start in range(0, len(valid_indices), TEXTS_PER_BATCH):
            rows = valid_indices[start : start + TEXTS_PER_BATCH]
            outputs = scorer.outputs(_decode_texts(texts.take(rows)))
            label_indices[rows], positive = outputs.argmax(axis=1), outputs.clip(min=0)
            scores[rows] = positive.max(axis=1) / positive.sum(axis=1).clip(min=1)
        labels = pa.array([*languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.round(4))], ["lang_pred", "score"]
        )

    return predict(F.when(_has_letter(), F.col("text")))


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Select the ``sample_size`` texts with the lowest hashes per language, shuffling only about twice that many."""
    df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter())
    df = df.select("lang", "text", (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw"))
    fractions_df = materialize(
        df.groupBy("lang").agg(
            ((2 * sample_size + 20) / F.approx_count_distinct("draw")).alias("share")
        )
    )
    candidates_df = lookup_join(df, fractions_df, ["lang"], "inner").filter(
        F.col("draw") <= F.col("share")
    )
    return top_per_group(
        candidates_df.select("lang", "text", "draw").distinct(),
        ["lang"],
        ["draw"],
        sample_size,
    ).drop("draw")


def _excerpt(text: str) -> str:
    text_hash = zlib.crc32(text.encode())
    char_start = text_hash % max(len(text) - CHARS_PER_BATCH, 1)
    words = text[char_start : char_start + CHARS_PER_BATCH].split()
    length = EXCERPT_WORDS[text_hash % len(EXCERPT_WORDS)]
    word_start = text_hash % max(len(words) - length + 1, 1)
    return " ".join(words[word_start : word_start + length])


def _landmark_signatures(landmarks_df: DataFrame, spectrum: Spectrum) -> np.ndarray:
    """Collect the fixed-size signatures of the landmark texts, using an excerpt for every second text."""

    @F.arrow_udf("binary")
    def compute_signatures(texts: pa.Array, ranks: pa.Array) -> pa.Array:
        inputs = [
            text if rank % 2 else _excerpt(text)
            for text, rank in zip(_decode_texts(texts), ranks.to_pylist())
        ]
        return pa.array(
            [spectrum.signatures([text]).tobytes() for text in inputs], pa.binary()
        )

    signatures = sorted(
        landmarks_df.select(compute_signatures("text", "place"))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    return np.frombuffer(b"".join(signatures), np.uint64).reshape(len(signatures), -1)


def _normal_equations(
    sample_df: DataFrame,
    landmarks: np.ndarray,
    languages: Sequence[str],
    spectrum: Spectrum,
) -> list[np.ndarray]:
    """Compute K'K and K'Y, where K is the kernel between examples and landmarks and Y holds the one-vs-rest labels."""
    broadcast_landmarks = sample_df.sparkSession.sparkContext.broadcast(landmarks)
    shape = len(landmarks), len(landmarks) + len(languages)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_BATCH):
                rows = batch.slice(start, TEXTS_PER_BATCH)
                texts = _decode_texts(rows["text"])
                kernel = presence_kernel(
                    spectrum.signatures([*texts, *map(_excerpt, texts)]),
                    broadcast_landmarks.value,
                )
                labels = [
                    [label == language for language in languages]
                    for label in rows["lang"].to_pylist()
                ]
                total += kernel.T @ np.hstack([kernel, 2 * labels])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample_df.repartition(FITTING_TASKS)
        .mapInArrow(aggregate_partition, "total binary")
        .collect()
    )
    return np.hsplit(
        sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums),
        [len(landmarks)],
    )
