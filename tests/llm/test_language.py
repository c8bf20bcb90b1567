"""Test the string kernel against a set-based reference, and the language classifier on held-out texts."""

import math
import random

import pytest
from pyspark.sql import functions as F

from lintel.llm.language import (
    Spectrum,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    presence_kernel,
)
from lintel.llm.queries import document_languages, read_corpus_table
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, to_sorted_tuples


def make_labelled_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [20, 3, 1], k=count)
    return [
        (index, generate_text(rng, rng.randint(3, 60), language), language)
        for index, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_rows(1, 600) + [
        (None, None, "xx"),
        (1000, "1234", "yy"),
        (1001, "words", None),
    ]
    return fit_language_model(
        with_conflicting_columns(make_documents(spark, rows)),
        texts_per_language=100,
        landmarks=60,
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def get_ngrams(text):
        text = f" {text.lower()} "
        return {
            text[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(text) - size + 1)
        }

    texts = ["Abab abc", "bcd ab", "größe 的"]
    signatures = Spectrum(longest=3, bits=20).signatures(texts)
    expected = [
        len(get_ngrams(a) & get_ngrams(b))
        / math.sqrt(len(get_ngrams(a)) * len(get_ngrams(b)))
        for a in texts
        for b in texts
    ]
    assert presence_kernel(signatures, signatures).ravel().tolist() == pytest.approx(
        expected
    )


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    assert model.languages == ("de", "en", "zh")
    predictions = identify_languages(
        make_documents(spark, make_labelled_rows(2, 400)), model
    )
    assert predictions.filter(
        (F.col("lang") != F.col("lang_pred")) | ~F.col("score").between(0.3, 1)
    ).isEmpty()


def test_prediction_uses_end_of_long_text(spark, model):
    text = "." * 600_000 + generate_text(random.Random(3), 60, "de")
    assert (
        identify_languages(make_documents(spark, [(1, text)]), model).first().lang_pred
        == "de"
    )


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows())
    ).withColumn("score", F.lit("old"))
    predictions = identify_languages(docs, model)
    assert predictions.count() == docs.count()
    assert_rows(
        predictions.filter("lang_pred = 'und'").select("doc_id", "score"),
        [(doc_id, 0.0) for doc_id in (1, 2, 3, -7)],
    )
    assert to_sorted_tuples(filter_by_language_score(docs, model)) == to_sorted_tuples(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 3, -7)")
    )


def test_rejects_text_in_unseen_script(spark, model):
    rows = [
        (1, "это выдуманный текст на другом языке, которого модель никогда не видела"),
        (2, "the anding thely"),
    ]
    assert_rows(
        filter_by_language_score(make_documents(spark, rows), model).select("doc_id"),
        [(2,)],
    )


def test_empty_model_predicts_undetermined_and_rejects_no_text(spark):
    empty_model = fit_language_model(make_documents(spark, []))
    docs = make_documents(spark, [(1, "some words"), (2, None)])
    assert_rows(
        identify_languages(docs, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows(filter_by_language_score(docs, empty_model).select("doc_id"), [(1,)])


def test_handles_empty_input(spark, model):
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample(spark, sample):
    predictions = document_languages(spark, sample).join(
        read_corpus_table(spark, sample, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )
