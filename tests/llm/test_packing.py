"""Tests for sequence packing: sum-of-squares bin packing against brute force, and token round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lintel.llm import packing, tokens
from lintel.llm.packing import OpenWindows, Piece, fill_windows, pack, explode_pieces
from lintel.llm.queries import VOCABULARY_FILE, packed_documents
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import read_source_rows


def get_vocabulary_path(name: str = VOCABULARY_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_vocabulary_path())


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "REMEMBERED_BYTES", 2000)
        yield tokens.Encoder(tokenizer.to_str(), by_word=True)


def make_pieces(sizes) -> list[Piece]:
    return [Piece(index, 0, size, np.arange(size)) for index, size in enumerate(sizes)]


FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\x1c",
        "\xa0",
        "\u0301",
        "'s",
        "ΟΔΟΣ",
        "İ",
        "<|endoftext|>",
        "12",
        "it",
    ]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, forgetful_encoder, texts
):
    actual = [
        ids.tolist()
        for ids in forgetful_encoder.encode(pa.array(["skipped", *texts])[1:])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def spelt_out(words: pa.Array) -> pa.Array:
    return pa.array(
        [list(word.encode()) for word in words.to_pylist()], tokens.TOKEN_IDS_TYPE
    )


@settings(deadline=None)
@given(
    st.sampled_from([0, 60, 300, 5000]),
    st.lists(st.lists(st.text("abé", max_size=30), unique=True), max_size=12),
)
def test_cache_overflow_and_collisions_preserve_token_ids(cache_size, batches):
    cache = tokens.WordTokenCache(cache_size)
    for words in (pa.array(batch, pa.string()) for batch in batches * 2):
        assert cache.look_up(words, spelt_out) == spelt_out(words)


def test_repeated_lookup_has_few_cache_misses():
    cache = tokens.WordTokenCache(1 << 20)
    words = pa.array(map(str, range(1000)))
    encode = Mock(side_effect=spelt_out)
    assert cache.look_up(words, encode) == cache.look_up(words, encode)
    cold_misses, warm_misses = (len(call.args[0]) for call in encode.call_args_list)
    assert cold_misses == 1000 and warm_misses < 50


def test_each_placement_minimizes_sum_of_squares():
    windows = OpenWindows(20)

    def compute_placement_cost(level: int, size: int) -> int:
        counts = windows.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:20] ** 2).sum()

    for piece in make_pieces(random.Random(1).choices(range(1, 21), k=2000)):
        size = len(piece.ids)
        min_cost = min(
            compute_placement_cost(level, size)
            for level in range(21 - size)
            if level == 0 or windows.counts[level]
        )
        windows.place(piece)
        assert (windows.counts**2).sum() == min_cost


def test_short_documents_pack_densely_without_splits_when_gap_filling_is_disabled():
    sizes = random.Random(2).choices(range(1, 60), k=5000)
    windows = list(fill_windows(make_pieces(sizes), 100, max_gap=100))
    assert (
        sum(map(len, windows)) == len(sizes)
        and sum(sizes) / (100 * len(windows)) > 0.99
    )


def test_open_windows_stay_bounded_when_no_two_documents_fit_together(monkeypatch):
    monkeypatch.setattr(packing, "OPEN_TOKENS", 10_000)
    pending_pieces = iter(make_pieces([51] * 1000))
    windows = fill_windows(pending_pieces, 100, max_gap=0)
    assert (
        sum(len(piece.ids) for piece in next(windows)) == 100
        and len(list(pending_pieces)) == 900
    )


@pytest.mark.parametrize(
    "name, by_word", [(VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_packs_each_token_of_edge_case_rows_exactly_once(spark, name, by_word):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    sequences = pack(docs, get_vocabulary_path(name), 2, 256, by_word=by_word)
    actual = Counter()
    reference_tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    for piece in explode_pieces(sequences).collect():
        ids = np.frombuffer(piece.tokens, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *pair)
            for pair in enumerate(ids, piece.start)
        )
    encoded_docs = [
        (
            row[0],
            reference_tokenizer.encode(row[1] or "", add_special_tokens=False).ids
            + [2],
        )
        for row in make_edge_case_rows()
    ]
    assert actual == Counter(
        (doc_id, len(ids), *pair)
        for doc_id, ids in encoded_docs
        for pair in enumerate(ids)
    )


def test_skips_padding_when_length_is_a_power_of_two(spark):
    for count, padding in ((4, 0), (5, 11)):
        (sequence,) = pack(
            make_documents(spark, [(1, None)] * count, partitions=1),
            get_vocabulary_path(),
            2,
            16,
        ).collect()
        assert (sequence.length, sequence.padding) == (count, padding)


def test_empty_input_returns_no_rows(spark):
    assert pack(make_documents(spark, []), get_vocabulary_path(), 2).collect() == []


def test_packs_sample_data_densely_without_token_loss(spark, sample, tokenizer):
    rows = read_source_rows(sample, "documents")
    tokens_by_doc = {
        row["doc_id"]: tokenizer.encode(row["text"], add_special_tokens=False).ids + [2]
        for row in rows
    }
    seq_lengths = defaultdict(int)
    for piece in packed_documents(spark, sample).orderBy("offset").collect():
        expected_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.offset) == (
            zlib.crc32(expected_ids),
            seq_lengths[piece.sequence_id],
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) == 4096 and sum(seq_lengths.values()) == sum(
        map(len, tokens_by_doc.values())
    ) > 0.99 * 4096 * len(seq_lengths)
