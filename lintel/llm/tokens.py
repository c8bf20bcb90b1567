"""Encode batches of texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED_BYTES = 64 << 20
# Cache capacity reserved per word. Slots and ids take four bytes each, as do a word's two offsets.
SLOTS_PER_WORD = 4
TEXT_PER_WORD = 12
IDS_PER_WORD = 5
WORDS_PER_CALL = 4096
# Matching words are unchanged by normalization and pre-tokenization, which dominate encoding time.
PLAIN_WORD = "^[a-z]+$"
TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class RaggedBuffer:
    """Variable-length numeric lists stored contiguously in a fixed-size array. List ``i`` starts at ``offsets[i]``."""

    def __init__(self, max_lists: int, mean_length: int, dtype: type):
        self.offsets = np.zeros(max_lists + 1, np.int32)
        self.values = np.zeros(max_lists * mean_length, dtype)

    def put(self, index: int, offsets: np.ndarray, values: np.ndarray) -> int:
        """Store as many lists as fit, starting at list ``index``, and return the number stored."""
        start = int(self.offsets[index])
        num_stored = (
            min(
                np.searchsorted(offsets, len(self.values) - start, "right"),
                len(self.offsets) - index,
            )
            - 1
        )
        self.offsets[index : index + num_stored + 1] = start + offsets[: num_stored + 1]
        self.values[start : start + offsets[num_stored]] = values[: offsets[num_stored]]
        return int(num_stored)


class WordTokenCache:
    """Caches token ids by word in ``size`` bytes, with constant-time lookups.

    Each word hashes to a slot that points to one entry. Collisions do not evict the existing entry, since frequent
    words tend to appear early. Every hit is checked against the word, so a collision costs time but never changes an id.
    """

    def __init__(self, size: int):
        capacity = size // (4 * (SLOTS_PER_WORD + IDS_PER_WORD + 2) + TEXT_PER_WORD) + 1
        self._text = RaggedBuffer(capacity, TEXT_PER_WORD, np.uint8)
        self._ids = RaggedBuffer(capacity, IDS_PER_WORD, np.uint32)
        # Free slots point to entry 0, the empty word, which has no ids.
        self._slots = np.zeros(capacity * SLOTS_PER_WORD, np.int32)
        self._count = 1

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct ``words``, calling ``encode`` for cache misses."""
        slots = np.fromiter(
            map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
        ) % len(self._slots)
        entries = self._slots[slots]
        indices = np.arange(len(words))
        buffers = pa.py_buffer(self._text.offsets), pa.py_buffer(self._text.values)
        cached_words = pa.StringArray.from_buffers(self._count, *buffers).take(entries)
        cached_ids = pa.ListArray.from_arrays(
            self._ids.offsets[: self._count + 1], self._ids.values
        ).take(entries)
        misses = np.flatnonzero(pc.not_equal(cached_words, words))
        new_ids = encode(words.take(misses))
        is_free = entries[misses] == 0
        self._remember(
            words.take(misses[is_free]), new_ids.filter(is_free), slots[misses[is_free]]
        )
        indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _remember(self, words: pa.Array, ids: pa.Array, slots: np.ndarray) -> None:
        """Add entries to the cache. If they do not all fit, evict the newest half of the cache."""
        _, offsets, text = words.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(words) + 1)
        text = np.frombuffer(text, np.uint8)
        num_stored = self._text.put(self._count, offsets, text)
        num_stored = min(
            num_stored,
            self._ids.put(self._count, ids.offsets.to_numpy(), ids.values.to_numpy()),
        )
        self._slots[slots[:num_stored]] = self._count + np.arange(num_stored)
        self._count += num_stored
        if num_stored < len(words):
            self._count = (self._count + 1) // 2
            self._slots[self._slots >= self._count] = 0


class Encoder:
    """Encodes texts without adding special tokens.

    Use ``by_word`` for tokenizers that drop whitespace, where a text's ids are the concatenation of its words' ids.
    It enables a fixed-size cache of token ids per word, which is several times faster.
    """

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = WordTokenCache(REMEMBERED_BYTES) if by_word else None

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must not be null."""
        if not self._memory:
            encoded = self._encode_each(texts)
            return np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1])
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        distinct = words.values.dictionary_encode()
        encoded = self._memory.look_up(distinct.dictionary, self._encode_words).take(
            distinct.indices
        )
        return np.split(
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[words.offsets.to_numpy()[1:-1]],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._encode_plain(words.filter(is_plain))
        other_ids = self._encode_each(words.filter(~is_plain))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        tokenize, words = self._tokenizer.model.tokenize, words.to_numpy(
            zero_copy_only=False
        )
        return pa.array(
            ([token.id for token in tokenize(word)] for word in words),
            TOKEN_IDS_TYPE,
            size=len(words),
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        batches = (
            texts[start : start + WORDS_PER_CALL].to_pylist()
            for start in range(0, len(texts), WORDS_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for encoding in chain.from_iterable(encodings)],
            TOKEN_IDS_TYPE,
        )
