"""Text segments used to shuffle suffixes between tasks.

A *window* is the first ``width`` bytes of a suffix. Its *key* is the hash of its anchor, or minimizer: the substring
with the smallest hash (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
Identical windows have the same key, so they can be sent to the same partition. Adjacent windows usually share an
anchor too, so they are shuffled as one *segment* to avoid duplicating their overlapping bytes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from lintel.llm.arrays import change_mask, expand_runs, run_starts, sliding_word_view

ANCHOR_BYTES = 20
# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Anchors are computed for this many windows at a time, so that the working set fits in the CPU cache.
WINDOWS_PER_BATCH = 1 << 15
# Segment metadata: the document id, a discriminator for different texts with the same id, the first window's
# byte offset in the document, the number of windows, and their key.
SEGMENT_DTYPE = np.dtype(
    [(name, "<i8") for name in ("doc_id", "variant", "offset", "windows", "key")]
)


class Segments(NamedTuple):
    """Segments sharing a text buffer. Segment ``i`` has metadata ``rows[i]`` and begins at ``text[starts[i]]``."""

    text: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    width: int

    @classmethod
    def end_to_end(cls, text: np.ndarray, rows: np.ndarray, width: int) -> "Segments":
        """Create segments whose bytes are stored contiguously in ``text``."""
        return cls(text, run_starts(rows["windows"] + width - 1), rows, width)

    @classmethod
    def unpack(cls, payloads: Sequence[tuple[bytes, bytes]], width: int) -> "Segments":
        """Deserialize and concatenate payloads produced by ``pack``."""
        text = np.frombuffer(
            b"".join(zstandard.decompress(text) for _, text in payloads), np.uint8
        )
        return cls.end_to_end(text, unpack_rows([rows for rows, _ in payloads]), width)

    def pack(
        self, start: int, stop: int, compressor: zstandard.ZstdCompressor
    ) -> tuple[bytes, bytes]:
        """Serialize segments ``start:stop``, which must be contiguous, to a compressed (metadata, text) payload."""
        end = self.starts[stop] if stop < len(self.starts) else len(self.text)
        return pack_rows(self.rows[start:stop], compressor), compressor.compress(
            self.text[self.starts[start] : end]
        )

    def pick(self, indices: np.ndarray) -> "Segments":
        """Select the segments at ``indices`` without copying the text buffer."""
        return self._replace(starts=self.starts[indices], rows=self.rows.take(indices))

    def parts(self, starts: np.ndarray, window_counts: np.ndarray) -> "Segments":
        """Return sub-segments with the given buffer offsets and window counts. Each inherits its parent's key."""
        parent_idx = np.searchsorted(self.starts, starts, "right") - 1
        rows = self.rows.take(parent_idx)
        rows["offset"] += starts - self.starts[parent_idx]
        rows["windows"] = window_counts
        return self._replace(starts=starts, rows=rows)

    def plus(self, other: "Segments") -> "Segments":
        """Concatenate these segments with ``other``, which must share the same text buffer."""
        return self._replace(
            starts=np.append(self.starts, other.starts),
            rows=np.append(self.rows, other.rows),
        )

    def copied(self) -> "Segments":
        """Copy the segments into a new contiguous buffer, using Arrow binary views to avoid a Python loop."""
        views = np.zeros((len(self.starts), 4), np.uint32)
        views[:, 0], views[:, 3] = self.rows["windows"] + self.width - 1, self.starts
        views[:, 1] = sliding_word_view(self.text)[self.starts]
        buffers = [None, pa.py_buffer(views.ravel()), pa.py_buffer(self.text)]
        compacted = pa.Array.from_buffers(pa.binary_view(), len(views), buffers).cast(
            pa.large_binary()
        )
        text = np.frombuffer(compacted.buffers()[2], np.uint8, int(views[:, 0].sum()))
        return self.end_to_end(text, self.rows, self.width)

    def window_mask(self) -> np.ndarray:
        """Return a mask of the buffer positions where a window starts. The segments must be contiguous."""
        lengths = np.column_stack(
            [self.rows["windows"], np.full(len(self.rows), self.width - 1)]
        )
        return np.repeat(np.tile([True, False], len(self.rows)), lengths.ravel())

    def by_anchor(self) -> "Segments":
        """Split whole texts, stored contiguously, into segments wherever the anchor key changes."""
        anchors = _anchor_positions(self.text, self.width)
        is_window = self.window_mask()
        is_first = np.zeros(len(anchors), bool)
        is_first[self.starts] = True
        starts = np.flatnonzero(
            (change_mask(anchors) & is_window[: len(anchors)]) | is_first
        )
        keys = _hash_substrings(self.text, anchors[starts], ANCHOR_BYTES)
        is_boundary = change_mask(keys) | is_first[starts]
        starts = starts[is_boundary]
        keys = keys[is_boundary]
        is_last = np.append(is_first[starts[1:]], True)
        segments = self.parts(
            starts, np.diff(starts, append=len(self.text)) - is_last * (self.width - 1)
        )
        segments.rows["key"] = keys
        return segments

    def by_window(self) -> "Segments":
        """Split into one segment per window, keyed by a hash of the whole window, to reduce skew from hot anchors."""
        segments = self.parts(expand_runs(self.starts, self.rows["windows"]), 1)
        segments.rows["key"] = _hash_substrings(self.text, segments.starts, self.width)
        return segments


def pack_rows(rows: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress segment metadata in byte-plane order, since most planes are constant."""
    return compressor.compress(
        rows.view(np.uint8).reshape(-1, SEGMENT_DTYPE.itemsize).T.ravel()
    )


def unpack_rows(packed: Sequence[bytes]) -> np.ndarray:
    """Decompress and concatenate segment metadata produced by ``pack_rows``."""
    planes = [
        np.frombuffer(zstandard.decompress(rows), np.uint8).reshape(
            SEGMENT_DTYPE.itemsize, -1
        )
        for rows in packed
    ]
    return np.frombuffer(b"".join(plane.T.ravel() for plane in planes), SEGMENT_DTYPE)


def _word_shifts(length: int) -> list[int]:
    return [*range(0, length - 8, 8), length - 8]


def _hash_substrings(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a non-negative hash of the ``length`` bytes at each start offset."""
    words = sliding_word_view(text)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in _word_shifts(length):
        hashes = (hashes ^ words[starts + shift]) * HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return (hashes * HASH_MULTIPLIER >> 1).astype(np.int64)


def _anchor_positions(text: np.ndarray, width: int) -> np.ndarray:
    """Return the start offset of each window's anchor. Ties go to the leftmost candidate."""
    num_candidates = width - ANCHOR_BYTES + 1
    position_mask = np.uint64(
        (1 << (WINDOWS_PER_BATCH + num_candidates).bit_length()) - 1
    )
    positions = np.arange(WINDOWS_PER_BATCH + num_candidates, dtype=np.uint64)
    anchors = np.empty(len(text) - width + 1, np.int32)
    for start in range(0, len(anchors), WINDOWS_PER_BATCH):
        words = sliding_word_view(
            text[start : start + WINDOWS_PER_BATCH + width - 1]
        ).copy()
        hashes = np.zeros(len(words) - ANCHOR_BYTES + 8, np.uint64)
        for shift in _word_shifts(ANCHOR_BYTES):
            hashes ^= words[shift : shift + len(hashes)]
            hashes *= HASH_MULTIPLIER
        hashes = hashes & ~position_mask | positions[: len(hashes)]
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        anchors[start : start + len(hashes)] = (hashes & position_mask) + np.uint64(
            start
        )
    return anchors
