"""Pack documents into training sequences using sum-of-squares bin packing.

The algorithm is from Csirik et al., "On the sum-of-squares algorithm for bin packing" (JACM 2006). An array counts the
open context windows at each fill level, and each document goes to the level that minimizes the sum of squared counts.
The algorithm is online, so every input partition is packed as it is tokenized and no tokens are shuffled.
"""

import os
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.llm.arrays import limit_arrow_batch_size, split_batches
from lintel.llm.columns import null_to_empty
from lintel.llm.tokens import Encoder
from lintel.operators.bundles import batch_by_size

TEXT_BYTES_PER_BATCH = 1 << 20
TOKENS_PER_BATCH = 1 << 18
# A task flushes its open windows when their combined capacity reaches this many tokens.
OPEN_TOKENS = 4 << 20
TOKEN_DTYPE = np.dtype("<u4")
PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


class OpenWindows:
    """A task's partially filled windows, indexed by fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.total = 0
        self.counts = np.zeros(capacity + 1, np.int32)
        self._windows = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level where adding ``size`` tokens minimizes the sum of squares, or 0 for a new window.

        Ties go to the highest level. Removing a window from a level with n windows changes the sum by 1 - 2n, and
        adding one changes it by 1 + 2n. Empty and full windows are not counted.
        """
        delta = 2 * (self.counts[size:] - self.counts[: self.capacity + 1 - size] + 1)
        delta[0] -= 1
        delta[-1] -= 1
        available = self.counts[: len(delta)] > 0
        available[0] = True
        levels = np.flatnonzero(available)[::-1]
        return int(levels[delta[levels].argmin()])

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to a window at the best fill level. Return the window if it is now full, otherwise None."""
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self._windows[level].append(window)
        self.counts[level] += 1
        self.total += 1
        return None

    def close(self, max_gap: int) -> Iterator[Window]:
        """Flush all open windows, filling gaps above ``max_gap`` with tokens split off from the emptiest ones."""
        levels = np.repeat(np.arange(self.capacity + 1), self.counts).tolist()
        pending = deque(self._take(level) for level in levels)
        while pending:
            window = pending.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in window)
            while gap > max_gap and pending:
                head, remainder = pending[0].pop().cut(gap)
                window.append(head)
                gap -= len(head.ids)
                if len(remainder.ids):
                    pending[0].append(remainder)
                elif not pending[0]:
                    pending.popleft()
            yield window

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        self.total -= 1
        return self._windows[level].pop()


def fill_windows(
    documents: Iterable[Piece], capacity: int, max_gap: int
) -> Iterator[Window]:
    """Pack documents in input order, first splitting oversized ones into full windows and a remainder."""
    windows = OpenWindows(capacity)
    for piece in documents:
        while len(piece.ids) > capacity:
            head, piece = piece.cut(capacity)
            yield [head]
        if full_window := windows.place(
            piece._replace(ids=piece.ids.copy()) if piece.start else piece
        ):
            yield full_window
        if windows.total * capacity >= OPEN_TOKENS:
            yield from windows.close(max_gap)
    yield from windows.close(max_gap)


def pack(
    docs: DataFrame,
    vocab_path: str,
    eos_id: int,
    capacity: int = 4096,
    *,
    max_gap: int = 32,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize every ``text``, append ``eos_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Each sequence has a unique ``sequence_id``, its ``tokens`` as little-endian 32-bit ids, their ``length``, the
    required ``padding`` (0 if the length is a power of two) and its ``pieces``. Windows still open at the end of a
    partition are filled to within ``max_gap`` tokens; with ``max_gap=capacity``, a document that fits in a window is
    never split. ``vocab_path`` is the path to a tokenizer file. See ``Encoder`` for ``by_word``.

    A null or empty text produces only ``eos_id``. Every row is packed, including duplicates and rows with a null id,
    and other columns are ignored. Each partition is sorted first, so a retried task produces the same sequences.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(vocab_path).read_text(encoding="utf-8")}
    )
    eos = np.array([eos_id], TOKEN_DTYPE)

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers keep the broadcast value between tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"], by_word)
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_BATCH):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                broadcast.value["encoder"].encode(batch["text"]),
            ):
                yield Piece(
                    doc_id,
                    0,
                    len(ids) + 1,
                    np.concatenate([ids, eos], dtype=TOKEN_DTYPE),
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = fill_windows(tokenize_documents(batches), capacity, max_gap)
        yield from map(
            _sequence_batch,
            batch_by_size(windows, lambda _: capacity, TOKENS_PER_BATCH),
        )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )
    piece_schema = ", ".join(f"{name}: long" for name in PIECE_FIELDS)
    packed = limit_arrow_batch_size(texts).sortWithinPartitions("doc_id", "text")
    packed = packed.mapInArrow(
        pack_partition, f"tokens binary, pieces array<struct<{piece_schema}>>"
    )
    length = (F.length("tokens") / TOKEN_DTYPE.itemsize).cast("long")
    padding = F.when(F.bit_count(length) == 1, 0).otherwise(capacity - length)
    sequence_id = F.monotonically_increasing_id().alias("sequence_id")
    return packed.select(
        sequence_id,
        "tokens",
        length.alias("length"),
        padding.alias("padding"),
        "pieces",
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of ``pack`` into one row per piece, with its ``sequence_id`` and its slice of ``tokens``."""
    pieces = sequences.select("sequence_id", "tokens", F.inline("pieces"))
    start_byte = F.col("offset") * TOKEN_DTYPE.itemsize + 1
    num_bytes = F.col("length") * TOKEN_DTYPE.itemsize
    return pieces.withColumn(
        "tokens", F.substring("tokens", start_byte.cast("int"), num_bytes.cast("int"))
    )


def _sequence_batch(windows: list[Window]) -> pa.RecordBatch:
    piece_metadata = []
    for window in windows:
        offset, pieces = 0, []
        for piece in window:
            pieces.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        piece_metadata.append(pieces)
    tokens = [b"".join(piece.ids for piece in window) for window in windows]
    pieces = pa.array(
        piece_metadata,
        pa.list_(pa.struct([(name, pa.int64()) for name in PIECE_FIELDS])),
    )
    return pa.record_batch({"tokens": pa.array(tokens, pa.binary()), "pieces": pieces})
