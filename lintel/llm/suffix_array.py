"""Blockwise suffix sorting with a difference cover.

The method is from Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Ranks are precomputed
only for suffixes that start on the cover. The suffix array is then produced one bucket at a time and never fully
materialized: each bucket is sorted by prefix, and remaining ties are broken by comparing two precomputed ranks.
"""

from collections.abc import Iterator

import numpy as np

from lintel.llm.arrays import change_mask, sliding_word_view

# A perfect difference set: every remainder modulo the period is the difference of two of its members.
PERIOD = 31
COVER = np.array([0, 1, 3, 8, 12, 18])
# Length in bytes of the prefix that is compared directly: the period, rounded up to whole 64-bit words.
HEAD = 32
BUCKET_SUFFIXES = 1 << 16


def _compute_cover_shifts() -> np.ndarray:
    """For each pair of remainders, compute the smallest shift that moves both onto the cover."""
    is_covered = np.isin(
        np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
    )
    return (is_covered[:, None, :] & is_covered[None, :, :]).argmax(axis=2)


SHIFTS = _compute_cover_shifts()
COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts suffixes of a byte array by at least their first ``depth`` bytes. The text is zero-padded at the end."""

    def __init__(self, text: np.ndarray, depth: int):
        self._depth = depth
        self._words = sliding_word_view(
            np.concatenate([text, np.zeros(depth + 4 * HEAD, np.uint8)]), ">u8"
        )
        self._ranks = self._rank_cover(len(text))

    def buckets(
        self, suffixes: np.ndarray, size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given start positions in consecutive buckets of about ``size`` suffixes."""
        for bucket in self._split(suffixes, size):
            yield self._resolve_ties(*self._sort_heads(bucket))

    def opens_group(self, sorted_suffixes: np.ndarray) -> np.ndarray:
        """Return a mask of the suffixes in a bucket whose first ``depth`` bytes differ from the previous suffix's."""
        is_group_start = np.zeros(len(sorted_suffixes), bool)
        for shift in [*range(0, self._depth - 8, 8), self._depth - 8]:
            is_group_start |= change_mask(self._word(sorted_suffixes + shift))
        return is_group_start

    def _word(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)

    def _split(self, suffixes: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """Range-partition suffixes by first word using sampled splitters. Yield unsorted buckets in ascending order."""
        step = max(size // 32, 1)
        splitters = np.unique(
            np.sort(self._word(suffixes[::step]))[size // step :: size // step]
        )
        bucket_ids = np.searchsorted(splitters, self._word(suffixes)).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket_id in range(len(splitters) + 1):
            if len(bucket := suffixes[bucket_ids == bucket_id]):
                yield bucket

    def _sort_heads(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first ``HEAD`` bytes, one word at a time, and mark the start of each group of ties."""
        suffixes = suffixes[np.argsort(self._word(suffixes))]
        is_group_start = change_mask(self._word(suffixes))
        for shift in range(8, HEAD, 8):
            words = self._word(suffixes + shift)
            group_ids = np.cumsum(is_group_start)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[change_mask(words) & ~is_group_start]] = True
            indices = np.flatnonzero(needs_sort[group_ids])
            by_word = indices[np.argsort(words[indices])]
            order = by_word[_stable_argsort(group_ids[by_word])]
            suffixes[indices], words[indices] = suffixes[order], words[order]
            is_group_start |= change_mask(words)
        return suffixes, is_group_start

    def _rank_cover(self, length: int) -> np.ndarray:
        """Rank the cover's suffixes by their first ``HEAD`` bytes, then refine the ranks by prefix doubling."""
        sample = np.add.outer(np.arange(0, length + PERIOD, PERIOD), COVER).ravel()
        ranks = np.empty(len(sample), np.int32)
        num_ranks = 0
        for bucket in self._split(sample, BUCKET_SUFFIXES):
            sorted_suffixes, is_group_start = self._sort_heads(bucket)
            ranks[_sample_index(sorted_suffixes)] = num_ranks + np.cumsum(
                is_group_start
            )
            num_ranks += int(is_group_start.sum())
        periods = 1
        while periods * PERIOD < self._depth and num_ranks < len(ranks):
            rank_pairs = ranks.astype(np.int64) << 32
            next_ranks = ranks[periods * len(COVER) :]
            rank_pairs[: len(next_ranks)] |= next_ranks
            order = np.argsort(rank_pairs)
            ranks[order] = np.cumsum(change_mask(rank_pairs[order]))
            num_ranks, periods = ranks[order[-1]], 2 * periods
        return ranks

    def _resolve_ties(
        self, suffixes: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized quicksort over all equal-prefix groups. Each comparison reads two ranks and no text."""
        indices = np.arange(len(suffixes))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        while is_tied.any():
            indices = indices[is_tied]
            is_group_start = is_group_start[is_tied]
            members = suffixes[indices]
            group_starts = np.flatnonzero(is_group_start)
            group_ids = np.cumsum(is_group_start) - 1
            pivots = members[
                (group_starts + np.append(group_starts[1:], len(indices))) // 2
            ][group_ids]
            shift = SHIFTS[members % PERIOD, pivots % PERIOD]
            side = np.sign(
                self._ranks[_sample_index(members + shift)]
                - self._ranks[_sample_index(pivots + shift)]
            )
            partition_ids = 3 * group_ids + side + 1
            order = _stable_argsort(partition_ids)
            suffixes[indices], is_group_start = members[order], change_mask(
                partition_ids[order]
            )
            is_tied = (side[order] != 0) & ~(
                is_group_start & np.append(is_group_start[1:], True)
            )
        return suffixes


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return periods * len(COVER) + COVER_INDEX[positions - periods * PERIOD]


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of small non-negative integers, using a much faster plain sort of packed key-index pairs."""
    return np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF
