"""Index arithmetic that several operators use inside their tasks."""

from collections.abc import Iterator
from functools import cache
from itertools import combinations, pairwise

import numpy as np

# The most candidate pairs that a task holds in memory at once.
MAX_PAIRS_PER_BATCH = 1 << 19


def batch_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into consecutive runs, none larger than ``budget`` plus its last item."""
    if len(sizes):
        run_of_item = (np.cumsum(sizes, dtype=np.int64) - sizes) // budget
        cuts = np.flatnonzero(np.diff(run_of_item)) + 1
        yield from (slice(*ends) for ends in pairwise([0, *cuts.tolist(), len(sizes)]))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def iter_range_batches(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each range's number beside each of its positions, in portions of bounded size."""
    filled = np.flatnonzero(ends > starts)
    starts, sizes = starts[filled], ends[filled] - starts[filled]
    for run in batch_by_size(sizes, MAX_PAIRS_PER_BATCH):
        yield np.repeat(filled[run], sizes[run]), expand_ranges(starts[run], sizes[run])


def batch_by_pair_count(items: np.ndarray, pairs_each: int) -> Iterator[np.ndarray]:
    """The items in runs that make a bounded number of pairs, and none if they make no pairs."""
    if pairs_each:
        step = max(MAX_PAIRS_PER_BATCH // pairs_each, 1)
        yield from (items[first : first + step] for first in range(0, len(items), step))


def group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with its values."""
    order = np.argsort(keys, kind="stable")
    distinct, starts = np.unique(keys[order], return_index=True)
    return zip(distinct.tolist(), np.split(values[order], starts[1:]))


@cache
def bit_flips(width: int, radius: int) -> np.ndarray:
    """Every mask of ``width`` bits with at most ``radius`` set; none if the radius is negative."""
    choices = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in choices], np.int64)


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """A row of 64 zeros and ones per 64-bit value, lowest bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """The inverse of ``bits_of``."""
    return np.packbits(bits.ravel(), bitorder="little").view(np.uint64)


class HashSet:
    """A fixed set of well-mixed 64-bit hashes, numbered in ascending order."""

    def __init__(self, hashes: np.ndarray):
        self.values = np.unique(hashes)
        # Nearly all lookups miss, and a table of leading bits turns them away without a search.
        leading_bits = min(len(self.values).bit_length() + 6, 24)
        self._shift = np.uint64(64 - leading_bits)
        self._occupied = np.zeros(1 << leading_bits, bool)
        self._occupied[self.values >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of those hashes that are in the set, and their numbers in it."""
        positions = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        numbers = np.searchsorted(self.values, hashes[positions]).clip(
            max=len(self.values) - 1
        )
        present = self.values[numbers] == hashes[positions]
        return positions[present], numbers[present]
