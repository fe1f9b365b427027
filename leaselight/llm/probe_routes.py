"""Batch a fingerprint's bucket probes to reduce the number of shuffled rows.

Searching 32 bits within distance 2 probes 529 buckets. To avoid shuffling one row per bucket, the
bits are split into segments. A route is a mask over all but two segments, and a bucket's masked
value is its address (shuffle key). Flipping two bits leaves at least one route unchanged, so every
probed bucket shares an address with the fingerprint and can be probed in memory by the same task.
Four segments need 6 rows instead of 529. A probe that flips more segments than a route excludes is
sent to a neighbouring address, given by its ``detour`` XOR mask.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np

# Maximum rows per address for uniformly distributed fingerprints. Sets the minimum route width.
ADDRESS_ROWS = 10_000


class ProbeRoute(NamedTuple):
    """Bit masks for one shuffled row's probes. If ``detour`` is 0, it is also an index entry."""

    route: int
    detour: int
    flips: np.ndarray


def bit_mask(bits: Iterable[int]) -> int:
    return sum(1 << int(bit) for bit in bits)


def hamming_ball_size(width: int, radius: int) -> int:
    """Count the ``width``-bit values within ``radius`` of a value; 0 for a negative radius."""
    return sum(comb(width, distance) for distance in range(radius + 1))


@dataclass(frozen=True)
class Routes:
    """A partition's ``bits`` in evenly sized segments, with ``n_spared`` excluded per route."""

    bits: tuple[int, ...]
    n_segments: int = 1
    n_spared: int = 0

    @classmethod
    def cheapest(cls, bits: Iterable[int], population: int, threshold: int) -> "Routes":
        """Return the sufficiently wide layout that shuffles the fewest rows for ``threshold``."""
        bits = tuple(map(int, bits))
        layouts = (
            cls(bits, n_segments, n_excluded)
            for n_excluded in range(1, threshold + 1)
            for n_segments in range(n_excluded + 1, len(bits) + 1)
        )
        eligible = (
            routes for routes in layouts if population >> routes.width <= ADDRESS_ROWS
        )
        return min([cls(bits), *eligible], key=lambda routes: routes.n_rows(threshold))

    @property
    def width(self) -> int:
        """The number of bits in the narrowest route."""
        segment_size, remainder = divmod(len(self.bits), self.n_segments)
        return (
            len(self.bits)
            - self.n_spared * segment_size
            - min(self.n_spared, remainder)
        )

    def n_rows(self, threshold: int) -> int:
        """Return the number of probe routes: exact if every ``detour`` is 0, else an estimate."""
        n_routes = comb(self.n_segments, self.n_spared)
        n_detours = n_routes * (
            hamming_ball_size(self.width, max(threshold - self.n_spared, 0)) - 1
        )
        return n_routes + min(n_detours, hamming_ball_size(len(self.bits), threshold))


@lru_cache(maxsize=256)
def errands(routes: Routes, threshold: int) -> list[ProbeRoute]:
    """Build probe routes that cover each flip of up to ``threshold`` bits exactly once.

    Every route gets an index entry, even if no flips are assigned to it.
    """
    segments = [
        bit_mask(bits) for bits in np.array_split(routes.bits, routes.n_segments)
    ]
    masks = [
        sum(subset)
        for subset in combinations(segments, routes.n_segments - routes.n_spared)
    ]
    flips_by_route = {(mask, 0): [] for mask in masks}
    for distance in range(threshold + 1):
        for flip in map(bit_mask, combinations(routes.bits, distance)):
            _, route = min(((mask & flip).bit_count(), mask) for mask in masks)
            flips_by_route.setdefault((route, route & flip), []).append(flip)
    return [
        ProbeRoute(*key, np.array(flips, np.uint64))
        for key, flips in flips_by_route.items()
    ]
