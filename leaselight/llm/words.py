"""Split a batch of texts into normalised words, stored as arrays.

A word is a run of letters, marks and digits in any script. Text is case-folded and all other
characters are separators, so whitespace and punctuation differences do not prevent a match.
"""

from collections.abc import Sequence
from functools import cache, lru_cache

import numpy as np
import regex

from leaselight.llm.arrays import batch_by_size

WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"

_NUM_CODE_POINTS = 0x110000
_HASH_BATCH_SIZE = 1 << 16

# An odd multiplier for polynomial hashes, and the two multipliers of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@cache
def character_table(characters: str) -> np.ndarray:
    """Build a boolean lookup table of the code points in a regex character class."""
    all_chars = (
        np.arange(_NUM_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(_NUM_CODE_POINTS, bool)
    for match in regex.finditer(f"[{characters}]+", all_chars):
        table[match.start() : match.end()] = True
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> np.uint64(31))


def shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each shingle of ``shingle_size`` consecutive words, indexed by its start position."""
    count = max(len(word_hashes) - shingle_size + 1, 0)
    shingles = word_hashes[:count]
    for offset in range(1, shingle_size):
        shingles = (
            shingles * np.uint64(_HASH_BASE) + word_hashes[offset : offset + count]
        )
    return mixed(shingles)


@lru_cache(maxsize=4)
def _hash_base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of the hash base and of its inverse, modulo 2**64."""
    inverse = pow(_HASH_BASE, -1, 1 << 64)
    return tuple(
        np.cumprod(np.full(count, base, np.uint64)) for base in (_HASH_BASE, inverse)
    )


class Words:
    """The words of several texts, concatenated into flat arrays.

    Attributes:
        points: The code points of the texts, with non-word characters set to 0.
        starts, ends: The start and end offsets of each word in ``points``.
        bounds: Text ``i`` contains the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(
        self, texts: Sequence[str], characters: str = WORD_CHARACTERS, fold: bool = True
    ):
        texts = [text.casefold() for text in texts] if fold else texts
        points = code_points(f" {' '.join(texts)} ")
        in_word = character_table(characters)[points]
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.points = points * in_word
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([1, *(len(t) + 1 for t in texts)])
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = np.empty(len(self.starts), np.uint64)
        for batch in batch_by_size(
            np.diff(self.starts, append=len(self.points)), _HASH_BATCH_SIZE
        ):
            starts = self.starts[batch] - self.starts[batch.start]
            points = self.points[self.starts[batch.start] : self.ends[batch.stop - 1]]
            powers, inverse_powers = _hash_base_powers(
                max(len(points), 2 * _HASH_BATCH_SIZE)
            )
            sums = np.add.reduceat(points * powers[: len(points)], starts)
            hashes[batch] = mixed(sums * inverse_powers[starts])
        return hashes

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spelled(self, first: int, count: int) -> list[bytes]:
        """Return consecutive words as bytes, for exact comparisons that cannot rely on a hash."""
        spans = zip(
            self.starts[first : first + count], self.ends[first : first + count]
        )
        return [self.points[start:end].tobytes() for start, end in spans]


def get_word_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in the original text, in code points."""
    words = Words([text], fold=False)
    return words.starts - 1, words.ends - 1
