"""Detect benchmark contamination in documents.

A sliding window slightly longer than a benchmark item moves over each document. Its SimHash is
looked up in a multi-index of item fingerprints (Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing", 2012). Fingerprints within radius r differ by at most r // 8 bits in at least
one of their 8 bytes, so the lookup has no false negatives. Each candidate is then verified by exact
weighted containment: the fraction of the item's shingle weight present in the window.

Only shingles from items in the window's size class can contribute to containment, so only those
are included in the fingerprint, and edits and surrounding text add no noise. A window whose total
weight of these shingles is below the minimum for its size class cannot pass verification and is
safely skipped. The same bound, applied per item, rejects false positives before comparing words.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, pmod, sort_array, xxhash64

from leaselight.llm.arrays import (
    HashSet,
    bit_flips,
    unpack_bits,
    expand_ranges,
    pack_bits,
    group_by_key,
    iter_range_batches,
)
from leaselight.llm.words import Words, mixed, shingle_hashes, get_word_offsets
from leaselight.llm.workers import fold_in_passes, sanitize_utf8, make_text_udf

# Approximate number of benchmark characters per broadcast index (an index of roughly 70 MB).
INDEX_CHARACTERS = 4_000_000

# Words are weighted by length up to this cap, so rare long words outweigh common short ones.
MAX_WORD_WEIGHT = 12

_STARTS_PER_BATCH = 128
_EPSILON = 1e-6

# (item index, similarity, index of the passage's first word, passage word count)
_Match = tuple[int, float, int, int]


def _shingle_weights(words: Words, start: int, end: int, length: int) -> np.ndarray:
    word_weights = (words.ends[start:end] - words.starts[start:end]).clip(
        max=MAX_WORD_WEIGHT
    )
    prefix_sums = np.concatenate([[0], np.cumsum(word_weights)])
    return prefix_sums[length:] - prefix_sums[:-length]


def _cumulative_bit_votes(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return prefix sums of the weighted SimHash votes per bit, starting with a row of zeros."""
    prefix_sums = np.zeros((len(shingles) + 1, 64), np.int32)
    votes = (2 * unpack_bits(shingles).view(np.int8) - 1) * weights[:, None].astype(
        np.int32
    )
    np.cumsum(votes, axis=0, out=prefix_sums[1:])
    return prefix_sums


def _hash_item_shingles(shingles: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Hash each (shingle, item index) pair."""
    return mixed(shingles + items.astype(np.uint64))


def _weighted_shingles(
    words: Words, start: int, count: int, length: int
) -> list[tuple]:
    tokens = words.spelled(start, count)
    weights = _shingle_weights(words, start, start + count, length).tolist()
    return [(tuple(tokens[i : i + length]), weight) for i, weight in enumerate(weights)]


class HammingIndex:
    """Multi-index of fingerprints, keyed by size class and each of their eight bytes."""

    def __init__(self, fingerprints: np.ndarray, size_classes: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        keys = self._keys(fingerprints, size_classes).ravel()
        order = np.argsort(keys)
        self.items = order // 8
        n_keys = (size_classes.max(initial=0) + 1) << 11
        self.offsets = np.searchsorted(keys[order], np.arange(n_keys + 1)).astype(
            np.int32
        )

    @staticmethod
    def _keys(fingerprints: np.ndarray, size_classes: np.ndarray) -> np.ndarray:
        blocks = fingerprints.view(np.uint8).reshape(-1, 8)
        return (size_classes[:, None] << 11) | (np.arange(8) << 8) | blocks

    def search(
        self, fingerprints: np.ndarray, size_classes: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return (distance, query, item) for same-class pairs within the radius, nearest first."""
        flip_masks = bit_flips(8, self.radius // 8)
        matches = set()
        for keys in self._keys(fingerprints, size_classes).T:
            probe_keys = (keys[:, None] ^ flip_masks).ravel()
            for probes, entries in iter_range_batches(
                self.offsets[probe_keys], self.offsets[probe_keys + 1]
            ):
                queries, items = probes // len(flip_masks), self.items[entries]
                distances = np.bitwise_count(
                    fingerprints[queries] ^ self.fingerprints[items]
                )
                in_radius = distances <= self.radius
                matches.update(
                    zip(
                        *(
                            values[in_radius].tolist()
                            for values in (distances, queries, items)
                        )
                    )
                )
        return sorted(matches)


class BenchmarkIndex:
    """Search index for finding a set of benchmark items in texts."""

    def __init__(
        self,
        ids: Sequence,
        texts: Sequence[str],
        length: int,
        radius: int,
        min_similarity: float,
        edit_allowance: float = 0.0,
    ):
        self.length, self.words = length, Words(texts)
        valid_items = np.flatnonzero(np.diff(self.words.bounds) >= length)
        self.ids = [ids[item] for item in valid_items]
        self.firsts, ends = (
            self.words.bounds[valid_items],
            self.words.bounds[valid_items + 1],
        )
        self.counts = ends - self.firsts
        self.sizes, size_classes = np.unique(
            self.counts - length + 1, return_inverse=True
        )
        shingles = shingle_hashes(self.words.hashes(), length)
        item_indices = np.full(len(shingles), -1)
        votes = np.zeros((len(valid_items), 64), np.int32)
        self.weights, max_edit_costs = np.zeros((2, len(valid_items)), np.int64)
        for item, (start, end) in enumerate(zip(self.firsts, ends)):
            item_slice = slice(start, end - length + 1)
            item_indices[item_slice] = item
            weights = _shingle_weights(self.words, start, end, length)
            votes[item] = _cumulative_bit_votes(shingles[item_slice], weights)[-1]
            self.weights[item] = weights.sum()
            max_edit_costs[item] = np.convolve(weights, np.ones(length, int)).max()
        min_threshold = min_similarity * (1 - edit_allowance)
        self.thresholds = (1 - max_edit_costs / self.weights).clip(
            min_threshold, min_similarity
        ) - _EPSILON
        self.least_weights = np.full(len(self.sizes), np.inf)
        np.minimum.at(self.least_weights, size_classes, self.thresholds * self.weights)
        shingles = shingles[item_indices >= 0]
        item_indices = item_indices[item_indices >= 0]
        self.shingles = HashSet(shingles)
        self.owned_shingles = HashSet(_hash_item_shingles(shingles, item_indices))
        _, shingle_ids = self.shingles.find(shingles)
        self.shingle_classes = np.unique(
            shingle_ids * len(self.sizes) + size_classes[item_indices]
        )
        self.fingerprints = HammingIndex(pack_bits(votes > 0), size_classes, radius)

    def __call__(self, texts: pa.Array) -> list[list[tuple]]:
        texts = texts.to_pylist()
        words, results = Words(texts), [[] for _ in texts]
        shingles = shingle_hashes(words.hashes(), self.length)
        hit_positions, _ = self.shingles.find(shingles)
        for row in np.unique(words.text_of(hit_positions)):
            if matches := self._matches(words, row, shingles):
                starts, ends = get_word_offsets(texts[row])
                results[row] = [
                    (
                        starts[first_word],
                        ends[first_word + count - 1],
                        self.ids[item],
                        similarity,
                    )
                    for item, similarity, first_word, count in matches
                ]
        return results

    def _places_by_class(
        self, shingles: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Group the positions of a text's benchmark shingles by item size class."""
        (positions, shingle_ids), n_classes = self.shingles.find(shingles), len(
            self.sizes
        )
        starts, ends = np.searchsorted(
            self.shingle_classes, (shingle_ids + [[0], [1]]) * n_classes
        )
        size_classes = (
            self.shingle_classes[expand_ranges(starts, ends - starts)] % n_classes
        )
        return group_by_key(size_classes, np.repeat(positions, ends - starts))

    def _windows(self, shingles: np.ndarray, weights: np.ndarray) -> Iterator[tuple]:
        """Yield windows that could pass verification, batched by size class and text range.

        Each batch has the size class, its shingle positions, and the windows' start and end indices
        into those positions. A window allows for ``length`` inserted words and may be truncated at
        the end of the text.
        """
        for size_class, positions in self._places_by_class(shingles):
            ends = np.searchsorted(
                positions, positions + self.sizes[size_class] + self.length
            )
            prefix_sums = np.concatenate([[0], np.cumsum(weights[positions])])
            candidates = np.flatnonzero(
                prefix_sums[ends] - prefix_sums[:-1] >= self.least_weights[size_class]
            )
            for _, starts in group_by_key(candidates // _STARTS_PER_BATCH, candidates):
                windows = np.stack([starts, ends[starts]])
                yield size_class, positions[
                    starts[0] : windows.max()
                ], windows - starts[0]

    def _upper_bounds(
        self,
        shingles: np.ndarray,
        weights: np.ndarray,
        windows: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the similarity of each (start, end) window to its item."""
        matched_weights = np.zeros(len(items))
        for pairs, positions in iter_range_batches(*windows):
            hits, _ = self.owned_shingles.find(
                _hash_item_shingles(shingles[positions], items[pairs])
            )
            matched_weights += np.bincount(
                pairs[hits], weights[positions[hits]], len(items)
            )
        return (matched_weights / self.weights[items]).clip(max=1)

    def _candidates(
        self, shingles: np.ndarray, weights: np.ndarray
    ) -> Iterator[_Match]:
        """Yield windows within an item's Hamming radius, each with a similarity upper bound."""
        for size_class, positions, spans in self._windows(shingles, weights):
            features, (starts, ends) = (shingles[positions], weights[positions]), spans
            votes = _cumulative_bit_votes(*features)
            fingerprints = pack_bits(votes[ends] > votes[starts])
            neighbours = self.fingerprints.search(
                fingerprints, np.full(len(starts), size_class)
            )
            _, windows, items = np.array(neighbours, int).reshape(-1, 3).T
            upper_bounds = self._upper_bounds(*features, spans[:, windows], items)
            first_positions = positions[starts[windows]]
            last_positions = positions[ends[windows] - 1]
            order = np.lexsort((first_positions, -upper_bounds))
            for pair in order[(upper_bounds >= self.thresholds[items])[order]]:
                count = last_positions[pair] - first_positions[pair] + self.length
                yield items[pair], upper_bounds[pair], first_positions[pair], count

    def _matches(self, words: Words, row: int, shingles: np.ndarray) -> list[_Match]:
        """Return the best-matching passage for each item found in one text."""
        text_start, text_end = words.bounds[row : row + 2]
        weights = _shingle_weights(words, text_start, text_end, self.length)
        best_matches = {}
        for item, upper_bound, start, size in self._candidates(
            shingles[text_start:][: len(weights)], weights
        ):
            _, best_similarity, _, best_count = best_matches.get(
                item, (item, self.thresholds[item], 0, np.inf)
            )
            if upper_bound >= best_similarity and (
                best_similarity < 1 or best_count > self.counts[item]
            ):
                similarity, offset, count = self._similarity(
                    item, words, text_start + start, size
                )
                if count and (similarity, -count) > (best_similarity, -best_count):
                    best_matches[item] = item, similarity, start + offset, count
        return list(best_matches.values())

    def _similarity(
        self, item: int, words: Words, window_start: int, window_size: int
    ) -> tuple:
        """Return an item's weighted containment in a window, and the passage's offset and size."""
        item_shingles = _weighted_shingles(
            self.words, self.firsts[item], self.counts[item], self.length
        )
        window_shingles = _weighted_shingles(
            words, window_start, window_size, self.length
        )
        unmatched_counts = Counter(item_shingles)
        matched_weights = {}
        for position, (shingle, weight) in enumerate(window_shingles):
            if unmatched_counts[shingle, weight]:
                unmatched_counts[shingle, weight] -= 1
                matched_weights[position] = weight
        if not matched_weights:
            return 0.0, 0, 0
        start = min(matched_weights)
        end = max(matched_weights) + self.length
        return (
            sum(matched_weights.values()) / int(self.weights[item]),
            start,
            end - start,
        )


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.5,
    radius: int = 39,
    text_column: str = "text",
    output: str = "matches",
    index_characters: int = INDEX_CHARACTERS,
    edit_allowance: float = 0.5,
) -> DataFrame:
    """Add an array column ``output`` of the benchmark items in each text, sorted by position.

    Each entry has the ``start`` and ``end`` of the item's best-matching passage in code points, the
    ``item_id`` and the ``similarity``: the fraction of the item's shingle weight in the passage.
    A passage spans from the first to the last shingle shared with the item. Case and punctuation
    are ignored. Ties in similarity go to the shortest passage, then to the first one found.

    Null or empty texts have no matches. Items that are null or shorter than one shingle never
    match, as they cannot be distinguished from ordinary prose. Duplicate items count once. All rows
    are preserved, an existing ``output`` column is replaced, and the documents are never shuffled.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text`` columns. A benchmark larger than
            ``index_characters`` is processed in multiple passes, with the same result.
        min_similarity: Minimum fraction of an item's shingle weight required for a match.
        edit_allowance: Maximum fraction by which ``min_similarity`` may be lowered for an item.
            Editing one word changes ``shingle_words`` shingles, a large part of a short item, so
            its threshold is lowered to the similarity left after the worst single-word edit. This
            cap prevents an incidental phrase from matching the item.
        radius: Maximum Hamming distance for a candidate fingerprint. The distance is 0 for a
            verbatim copy, about 16 for half an item and about 21 for a quarter, plus or minus 4.
    """
    if shingle_words < 1 or not 0 < min_similarity <= 1 or not 0 <= radius < 64:
        raise ValueError(
            "The shingle length, the similarity or the radius is out of range"
        )
    if not 0 <= edit_allowance < 1:
        raise ValueError("The edit allowance is out of range")
    items = benchmark.select("item_id", sanitize_utf8(col("text")).alias("text"))
    items = items.filter("text IS NOT NULL").distinct()
    n_characters = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    n_shards = ceil(n_characters / index_characters)
    index_args = shingle_words, radius, min_similarity, edit_allowance

    def match_shard(shard: int) -> Column:
        table = items.filter(
            pmod(xxhash64("item_id", "text"), n_shards) == shard
        ).toArrow()
        ids = table["item_id"]
        texts = table["text"].to_pylist()
        index = BenchmarkIndex(ids.to_pylist(), texts, *index_args)
        span_fields = {"start": pa.int64(), "end": pa.int64()}
        match_type = pa.struct(
            span_fields | {"item_id": ids.type, "similarity": pa.float64()}
        )
        return make_text_udf(documents.sparkSession, index, pa.list_(match_type))(
            col(text_column)
        )

    matched = fold_in_passes(
        documents, output, map(match_shard, range(n_shards)), concat
    )
    return matched.withColumn(output, sort_array(output))
