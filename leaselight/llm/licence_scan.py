"""Detection of licence texts and notices anywhere in a document.

Passages are matched to templates by the Dice coefficient of their word bigrams: twice the shared
bigram count divided by the sum of their sizes. To reach a threshold t against a template of n
bigrams, a passage must share at least n t / (2 - t) bigrams and contain at most n (2 - t) / t. The
first bound prunes nearly all templates for a document, and the second prunes most of its passages.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leaselight.llm.arrays import HashSet, expand_ranges
from leaselight.llm.licence_templates import Template, standard_templates
from leaselight.llm.words import Words, shingle_hashes, get_word_offsets
from leaselight.llm.workers import make_text_udf

# Maximum total length of the broadcast templates. All SPDX licences total about half of this.
TEMPLATE_CHARACTERS = 10_000_000

# Equivalent spellings and terms, mapped to their canonical form before matching.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
    "authorised": "authorized",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "https": "http",
}

LICENCE_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "licence": pa.string(),
            "terms": pa.string(),
            "dice": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)

_EPSILON = 1e-9


class _Passage(NamedTuple):
    """A candidate match. Sorts best first by ``doubt``: differing minus shared bigram count."""

    doubt: int
    first: int
    template: int
    last: int
    dice: float


class LicenceMatcher:
    """Matches licences using an inverted index from bigram to (template, frequency) postings."""

    def __init__(self, templates: Sequence[Template], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        if sum(len(template.text) for template in templates) > TEMPLATE_CHARACTERS:
            raise ValueError(
                f"The templates may hold at most {TEMPLATE_CHARACTERS:,} characters"
            )
        self.names = [(t.licence, t.terms) for t in templates]
        self.threshold = threshold
        variant_hashes = Words(list(SPELLINGS)).hashes()
        self.variants = HashSet(variant_hashes)
        self.usual = Words(list(SPELLINGS.values())).hashes()[
            np.argsort(variant_hashes)
        ]

        words = Words([template.text for template in templates])
        self.sizes = np.diff(words.bounds) - 1
        if (self.sizes < 1).any():
            raise ValueError("A template needs at least two words")
        positions = expand_ranges(words.bounds[:-1], self.sizes)
        bigrams = self._bigrams(words)[positions]
        self.bigrams = HashSet(bigrams)
        postings = np.stack([self.bigrams.find(bigrams)[1], words.text_of(positions)])
        (bigram_ids, self.templates), self.uses = np.unique(
            postings, axis=1, return_counts=True
        )
        self.offsets = np.searchsorted(
            bigram_ids, np.arange(len(self.bigrams.values) + 1)
        )
        self.fewest = np.ceil(
            self.sizes * threshold / (2 - threshold) - _EPSILON
        ).astype(int)
        self.longest = np.floor(
            self.sizes * (2 - threshold) / threshold + _EPSILON
        ).astype(int)

    def _bigrams(self, words: Words) -> np.ndarray:
        hashes = words.hashes()
        positions, variant_ids = self.variants.find(hashes)
        hashes[positions] = self.usual[variant_ids]
        return shingle_hashes(hashes, 2)

    def __call__(self, texts: pa.Array) -> list[list[tuple]]:
        texts = texts.to_pylist()
        words, matches = Words(texts), [[] for _ in texts]
        positions, bigram_ids = self.bigrams.find(self._bigrams(words))
        for row in np.unique(words.text_of(positions)):
            start, end = words.bounds[row : row + 2]
            row_slice = slice(*np.searchsorted(positions, [start, end - 1]))
            if passages := sorted(
                self._passages(positions[row_slice] - start, bigram_ids[row_slice])
            ):
                matches[row] = list(self._best_apart(passages, texts[row]))
        return matches

    def _passages(
        self, positions: np.ndarray, bigram_ids: np.ndarray
    ) -> Iterator[_Passage]:
        """Yield the passages of one text that meet the threshold, given its bigram index hits."""
        unique_ids, local_ids, counts = np.unique(
            bigram_ids, return_inverse=True, return_counts=True
        )
        n_postings = self.offsets[unique_ids + 1] - self.offsets[unique_ids]
        postings = expand_ranges(self.offsets[unique_ids], n_postings)
        posting_local_ids = np.arange(len(unique_ids)).repeat(n_postings)
        templates = self.templates[postings]
        freqs = self.uses[postings]
        max_shared = np.bincount(
            templates, np.minimum(freqs, counts[posting_local_ids]), len(self.sizes)
        )
        for template in np.flatnonzero(max_shared >= self.fewest):
            max_counts = np.bincount(
                posting_local_ids, freqs * (templates == template)
            ).astype(int)[local_ids]
            hits = max_counts > 0
            yield from self._like(
                template, positions[hits], local_ids[hits], max_counts[hits]
            )

    def _like(
        self,
        template: int,
        positions: np.ndarray,
        bigram_ids: np.ndarray,
        max_counts: np.ndarray,
    ) -> Iterator[_Passage]:
        """Yield the best passage starting at each hit, subject to the size bounds and threshold.

        Overlap is a multiset intersection. If a bigram occurs k times in the template, a hit counts
        only in passages that start after the k-th previous occurrence of that bigram.
        """
        sort_order = np.argsort(bigram_ids, kind="stable")
        lag_ranks = np.argsort(sort_order) - max_counts
        lag_hits = sort_order[lag_ranks.clip(min=0)]
        kth_previous = np.where(
            (lag_ranks >= 0) & (bigram_ids[lag_hits] == bigram_ids), lag_hits, -1
        )
        stops = np.searchsorted(positions, positions + self.longest[template])
        for hit in np.flatnonzero(
            stops - np.arange(len(stops)) >= self.fewest[template]
        ):
            n_shared = np.cumsum(kth_previous[hit : stops[hit]] < hit)
            total_sizes = (
                positions[hit : stops[hit]] - positions[hit] + 1 + self.sizes[template]
            )
            best = (n_shared / total_sizes).argmax()
            if (dice := 2 * n_shared[best] / total_sizes[best]) >= self.threshold:
                cost = total_sizes[best] - 3 * n_shared[best]
                yield _Passage(
                    cost, positions[hit], template, positions[hit + best] + 1, dice
                )

    def _best_apart(self, passages: list[_Passage], text: str) -> Iterator[tuple]:
        starts, ends = get_word_offsets(text)
        covered = np.zeros(len(starts), bool)
        for _, first, template, last, dice in passages:
            if not covered[first : last + 1].any():
                covered[first : last + 1] = True
                yield *self.names[template], dice, starts[first], ends[last]


def with_licences(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = 0.9,
    text_column: str = "text",
    output: str = "licences",
) -> DataFrame:
    """Add the array column ``output`` with the licences detected in each text, best match first.

    Each entry has the ``licence``, its ``terms``, the ``dice`` coefficient, and ``start`` and
    ``end`` code point offsets. Matching ignores case, punctuation, layout and ``SPELLINGS``
    variants. Among overlapping passages, the one with the highest shared minus differing bigram
    count is kept, so a full header takes precedence over a notice inside it. Ties are broken by
    passage position, then template order.

    Null and empty texts have no matches, and long texts are not truncated. All rows are preserved,
    including duplicates, and an existing ``output`` column is replaced. No shuffle is required.
    """
    matcher = LicenceMatcher(
        standard_templates() if templates is None else templates, threshold
    )
    scan_udf = make_text_udf(documents.sparkSession, matcher, LICENCE_MATCHES_TYPE)
    return documents.withColumn(output, scan_udf(col(text_column)))
