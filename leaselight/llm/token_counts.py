"""Count byte-level BPE tokens without encoding most of the text.

A byte-level BPE tokenizer splits text into pre-tokens and merges only within them, so a text's
token count is the sum over its pre-tokens, most of which are a few common words. Each task looks
them up in a broadcast hash table of frequent pre-tokens, then in the worker's cache, and calls the
tokenizer only on a miss.

The table is built in a first pass over all texts. Each task keeps a fixed-size Misra-Gries summary
(Agarwal et al., "Mergeable Summaries", 2012), and only those summaries are shuffled and merged.
"""

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from tokenizers import Tokenizer

from leaselight.llm.arrays import batch_by_size
from leaselight.llm.words import mixed
from leaselight.llm.workers import (
    prepare_workers,
    sanitize_utf8,
    iter_text_slices,
    make_text_udf,
)

# The table has 2**19 slots of 17 bytes (9 MB), regardless of corpus size.
TABLE_BITS = 19
KEY_BYTES = 15

# Maximum number of pre-tokens in a summary and in the table. This only affects performance:
# misses fall back to the tokenizer, so the counts do not depend on it.
TABLE_ENTRIES = 1 << 17

# The size above which a worker's cache is cleared, and the maximum length of a cached pre-token.
CACHE_ENTRIES = 400_000
MAX_CACHED_CHARACTERS = 48

# A plain word is one pre-token. The vocabulary stores its letters as is, and its space as Ġ.
_PLAIN_WORD = re.compile(" ?[A-Za-z]+")
_SPACE_SYMBOL = "Ġ"

_ENCODE_BATCH_SIZE = 1 << 16
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Character class flags for each byte. Only ASCII is classified, so that split points do not depend
# on the Unicode version. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_BLANK = 1
_STARTS_INK = 2
_ALPHANUMERIC = 4
_PUNCTUATION = 8
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _BLANK
_BYTE_CLASSES[0x21:0x7F] = _STARTS_INK | _PUNCTUATION
_BYTE_CLASSES[[byte for byte in range(128) if chr(byte).isalnum()]] = (
    _STARTS_INK | _ALPHANUMERIC
)
_BYTE_CLASSES[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _STARTS_INK


class PreTokens:
    """Texts split into pieces wherever the tokenizer is guaranteed to split, regardless of context.

    In prose, each piece is one pre-token. Where a boundary is ambiguous, such as after an
    apostrophe, a piece holds several, and the tokenizer splits them when it encodes the piece.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        offsets = offsets - offsets[0]
        classes = _BYTE_CLASSES[content]
        current_class = classes[:-1]
        next_class = classes[1:]
        is_last_whitespace = (current_class == _BLANK) & (next_class & _STARTS_INK > 0)
        is_last_whitespace[offsets[(offsets > 0) & (offsets < len(content))] - 1] = (
            False
        )

        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[:-2] |= is_last_whitespace
        is_boundary[1:-1] |= is_last_whitespace & (content[:-1] != ord(" "))
        is_boundary[1:-1] |= (current_class >= _ALPHANUMERIC) & (next_class == _BLANK)
        is_boundary[1:-1] |= (current_class & _ALPHANUMERIC > 0) & (
            next_class >= _PUNCTUATION
        )
        self.edges = np.flatnonzero(is_boundary)
        self.bounds = np.searchsorted(self.edges, offsets)
        self.content = np.concatenate([content, np.zeros(16, np.uint8)])

    def strings(self) -> pa.Array:
        buffers = pa.py_buffer(self.edges), pa.py_buffer(self.content)
        return pa.LargeStringArray.from_buffers(len(self.edges) - 1, *buffers)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Pack each piece's first 15 bytes and its length (capped at 16) into two uint64 values."""
        starts = self.edges[:-1]
        sizes = np.diff(self.edges).clip(max=KEY_BYTES + 1)
        uint64_view = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=1)
        low = uint64_view[starts] & _LOW_BYTE_MASKS[sizes.clip(max=8)]
        high = uint64_view[starts + 8] & _LOW_BYTE_MASKS[(sizes - 8).clip(0, 7)]
        return low, high | (sizes.view(np.uint64) << np.uint64(56))


class LengthTable:
    """Hash table of token counts for short pre-tokens. Slots store full keys, so hits are exact."""

    def __init__(self, low: np.ndarray, high: np.ndarray, lengths: np.ndarray):
        """Build from pre-tokens in descending frequency order, keeping the first on a collision."""
        self.low, self.high = np.zeros((2, 1 << TABLE_BITS), np.uint64)
        self.lengths = np.zeros(1 << TABLE_BITS, np.uint8)
        slots, first_indices = np.unique(self._slots(low, high), return_index=True)
        self.low[slots], self.high[slots] = low[first_indices], high[first_indices]
        self.lengths[slots] = lengths[first_indices]

    @staticmethod
    def _slots(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (mixed(low + high * np.uint64(31)) >> np.uint64(64 - TABLE_BITS)).view(
            np.int64
        )

    def get(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or 0 on a miss."""
        slots = self._slots(low, high)
        hits = (self.low[slots] == low) & (self.high[slots] == high)
        return (self.lengths[slots] * hits).astype(np.int64)


class CachingEncoder:
    """Tokenizer wrapper that caches the token counts of recently encoded pre-tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache: dict[str, int] = {}

    def _encoded_lengths(self, pieces: list[str]) -> np.ndarray:
        """Count each piece's tokens. Plain words need no splitting, so they go directly to BPE."""
        tokenize = self.tokenizer.model.tokenize
        plain_lengths = (
            (
                len(tokenize(piece.replace(" ", _SPACE_SYMBOL)))
                if _PLAIN_WORD.fullmatch(piece)
                else 0
            )
            for piece in pieces
        )
        lengths = np.fromiter(plain_lengths, np.int64)
        indices = np.flatnonzero(lengths == 0)
        remaining = [pieces[index] for index in indices.tolist()]
        for batch in batch_by_size(
            np.fromiter(map(len, remaining), np.int64), _ENCODE_BATCH_SIZE
        ):
            encoding = self.tokenizer.encode(
                remaining[batch], is_pretokenized=True, add_special_tokens=False
            )
            lengths[indices[batch]] = np.bincount(
                encoding.word_ids, minlength=batch.stop - batch.start
            )
        return lengths

    def lengths(self, pieces: list[str]) -> np.ndarray:
        lengths = np.array([self.cache.get(piece, 0) for piece in pieces], np.int64)
        miss_indices = np.flatnonzero(lengths == 0)
        uncached = [pieces[index] for index in miss_indices.tolist()]
        lengths[miss_indices] = self._encoded_lengths(uncached)
        if len(self.cache) > CACHE_ENTRIES:
            self.cache.clear()
        new_entries = zip(uncached, lengths[miss_indices].tolist())
        self.cache.update(
            entry for entry in new_entries if len(entry[0]) <= MAX_CACHED_CHARACTERS
        )
        return lengths


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    """Return this Python worker's encoder, which is reused across tasks."""
    return CachingEncoder(definition)


def _to_string_list(strings: pa.Array) -> list[str]:
    """Convert to a list like ``to_pylist``, but without creating an Arrow scalar per string."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def _sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


@dataclass(frozen=True)
class _TokenCounter:
    definition: str
    added_tokens: str
    table: LengthTable

    def __call__(self, texts: pa.Array) -> np.ndarray:
        if not self.added_tokens:
            return self._ordinary(texts)
        parts = pc.split_pattern_regex(texts, self.added_tokens)
        return (
            _sum_segments(self._ordinary(parts.flatten()) + 1, parts.offsets.to_numpy())
            - 1
        )

    def _ordinary(self, texts: pa.Array) -> np.ndarray:
        pieces = PreTokens(texts)
        lengths = self.table.get(*pieces.keys())
        miss_indices = np.flatnonzero(lengths == 0)
        misses = pieces.strings().take(miss_indices).dictionary_encode()
        distinct_lengths = _get_worker_encoder(self.definition).lengths(
            _to_string_list(misses.dictionary)
        )
        lengths[miss_indices] = distinct_lengths[misses.indices.to_numpy()]
        return _sum_segments(lengths, pieces.bounds)


def _build_added_tokens_pattern(config: dict) -> str:
    """Build a regex that matches the added tokens. Raise ValueError for unsupported tokenizers."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "Tokens can be counted only for a plain byte-level BPE tokenizer"
        )
    longest_first = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return "|".join(rf"\Q{content}\E" for content in longest_first)


def _merge_summaries(summaries: list[pa.Table], max_entries: int) -> pa.Table:
    """Sum the counts, then decrement them all until at most ``max_entries`` remain positive."""
    groups = pa.concat_tables(summaries).group_by("piece", use_threads=False)
    totals = groups.aggregate([("count", "sum")])
    counts = totals["count_sum"].to_numpy()
    if len(counts) > max_entries:
        counts = counts - np.partition(counts, -max_entries - 1)[-max_entries - 1]
    return pa.table({"piece": totals["piece"], "count": counts}).filter(
        pa.array(counts > 0)
    )


def _summarize_heavy_hitters(
    batches: Iterable[pa.RecordBatch], max_entries: int
) -> Iterator[pa.RecordBatch]:
    """Yield a Misra-Gries summary of the frequent short pre-tokens.

    For n pre-tokens, each count is underestimated by at most n / (max_entries + 1).
    """
    summaries = []
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            pieces, counts = PreTokens(texts).strings().value_counts().flatten()
            slice_counts = pa.table(
                {"piece": pieces.cast(batch["text"].type), "count": counts}
            )
            summaries.append(
                slice_counts.filter(pc.less_equal(pc.binary_length(pieces), KEY_BYTES))
            )
            if sum(map(len, summaries)) > 4 * max_entries:
                summaries = [_merge_summaries(summaries, max_entries)]
    if summaries:
        yield from _merge_summaries(summaries, max_entries).to_batches()


def _build_length_table(
    texts: DataFrame, definition: str, max_entries: int
) -> LengthTable:
    prepare_workers(texts.sparkSession)
    summaries = texts.mapInArrow(
        lambda batches: _summarize_heavy_hitters(batches, max_entries),
        "piece string, count long",
    )
    totals = summaries.groupBy("piece").agg(F.sum("count").alias("count"))
    most_frequent = totals.orderBy(desc("count"), "piece").limit(max_entries).toArrow()
    pieces = PreTokens(pa.array(["", *most_frequent["piece"].to_pylist()]))
    lengths = CachingEncoder(definition).lengths(_to_string_list(pieces.strings()))
    return LengthTable(*pieces.keys(), lengths)


def with_token_counts(
    documents: DataFrame,
    tokenizer_file: str | Path,
    text_column: str = "text",
    output: str = "n_tokens",
    table_entries: int = TABLE_ENTRIES,
) -> DataFrame:
    """Add the column ``output`` with the number of tokens in each text.

    No BOS or EOS tokens are added, nothing is truncated, and a special token in the text counts as
    one token. Null or empty texts have a count of 0. All rows are preserved, including duplicates,
    and an existing ``output`` column is replaced.

    Args:
        tokenizer_file: A byte-level BPE tokenizer in the ``tokenizers`` JSON format. The file is
            only needed on the driver.
        table_entries: Maximum number of frequent pre-tokens in the lookup table. Finding them
            takes an extra pass over the documents.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    added_tokens_pattern = _build_added_tokens_pattern(json.loads(definition))
    texts = documents.select(sanitize_utf8(col(text_column)).alias("text"))
    table = _build_length_table(texts, definition, table_entries)
    counter = _TokenCounter(definition, added_tokens_pattern, table)
    count_tokens = make_text_udf(documents.sparkSession, counter, pa.int64())
    return documents.withColumn(output, count_tokens(col(text_column)))
