"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Texts are scanned once, and only fingerprints are shuffled. Fingerprints are deduplicated before the
similarity search, so a million exact duplicates contribute a single row.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    lpad,
    nvl,
    spark_partition_id,
)
from xxhash import xxh64_intdigest

from leaselight.llm.arrays import unpack_bits, pack_bits
from leaselight.llm.documents import document_key, pack_and_join_lookup, unpack_rows
from leaselight.llm.groups import with_groups
from leaselight.llm.pigeonhole import hamming_links
from leaselight.llm.workers import make_text_udf
from leaselight.operators.skew import Lookup, skew_join
from leaselight.sinks.workspace import stage_as_parquet

HASH_SEED = 42

_WHITE_SPACE = re.compile(rb"\s")

# A chunk of this size has fewer than 2**16 words, so its per-bit counts fit in uint16.
_CHUNK_BYTES = 120_000


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text, one chunk at a time, to bound memory usage."""
    words, start, is_short = [], 0, True
    while start < len(text):
        boundary = _WHITE_SPACE.search(text, start + _CHUNK_BYTES)
        end = boundary.end() if boundary else len(text)
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:end].lower().split()
        )
        if len(words) >= shingle_words:
            is_short = False
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
        start = end
    if is_short and words:
        yield iter([b" ".join(words)])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros((len(texts), 64), np.int64)
    n_shingles = np.zeros((len(texts), 1), np.int64)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        for shingles in _iter_shingle_chunks(text, shingle_words):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
            )
            bit_counts[row] += unpack_bits(hashes).sum(axis=0, dtype=np.uint16)
            n_shingles[row] += len(hashes)
    return pack_bits(2 * bit_counts > n_shingles).view(np.int64)


def _assign_duplicate_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``document`` key, fingerprint (``node``), group ``leader`` and size."""
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "Shingles need at least one word, and the distance must be from 0 to 31"
        )
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprint = make_text_udf(documents.sparkSession, fingerprint_fn, pa.int64())(
        col(text_column)
    )
    key = document_key(id_column, text_column)
    doc_fingerprints = stage_as_parquet(
        documents.select(key.alias("document"), fingerprint.alias("node"))
    )
    nodes = stage_as_parquet(
        doc_fingerprints.groupBy("node").agg(
            F.min("document").alias("first"), count("*").alias("weight")
        )
    )
    groups = with_groups(nodes, hamming_links(nodes, max_distance))
    duplicate_groups = groups.filter("group_size > 1").select(
        "node", "leader", "group_size"
    )
    return skew_join(
        doc_fingerprints, duplicate_groups, ["node"], spark_partition_id(), how="left"
    ).withColumns(
        {
            "leader": coalesce("leader", "document"),
            "group_size": nvl("group_size", lit(1)),
        }
    )


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, hexadecimal ``fingerprint``, ``component_id`` and ``group_size``.

    Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set
    in the XXH64 hash of more than half the shingles, counting duplicates. Fingerprints within
    Hamming distance ``max_distance`` are linked, and each connected component takes its lowest id.

    A text shorter than a shingle is treated as one shingle. Null and blank texts have fingerprint
    0, which is matched like any other. Every row is returned and counted, including duplicates and
    rows with a null id; a group with only null ids has a null id. Other columns are ignored.
    """
    return _assign_duplicate_groups(
        documents, shingle_words, max_distance, id_column, text_column
    ).select(
        col("document.id").alias(id_column),
        lpad(lower(F.hex("node")), 16, "0").alias("fingerprint"),
        col("leader.id").alias("component_id"),
        "group_size",
    )


def remove_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` group, preserving all columns.

    The row with the lowest id is kept, with nulls last. Ties are broken by text hash, then
    arbitrarily. Texts are shuffled only if the list of dropped documents is too large to broadcast.
    """
    duplicate_keys = (
        _assign_duplicate_groups(
            documents, shingle_words, max_distance, id_column, text_column
        )
        .filter("group_size > 1")
        .groupBy("document", (col("document") == col("leader")).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    lookup = Lookup(duplicate_keys.drop("count"), ["document"])
    joined = pack_and_join_lookup(
        documents, document_key(id_column, text_column), lookup
    )
    deduplicated = joined.filter("leads IS NULL")
    if not lookup.table.filter("leads").isEmpty():
        deduplicated = deduplicated.unionByName(
            joined.filter("leads").dropDuplicates(["document"])
        )
    return unpack_rows(deduplicated)
