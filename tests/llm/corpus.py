"""Synthetic corpus builders and reference implementations shared across tests."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ne su ta ri po vel dan gor hu bix we".split()


def generate_text(
    seed: Hashable, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(
    text: str, positions: Iterable[int], replacement: str = "changed"
) -> str:
    words = text.split()
    for position in positions:
        words[position] = replacement
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def collect_in_id_order(df: DataFrame, column: str) -> list:
    table = df.select("doc_id", column).toArrow().sort_by("doc_id")
    return table[column].to_pylist()


def find_component_roots(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the minimum node ID in each node's connected component, using union-find."""
    parent = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return [find_root(node) for node in range(n_nodes)]
