"""Line-level deduplication of cross-document boilerplate, such as menus, footers and notices.

Only line hashes are shuffled. They are range-partitioned and sorted by document and position, so
one streaming pass finds each line's first occurrence, both globally and per document. The result
is a sparse keep bitmap per document, which is applied where the text is read.
Implemented entirely with DataFrame operations.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    bit_count,
    bit_get,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    lower,
    map_keys,
    map_values,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from leaselight.llm.documents import document_key, pack_and_join_lookup, unpack_rows
from leaselight.operators.skew import CROWDED_KEYS, Lookup
from leaselight.sinks.workspace import checkpoint_dataframe, stage_as_parquet

# Lines with more occurrences than this are salted across range partitions to avoid skew.
HOT_LINE_THRESHOLD = 1_000

# Lines are keyed by a 128-bit hash, so collisions are negligible even at a trillion lines.
_LINE_KEY = ["high", "low"]


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _extract_line_occurrences(
    documents: DataFrame, id_column: str, text_column: str, min_length: int
) -> DataFrame:
    lines = documents.select(
        document_key(id_column, text_column).alias("document"),
        col(text_column).alias("text"),
    ).select(
        "document", posexplode(_split_lines(col("text"))).alias("position", "line")
    )
    line = col("line")
    # lower() is much faster than translate() and is equivalent for pure ASCII.
    normalized_line = when(length(line) == octet_length(line), lower(line)).otherwise(
        translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        lines.withColumn("line", btrim(line, lit(string.whitespace)))
        .filter(length(line) >= min_length)
        .withColumn("key", normalized_line)
        .selectExpr(
            "xxhash64(key) AS high", "xxhash64(1, key) AS low", "document", "position"
        )
    )


def _aggregate_hot_lines(occurrences: DataFrame, crowded_lines: int) -> DataFrame:
    """Aggregate stats for the most frequent lines in stages, up to ``CROWDED_KEYS`` rows."""
    counts = occurrences.groupBy("high").count().filter(col("count") > crowded_lines)
    hot_keys = counts.orderBy(desc("count"), "high").limit(CROWDED_KEYS)
    return checkpoint_dataframe(
        occurrences.join(broadcast(hot_keys), "high", "left_semi")
        .groupBy(*_LINE_KEY)
        .agg(
            count_distinct("document").alias("crowd_documents"),
            F.min(struct("document", "position")).alias("crowd_first"),
        )
    )


def _with_line_stats(occurrences: DataFrame, crowded_lines: int) -> DataFrame:
    """Return each occurrence with its document frequency ``n_documents`` and ``is_first`` flag."""
    hot_line_stats = broadcast(_aggregate_hot_lines(occurrences, crowded_lines))
    # Duplicate rows produce identical occurrences, distinguishable only by source partition id.
    row_hash = F.hash("document", "position", spark_partition_id())
    salt = when(isnotnull("crowd_first"), row_hash)
    line_window = Window.partitionBy(*_LINE_KEY, "spread")
    previous_document = lag("document").over(
        line_window.orderBy("document", "position")
    )
    n_documents = count_if(~col("previous").eqNullSafe(col("document"))).over(
        line_window
    )
    is_first_hot_occurrence = col("crowd_first") == struct("document", "position")
    return (
        occurrences.join(hot_line_stats, _LINE_KEY, "left")
        .withColumn("spread", salt)
        .repartitionByRange(*_LINE_KEY, "spread")
        .sortWithinPartitions(*_LINE_KEY, "spread", "document", "position")
        .withColumn("previous", previous_document)
        .select(
            "document",
            "position",
            coalesce("crowd_documents", n_documents).alias("n_documents"),
            coalesce(is_first_hot_occurrence, isnull("previous")).alias("is_first"),
        )
    )


def build_keep_bitmaps(
    documents: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    min_length: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowded_lines: int = HOT_LINE_THRESHOLD,
) -> DataFrame:
    """Build a ``keep`` bitmap for each ``document`` with at least one line to drop.

    Line ``n`` is kept if bit ``n % 64`` of word ``n // 64`` is set. A bitmap maps indices to 64-bit
    words and omits all-ones words, so its size scales with the number of dropped lines.

    Args:
        min_documents: Drop lines that appear in at least this many documents. Lines are compared
            after trimming ASCII whitespace and lowercasing A-Z.
        keep_first: Keep the first occurrence of each such line, ordered by id and then position.
        min_length: Lines with fewer characters than this are always kept.
    """
    occurrences = stage_as_parquet(
        _extract_line_occurrences(documents, id_column, text_column, min_length)
    )
    dropped_lines = _with_line_stats(occurrences, crowded_lines).filter(
        (col("n_documents") >= min_documents) & ~(col("is_first") & lit(keep_first))
    )
    return (
        dropped_lines.groupBy("document", shiftright("position", 6).alias("word"))
        .agg(expr("~bit_or(shiftleft(1L, position % 64))").alias("bits"))
        .groupBy("document")
        .agg(
            expr(
                "map_from_entries(sort_array(collect_list(struct(word, bits)))) AS keep"
            )
        )
    )


def _filter_lines_by_bitmap(text: Column, bitmap: Column) -> Column:
    """Filter lines by a keep bitmap, converted to an array once because map lookups are linear."""
    word_indices = sequence(lit(0), array_max(map_keys(bitmap)))
    dense_bitmap = transform(word_indices, lambda index: try_element_at(bitmap, index))

    def filter_lines(words: Column) -> Column:
        def should_keep(_: Column, position: Column) -> Column:
            bit = bit_get(get(words, shiftright(position, 6)), position % 64)
            return ~bit.eqNullSafe(0)

        return array_join(F.filter(_split_lines(text), should_keep), "\n")

    return when(bitmap.isNull(), text).otherwise(
        transform(array(dense_bitmap), filter_lines)[0]
    )


def apply_bitmaps(
    documents: DataFrame,
    bitmaps: DataFrame,
    with_counts: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Filter each document's lines by its bitmap, optionally adding ``n_lines`` and ``n_dropped``.

    All rows are preserved; if every line is dropped, the text becomes empty. A null or empty text
    counts as one empty line and is unchanged. Rows with the same id and text count as one document
    and get the same result. Null ids are valid and sort last. Existing count columns are replaced
    when the counts are added. The texts are shuffled only if the bitmaps are too large to
    broadcast.
    """
    join_key = document_key(id_column, text_column)
    text = col("row")[text_column]
    bitmap = col("keep")
    n_dropped = aggregate(
        map_values(bitmap), lit(0), lambda acc, word: acc + bit_count(bitwise_not(word))
    )
    updates = {text_column: _filter_lines_by_bitmap(text, bitmap)}
    if with_counts:
        updates["n_lines"] = size(_split_lines(text)).cast("long")
        updates["n_dropped"] = coalesce(n_dropped, lit(0)).cast("long")
    return unpack_rows(
        pack_and_join_lookup(documents, join_key, Lookup(bitmaps, ["document"])),
        updates,
    )
