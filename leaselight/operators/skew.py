"""Skew-resistant joins, group aggregates and running sums for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from leaselight.functions.columns import ColumnOrName, preceding_frame, cumulative_frame
from leaselight.partitioning import spread
from leaselight.sinks.workspace import checkpoint_dataframe, stage_as_parquet

# Maximum size of a broadcast lookup table.
BROADCAST_BYTES = 64 * 1024 * 1024

# Larger lookups broadcast a Bloom filter of their ids instead, with at most this many 32-byte rows.
# The false positive rate is about 5% at 20 million ids and one third at 50 million.
FILTER_WORDS = 1 << 21

# A key with more than this many rows is a hot key.
CROWDED_ROWS = 10_000

# The hot key list is broadcast, so it is capped at this many of the largest keys. Any other key
# then has at most 1/10,000 of all rows and takes the regular path, which gives the same result.
CROWDED_KEYS = 10_000

# Maximum number of salt buckets per hot key.
MAX_SALT_BUCKETS = 100_000


def _field_size_sql(value: str, kind: DataType) -> str:
    """Return SQL that estimates a value's broadcast size: 8 bytes plus any variable-length data."""
    if isinstance(kind, StringType | BinaryType):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            ["16", *(_field_size_sql(f"{value}.`{f.name}`", f.dataType) for f in kind)]
        )
    if isinstance(kind, ArrayType):
        item_size = _field_size_sql("item", kind.elementType)
        return f"coalesce(aggregate({value}, 24L, (total, item) -> total + {item_size}), 8)"
    if isinstance(kind, MapType):
        keys_size = _field_size_sql(f"map_keys({value})", ArrayType(kind.keyType))
        return f"{keys_size} + {_field_size_sql(f'map_values({value})', ArrayType(kind.valueType))}"
    return "8"


def _fits_broadcast(df: DataFrame, limit: int | None) -> bool:
    row_size = " + ".join(
        ["16", *(_field_size_sql(f"`{f.name}`", f.dataType) for f in df.schema)]
    )
    size_bytes = df.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]
    return size_bytes <= (BROADCAST_BYTES if limit is None else limit)


def with_join_hint(lookup: DataFrame, limit: int | None = None) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast or sort-merge join hint based on its size.

    Up to ``limit`` bytes it is broadcast, so the large side is joined without a shuffle. Above
    that both sides are shuffled, so use ``skew_join`` if the join key may be skewed.
    """
    lookup = checkpoint_dataframe(lookup)
    return broadcast(lookup) if _fits_broadcast(lookup, limit) else lookup.hint("merge")


def _bloom_filter_position(key: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index for an id and the mask of its three bits."""
    hashed = xxhash64(key.cast("long"))
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), pmod(part, lit(64)).cast("int"))
        for part in (shiftright(hashed, shift) for shift in (46, 52, 58))
    )
    return pmod(hashed, lit(FILTER_WORDS)), bit1.bitwiseOR(bit2).bitwiseOR(bit3)


class Lookup:
    """A lookup table, checkpointed and sized once, for joins whose first key is skewed.

    Uses a broadcast join if the table is at most ``limit`` bytes, and a salted join otherwise.
    Salted inner and semi joins prefilter most unmatched rows before the shuffle.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], limit: int | None = None):
        self.table = checkpoint_dataframe(table)
        self.keys = list(keys)
        self.is_small = _fits_broadcast(self.table, limit)

    def thinned(self, df: DataFrame, sparing: Column | None = None) -> DataFrame:
        """Drop most unmatched rows with a Bloom filter, keeping any that satisfy ``sparing``.

        This only reduces the shuffle in a later join, so it is skipped when the table is
        broadcast. It is also skipped for non-integer keys, which may compare equal but hash
        differently.
        """
        key = self.keys[0]
        key_types = (side.select(key).schema[0].dataType for side in (df, self.table))
        if self.is_small or not all(
            isinstance(dtype, IntegralType) for dtype in key_types
        ):
            return df
        word_index, mask = _bloom_filter_position(col(key))
        by_word = self.table.groupBy(word_index.alias("filter_word"))
        bloom = by_word.agg(bit_or(mask).alias("filter_bits"))
        may_match = bloom.filter_bits.bitwiseAND(mask) == mask
        return (
            df.join(broadcast(bloom), word_index == bloom.filter_word, "left")
            .filter(may_match if sparing is None else may_match | sparing)
            .drop(bloom.filter_word, bloom.filter_bits)
        )

    def joined_to(
        self,
        df: DataFrame,
        spread_by: ColumnOrName,
        how: str = "inner",
        tasks: int | None = None,
    ) -> DataFrame:
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        if how in ("inner", "left_semi"):
            df = self.thinned(df)
        return salted_join(
            df, self.table, self.keys, spread_by, CROWDED_ROWS, how, tasks
        )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnOrName,
    limit: int | None = None,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join where ``df`` is skewed on the first join key."""
    return Lookup(lookup, keys, limit).joined_to(df, spread_by, how, tasks)


def _find_hot_keys(
    df: DataFrame, key: str, crowded_rows: int, *extra_aggs: Column
) -> DataFrame:
    """Return the hot keys with their row count as ``size``, using a two-stage aggregation."""
    key_counts = df.groupBy(key).agg(count("*").alias("size"), *extra_aggs)
    hot_keys = key_counts.filter(col("size") > crowded_rows).orderBy(desc("size"), key)
    return hot_keys.limit(CROWDED_KEYS)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnOrName,
    crowded_rows: int = CROWDED_ROWS,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot values of the first join key.

    A hot key's rows are hashed into salt buckets by ``spread_by``, and its lookup rows are
    replicated to each bucket. Other keys have a single bucket, so the lookup barely grows. Null
    keys never match, so their salt is unrestricted.
    """
    key = keys[0]
    num_buckets = coalesce("slices", lit(1))
    buckets_needed = least(
        ceil(col("size") / crowded_rows), lit(MAX_SALT_BUCKETS)
    ).cast("int")
    hot_keys = broadcast(
        _find_hot_keys(df, key, crowded_rows).select(
            key, buckets_needed.alias("slices")
        )
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, key, "left").withColumn("slice_id", salt).drop("slices")
        )

    row_hash = F.hash(spread_by)
    salted = add_salt(
        df, when(isnull(key), row_hash).otherwise(pmod(row_hash, num_buckets))
    )
    replicated = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    salted, replicated = (
        spread(side, tasks, *keys, "slice_id") for side in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), [*keys, "slice_id"], how).drop(
        "slice_id"
    )


def with_group_totals(
    df: DataFrame,
    key: str,
    aggs: dict[str, Column],
    spread_by: str,
    crowded_rows: int = CROWDED_ROWS,
) -> DataFrame:
    """Add per-``key`` aggregates to every row, like a window aggregate but without skew.

    Hot keys are aggregated in two stages and the results broadcast. Their rows are then salted by
    ``spread_by``, so only regular groups are processed in a single task. The key must not be null.
    """
    hot_totals = col("crowd")
    agg_struct = struct(*(agg.alias(name) for name, agg in aggs.items())).alias("crowd")
    hot_keys = broadcast(_find_hot_keys(df, key, crowded_rows, agg_struct).drop("size"))
    window = Window.partitionBy(key, when(hot_totals.isNotNull(), col(spread_by)))
    total_columns = {
        name: when(hot_totals.isNull(), agg.over(window)).otherwise(hot_totals[name])
        for name, agg in aggs.items()
    }
    return df.join(hot_keys, key, "left").withColumns(total_columns).drop("crowd")


def with_running_sums(
    df: DataFrame,
    key: str,
    order: Sequence[ColumnOrName],
    sums: dict[str, Column],
    tasks: int | None = None,
) -> DataFrame:
    """Add running sums per ``key`` without skew. ``order`` must be unique within each key.

    Rows are range-partitioned by key and order, so a hot key spans many partitions. Sums are
    computed within each partition and then offset by the key's total from preceding partitions.
    Staging the rows fixes the sampled range boundaries, so both steps see the same partitions.
    """
    partition_args = (key, *order) if tasks is None else (tasks, key, *order)
    staged = stage_as_parquet(
        df.repartitionByRange(*partition_args).withColumn(
            "range_id", spark_partition_id()
        )
    )
    preceding_ranges = preceding_frame(Window.partitionBy(key).orderBy("range_id"))
    offset_struct = struct(
        *(F.sum(name).over(preceding_ranges).alias(name) for name in sums)
    )
    # Only a range's first key can appear in an earlier range, so this has at most one row per range.
    offsets = broadcast(
        staged.groupBy(key, "range_id")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .withColumn("carry", when(count("*").over(preceding_ranges) > 0, offset_struct))
        .filter("carry IS NOT NULL")
        .select(key, "range_id", "carry")
    )
    local_window = cumulative_frame(Window.partitionBy(key, "range_id").orderBy(*order))
    local_sums = {name: F.sum(value).over(local_window) for name, value in sums.items()}
    global_sums = {name: expr(f"{name} + coalesce(carry.{name}, 0)") for name in sums}
    # Restore one task per range: hash partitioning could put several of a hot key's ranges together.
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = staged.repartitionById(tasks, "range_id")
    summed = partitioned.withColumns(local_sums).join(
        offsets, [key, "range_id"], "left"
    )
    return summed.withColumns(global_sums).drop("range_id", "carry")
