"""Size shuffles by row count, so that larger inputs produce more tasks rather than larger ones.

By default, Spark creates at most the configured number of shuffle partitions and coalesces them by
compressed size. Payments are narrow and compress well, so one task would hash or sort millions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, lit, pmod, xxhash64

# Target number of input rows per task.
TASK_ROWS = 300_000

# Cap on the task count, since a shuffle has one block per pair of map and reduce tasks. A higher
# ``spark.sql.shuffle.partitions`` raises the cap.
MOST_TASKS = 4_000

# Estimated row count of each table partition, keyed by ``partition_code``.
PartitionSizes = Mapping[int, int]


def partition_code(*partition_columns: str) -> Column:
    """Hash the values of a table's partition columns into a single number."""
    return xxhash64(*partition_columns)


def task_count(spark: SparkSession, rows: int) -> int | None:
    """Return the number of tasks for a row count, or ``None`` if the session defaults suffice."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = min(ceil(rows / TASK_ROWS), max(MOST_TASKS, shuffle_partitions))
    return (
        tasks
        if tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def task_count_for_table(
    rows: DataFrame, sizes: PartitionSizes | None = None
) -> int | None:
    """Return the ``task_count`` for a table.

    Counts the rows unless ``sizes`` is given. The count is cheap for a plain Parquet scan.
    """
    return task_count(
        rows.sparkSession, rows.count() if sizes is None else sum(sizes.values())
    )


def spread(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if ``tasks`` is set, replacing a downstream shuffle on those keys."""
    return rows if tasks is None else rows.repartition(tasks, *keys)


def repartition_by_size(
    rows: DataFrame,
    tasks: int,
    partition_columns: Sequence[str],
    sizes: PartitionSizes,
    *keys: str,
) -> DataFrame:
    """Distribute rows evenly across ``tasks``, using as few tasks per table partition as possible.

    Each table partition gets a contiguous range of positions, and a hash of ``keys`` places a row
    within it. The positions are split evenly across tasks. Range partitioning is similar, but
    computes the input twice to sample boundaries. Wrong or missing sizes only affect task balance.
    """
    end_offsets = accumulate(sizes.values())
    values = (
        f"({code}L, {sizes[code]}L, {end}L)"
        for code, end in zip(sizes, end_offsets, strict=True)
    )
    spans = rows.sparkSession.sql(
        f"VALUES {', '.join(values)} AS spans(code, size, stop)"
    )
    total_rows = sum(sizes.values())
    row_hash = xxhash64(*keys)
    position = coalesce(
        spans.stop - 1 - pmod(row_hash, spans.size), pmod(row_hash, lit(total_rows))
    )
    return (
        rows.join(
            broadcast(spans), partition_code(*partition_columns) == spans.code, "left"
        )
        .select(
            rows["*"],
            (position / ceil(total_rows / tasks)).cast("int").alias("task_id"),
        )
        .repartitionById(tasks, "task_id")
        .drop("task_id")
    )
