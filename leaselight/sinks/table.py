"""Base class for output tables, defined by a path, a schema and a primary key."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from leaselight.partitioning import PartitionSizes, repartition_by_size
from leaselight.sources.schemas import to_ddl


@dataclass(frozen=True)
class Table:
    """An output table.

    Attributes:
        path: Root folder of the table.
        columns: Column names and types, including the partition column.
        key: Primary key columns. They are never null.
        partition_by: Partition column. Its value is the same for all rows with the same key.
        file_format: Any file format that Spark can write and read.
        bucket_by: A second partition column, which divides the keys into buckets.
        is_scattered: Whether even a small write can produce thousands of files, and so should be
            distributed across all tasks.
        tasks: Number of tasks for a write that is known to be large.
        sizes: Per-partition sizes of that write. Without them, Spark evaluates the input an extra
            time to sample the range boundaries.
        spread_by: Column used to distribute a partition across those tasks. Defaults to the key.
        derive: Transform that adds derived columns. It runs after repartitioning, so those columns
            are computed only once and are not shuffled.
    """

    spark: SparkSession
    path: str
    columns: dict[str, str]
    key: tuple[str, ...]
    partition_by: str | None = None
    file_format: str = "parquet"
    bucket_by: str | None = None
    is_scattered: bool = False
    tasks: int | None = None
    sizes: PartitionSizes | None = None
    spread_by: str | None = None
    derive: Callable[[DataFrame], DataFrame] | None = None

    def in_tasks(
        self, num_tasks: int | None, sizes: PartitionSizes | None = None
    ) -> Self:
        """Return a copy of this table with the given write parallelism and partition sizes."""
        return replace(self, tasks=num_tasks, sizes=sizes)

    @property
    def _partitioning(self) -> list[str]:
        return [name for name in (self.partition_by, self.bucket_by) if name]

    def _load(self, folders: list[str], **extra_columns: str) -> DataFrame:
        """Read the given table folders, or return an empty DataFrame if there are none."""
        columns = self.columns | extra_columns
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        reader = self.spark.read.format(self.file_format).schema(to_ddl(columns))
        return reader.option("basePath", self.path).load(folders).selectExpr(*columns)

    def _writer(self, df: DataFrame, *extra_columns: str) -> DataFrameWriter:
        """Build a writer that produces few, evenly sized files and splits skewed partitions."""
        column_names = [*self.columns, *extra_columns]
        input_df = df if self.derive else df.selectExpr(*column_names)
        # Partitioned writes sort within each task, so the rows per task must stay bounded.
        if self.tasks and self.sizes:
            keys = [self.spread_by] if self.spread_by else self.key
            repartitioned_df = repartition_by_size(
                input_df, self.tasks, self._partitioning, self.sizes, *keys
            )
        elif self.is_scattered or (self.tasks and self._partitioning):
            num_tasks = max(self.tasks or 1, self.spark.sparkContext.defaultParallelism)
            repartitioned_df = input_df.repartitionByRange(
                num_tasks, *self._partitioning, *self.key
            )
        else:
            repartitioned_df = input_df.hint("rebalance", *self._partitioning)
        if self.derive:
            repartitioned_df = self.derive(repartitioned_df).selectExpr(*column_names)
        return repartitioned_df.write.format(self.file_format).partitionBy(
            *self._partitioning
        )
