"""Append-only table with idempotent writes: each key is inserted at most once."""

from __future__ import annotations

import secrets
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from leaselight.sinks import files
from leaselight.sinks.table import Table


@dataclass(frozen=True)
class AppendOnlyTable(Table):
    """A plain, optionally partitioned folder of files that any Spark reader can load."""

    def read(self) -> DataFrame:
        return self._load([self.path] if files.exists(self.spark, self.path) else [])

    def section(self, column: str, value: str) -> AppendOnlyTable:
        """Return the ``column=value`` partition as a table that can have its own writer."""
        remaining_columns = {
            name: dtype for name, dtype in self.columns.items() if name != column
        }
        return replace(
            self, path=f"{self.path}/{column}={value}", columns=remaining_columns
        )

    def append_new(self, df: DataFrame, partition_filter: Column | None = None) -> None:
        """Append the rows whose key is not already in the table.

        An interrupted write leaves only complete files visible, so a retry adds exactly the
        missing rows.

        Args:
            df: Incoming rows, unique by key.
            partition_filter: A predicate on the partition column that all incoming rows satisfy.
                Only matching partitions are scanned for existing keys.
        """
        if files.exists(self.spark, self.path):
            existing_df = (
                self.read()
                if partition_filter is None
                else self.read().filter(partition_filter)
            )
            df = df.join(existing_df.select(*self.key), list(self.key), "left_anti")
        self._append(df)

    def _append(self, df: DataFrame) -> None:
        # With the default attempt ID, the commit would also publish task files that a killed
        # application left in the temporary folder, duplicating their rows.
        attempt_id = secrets.randbelow(2**31 - 1) + 1
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.mode("append").save(self.path)
