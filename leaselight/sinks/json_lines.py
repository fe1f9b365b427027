"""JSON Lines sink of raw payloads, for consumers that do not accept extra fields."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from leaselight.sinks import files
from leaselight.sinks.append_only import AppendOnlyTable


@dataclass(frozen=True)
class JsonLines(AppendOnlyTable):
    """A keyless table with one ``payload`` per line. Identical lines may be distinct records."""

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, by_date: str | None = None
    ) -> "JsonLines":
        """Return the table at ``path``, optionally partitioned by the date column ``by_date``."""
        columns = {"payload": "string"} | ({by_date: "date"} if by_date else {})
        return cls(
            spark, path, columns, key=(), partition_by=by_date, file_format="text"
        )

    def read(self) -> DataFrame:
        # With no partition folders to infer the date from, Spark would treat it as a data column.
        if self.partition_by and not files.glob_paths(self.spark, f"{self.path}/*=*"):
            return self._load([])
        return super().read()

    def complete(
        self, expected_df: DataFrame, partition_filter: Column | None = None
    ) -> None:
        """Append the rows of ``expected_df`` missing from the table, preserving duplicates.

        If ``partition_filter`` is given, only matching partitions are checked for existing rows.
        """
        missing_df = expected_df.select(*self.columns)
        if files.exists(self.spark, self.path):
            existing_df = (
                self.read()
                if partition_filter is None
                else self.read().filter(partition_filter)
            )
            missing_df = missing_df.exceptAll(existing_df)
        self._append(missing_df)
