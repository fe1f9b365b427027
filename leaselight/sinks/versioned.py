"""Versioned tables with atomic commits, so readers never see a partial write.

Each write goes to a new folder, ``version=<number>/write=<label>.<attempt>``, and is committed
once Spark creates its ``_SUCCESS`` marker. The label identifies the write's input and acts as an
idempotency key for detecting repeated loads and replayed batches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, desc, lit, row_number, struct

from leaselight.functions.dates import in_date_range
from leaselight.partitioning import (
    PartitionSizes,
    partition_code,
    spread,
    task_count_for_table,
)
from leaselight.sinks import files
from leaselight.sinks.table import Table

_LABEL_PATTERN = r"[\w-]+"
_SUCCESS_PATH_PATTERN = re.compile(
    rf"(.*/version=(\d+)/write=({_LABEL_PATTERN})\.\w+)/_SUCCESS"
)
_COMPACTED_LABEL = "compacted"

# Number of versions that can accumulate before compaction. This bounds the folders per read and
# amortises the cost of rewriting the table over that many small writes.
COMPACT_AFTER = 500


@dataclass(frozen=True, order=True)
class Version:
    number: int
    label: str
    folder: str


@dataclass(frozen=True)
class VersionedTable(Table):
    """A series of committed versions. Subclasses define how they combine into the current state."""

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = files.glob_paths(
            self.spark, f"{self.path}/version=*/write=*/_SUCCESS"
        )
        parts = (_SUCCESS_PATH_PATTERN.fullmatch(marker).groups() for marker in markers)
        return sorted(
            Version(int(number), label, folder) for folder, number, label in parts
        )

    def labels(self) -> list[str]:
        """Return the labels of all committed writes except compactions, oldest first."""
        return [
            version.label
            for version in self.versions()
            if version.label != _COMPACTED_LABEL
        ]

    def has(self, label: str) -> bool:
        return label in self.labels()

    def _live_folders(self) -> list[str]:
        """Return the folders of the latest compacted version and all later versions."""
        versions = self.versions()
        base_number = max(
            (v.number for v in versions if v.label == _COMPACTED_LABEL), default=0
        )
        return [version.folder for version in versions if version.number >= base_number]

    def _periods(self, version: Version) -> dict[date, str]:
        """Map each partition date to its folder for a date-partitioned version."""
        folders = files.glob_paths(
            self.spark, f"{version.folder}/{self.partition_by}=*"
        )
        return {
            date.fromisoformat(folder.rpartition("=")[2]): folder for folder in folders
        }

    def _publish(self, df: DataFrame, label: str, *extra_columns: str) -> None:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"Label {label!r} may hold only letters, digits, '-' and '_'"
            )
        next_number = (
            max((version.number for version in self.versions()), default=0) + 1
        )
        writer = self._writer(df, *extra_columns)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            f"{self.path}/version={next_number}/write={label}.{uuid4().hex[:8]}"
        )


class SnapshotTable(VersionedTable):
    """A table in which each version is a full snapshot that replaces the previous one."""

    def read(self) -> DataFrame:
        return self._load([version.folder for version in self.versions()[-1:]])

    def read_version(self, version: Version) -> DataFrame:
        return self._load([version.folder])

    def replace(self, df: DataFrame, label: str) -> None:
        self._publish(df, label)


class MonthlyTable(VersionedTable):
    """A month-partitioned table. Each version overwrites a range of months, even if it is empty."""

    def read(self) -> DataFrame:
        folders, overwritten_ranges = [], []
        for version in reversed(self.versions()):
            for month, folder in self._periods(version).items():
                if not any(
                    first <= month <= last for first, last in overwritten_ranges
                ):
                    folders.append(folder)
            overwritten_ranges.append(
                [date.fromisoformat(bound) for bound in version.label.split("_")[-2:]]
            )
        return self._load(folders)

    def replace_months(
        self, df: DataFrame, first_month: date, last_month: date, build: str
    ) -> None:
        """Overwrite the partitions from ``first_month`` to ``last_month`` inclusive with ``df``."""
        in_range = in_date_range(self.partition_by, first_month, last_month)
        self._publish(df.filter(in_range), f"{build}_{first_month}_{last_month}")

    def times_replaced(self, first_month: date, last_month: date, build: str) -> int:
        return self.labels().count(f"{build}_{first_month}_{last_month}")


class UpsertTable(VersionedTable):
    """A merge-on-read table. Versions store only changed rows; reads return the latest per key.

    The cost of a merge therefore scales with the changes rather than the table size. Filters and
    semi-joins on the key or partition column are pushed down before versions are reconciled.
    """

    def read(self) -> DataFrame:
        folders = self._live_folders()
        df = self._load(folders[:1], is_deleted="boolean")
        if len(folders) > 1:
            merge_keys = list(dict.fromkeys((*self.key, *self._partitioning)))
            changes_df = self._load(folders[1:], is_deleted="boolean", version="int")
            version_window = Window.partitionBy(*merge_keys).orderBy(desc("version"))
            latest_df = changes_df.withColumn(
                "age", row_number().over(version_window)
            ).filter("age = 1")
            # The base version is not shuffled while the changes are under the broadcast threshold.
            unchanged_df = df.join(changes_df, merge_keys, "left_anti")
            df = unchanged_df.unionByName(latest_df.drop("version", "age"))
        return df.filter("NOT is_deleted").selectExpr(*self.columns)

    def merge(self, changes_df: DataFrame, label: str) -> None:
        """Upsert one row per key, or delete it where ``is_deleted`` is true.

        Does nothing if the label is already committed.
        """
        if self.has(label):
            return
        if "is_deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("is_deleted", lit(False))
        self._publish(changes_df, label, "is_deleted")
        if len(self._live_folders()) > COMPACT_AFTER:
            snapshot_df = self.read().withColumn("is_deleted", lit(False))
            self.in_tasks(None)._publish(snapshot_df, _COMPACTED_LABEL, "is_deleted")

    def revise(self, existing_df: DataFrame, wanted: DataFrame, label: str) -> None:
        """Diff ``wanted`` against ``existing_df`` and merge the resulting upserts and deletes."""
        if not self.versions():
            self.merge(wanted, label)
            return
        value_struct = struct(*(name for name in self.columns if name not in self.key))
        old_df = spread(
            existing_df.select(*self.key, value_struct.alias("old")),
            self.tasks,
            *self.key,
        )
        changes_df = (
            spread(
                wanted.select(*self.key, value_struct.alias("new")),
                self.tasks,
                *self.key,
            )
            .join(old_df, list(self.key), "full")
            .filter("new IS DISTINCT FROM old")
            .withColumn("values", coalesce("new", "old"))
            .selectExpr(*self.key, "values.*", "new IS NULL AS is_deleted")
        )
        self.merge(changes_df, label)


class Journal(VersionedTable):
    """A deduplicated log of a stream. Each version stores the new records from one batch.

    Partitions are calendar periods. Duplicates fall in the same partition however late they
    arrive, so a batch is deduplicated only against the partitions it touches.
    """

    def read(self) -> DataFrame:
        return self._load(self._live_folders())

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch and return the records not already in the journal.

        For a small batch, a semi-join on its keys filters the journal as it is scanned.
        """
        incoming_df = spread(batch_df.select(*self.columns), self.tasks, *self.key)
        deduplicated_df = incoming_df.dropDuplicates(list(self.key))
        if not self.versions():
            return deduplicated_df
        partition_expr = partition_code(*self._partitioning)
        affected_partitions = self.sizes
        if affected_partitions is None:
            affected_partitions = [
                row[0] for row in batch_df.select(partition_expr).distinct().collect()
            ]
        partition_codes = (
            ", ".join(f"{code}L" for code in affected_partitions) or "NULL"
        )
        existing_df = (
            self.read()
            .withColumn("place", partition_expr)
            .filter(f"place IN ({partition_codes})")
        )
        # A large batch's keys cannot be broadcast, so rescanning it for a semi-join would not help.
        if self.tasks is None:
            existing_df = existing_df.join(
                incoming_df.select(*self.key).distinct(), list(self.key), "left_semi"
            )
        return deduplicated_df.join(existing_df, list(self.key), "left_anti")

    def append(self, df: DataFrame, label: str) -> None:
        """Append records known to be new. Does nothing if the label is already committed."""
        if not self.has(label):
            self._publish(df, label)
            if len(self._live_folders()) > COMPACT_AFTER:
                self.in_tasks(None)._publish(self.read(), _COMPACTED_LABEL)

    def admit(
        self, batch_df: DataFrame, label: str, sizes: PartitionSizes | None = None
    ) -> DataFrame:
        """Append and return the batch's new records. A replay returns the same records.

        Passing ``sizes`` avoids the scans needed to size the batch. It must include every
        partition the batch touches.
        """
        if not self.has(label):
            journal = self.in_tasks(task_count_for_table(batch_df, sizes), sizes)
            journal.append(journal.unseen(batch_df), label)
        return self.admitted(label)

    def admitted(self, label: str) -> DataFrame:
        return self._load([self._version(label).folder])

    def periods_in(self, label: str) -> list[date]:
        """Return the partition dates that a committed batch added records to."""
        return list(self._periods(self._version(label)))

    def partitions_in(self, label: str) -> list[list[str]]:
        """Return a committed batch's period and bucket values from its paths, oldest first."""
        folder = self._version(label).folder
        pattern = "/".join(f"{name}=*" for name in self._partitioning)
        partition_paths = files.glob_paths(self.spark, f"{folder}/{pattern}")
        return sorted(
            re.findall("=([^/]+)", path.removeprefix(folder))
            for path in partition_paths
        )

    def _version(self, label: str) -> Version:
        return next(version for version in self.versions() if version.label == label)
