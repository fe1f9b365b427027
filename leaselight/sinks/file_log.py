"""Log of the input files a step has processed, for incremental loads.

Row timestamps do not indicate when a row became visible, so progress is tracked by file to avoid
missing data. Files are identified by path, size and modification time, so a rewritten file is
treated as new.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from leaselight.sinks import files

_SIZE = "_metadata.file_size"
_MODIFIED = "unix_millis(_metadata.file_modification_time)"


class InputFile(NamedTuple):
    path: str
    size: int
    modified: int


def input_files(rows: DataFrame) -> frozenset[InputFile] | None:
    """List a DataFrame's input files without opening them; ``None`` if it is not a file scan."""
    try:
        rows.metadataColumn("_metadata")
    except AnalysisException:
        return None
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in rows.inputFiles()
    ]
    if not paths:
        return frozenset()
    files_df = rows.sparkSession.read.format("binaryFile").load(paths)
    file_metadata = files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime)"
    ).collect()
    return frozenset(InputFile(*row) for row in file_metadata)


@dataclass(frozen=True)
class FileBatch:
    """A table's unprocessed files and their rows. Falsy if there is nothing new.

    Attributes:
        rows: All rows in the new files. May include duplicates of previously processed rows.
        files: The new files. ``None`` if the table is not file-based, in which case all rows are
            treated as new.
    """

    rows: DataFrame
    files: frozenset[InputFile] | None

    def __bool__(self) -> bool:
        return self.files is None or bool(self.files)

    def files_without(self, condition: Column) -> frozenset[InputFile]:
        """Return the new files that have no rows matching the condition."""
        if not self.files:
            return frozenset()
        matched_fingerprints = set(
            self.rows.filter(condition)
            .selectExpr(_SIZE, _MODIFIED)
            .distinct()
            .collect()
        )
        return frozenset(
            file
            for file in self.files
            if (file.size, file.modified) not in matched_fingerprints
        )


@dataclass(frozen=True)
class FileLog:
    """A JSON Lines log with one entry per processed file.

    Its size is comparable to the file index Spark keeps to plan a scan of the table.
    """

    spark: SparkSession
    path: str

    def recorded(self) -> frozenset[InputFile]:
        if not files.exists(self.spark, self.path):
            return frozenset()
        entries = self.spark.read.schema("path string, size long, modified long").json(
            self.path
        )
        return frozenset(InputFile(*row) for row in entries.collect())

    def arrivals(self, *tables: DataFrame) -> list[FileBatch]:
        """Return a batch of unprocessed files for each table. Processed files are not opened."""
        processed_files = self.recorded()
        return [_find_new_files(processed_files, df) for df in tables]

    def record(self, *file_sets: frozenset[InputFile] | None) -> None:
        lines = [
            json.dumps(file._asdict())
            for file_set in file_sets
            for file in sorted(file_set or ())
        ]
        if lines:
            files.create_text(
                self.spark, f"{self.path}/{uuid4().hex}.jsonl", "\n".join(lines)
            )


def _find_new_files(
    processed_files: frozenset[InputFile], rows: DataFrame
) -> FileBatch:
    current_files = input_files(rows)
    if current_files is None or current_files.isdisjoint(processed_files):
        return FileBatch(rows, current_files)
    new_files = current_files - processed_files
    fingerprints = (
        ", ".join(f"'{file.size} {file.modified}'" for file in new_files) or "NULL"
    )
    return FileBatch(
        rows.filter(f"concat_ws(' ', {_SIZE}, {_MODIFIED}) IN ({fingerprints})"),
        new_files,
    )
