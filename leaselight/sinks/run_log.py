"""Log of completed jobs, used to resume an interrupted run."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leaselight.sinks import files

_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S"


def format_path_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as a path-safe string that sorts chronologically."""
    return timestamp.strftime(_TIMESTAMP_FORMAT)


def labelled_time(label: str) -> datetime:
    return datetime.strptime(label, _TIMESTAMP_FORMAT)


@dataclass(frozen=True)
class RunLog:
    """Stores one small JSON file per job and run time, which serves as its completion marker."""

    spark: SparkSession
    path: str

    def _entry(self, job_name: str, run_time: datetime) -> str:
        return f"{self.path}/{job_name}.{format_path_timestamp(run_time)}.json"

    def is_finished(self, job_name: str, run_time: datetime) -> bool:
        return files.exists(self.spark, self._entry(job_name, run_time))

    def last_finished(self, job_name: str) -> datetime | None:
        entry_paths = files.glob_paths(self.spark, f"{self.path}/{job_name}.*.json")
        return max(
            (labelled_time(path.split(".")[-2]) for path in entry_paths), default=None
        )

    def record(
        self, job_name: str, run_time: datetime, row_count: int | None = None
    ) -> None:
        if self.is_finished(job_name, run_time):
            return
        entry = {
            "job_name": job_name,
            "run_time": run_time.isoformat(),
            "row_count": row_count,
        }
        files.create_text(
            self.spark, self._entry(job_name, run_time), json.dumps(entry) + "\n"
        )

    def read(self) -> DataFrame:
        schema = "job_name string, run_time timestamp_ntz, row_count bigint"
        return self.spark.read.schema(schema).json(self.path)
