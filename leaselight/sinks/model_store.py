"""Storage for trained models, versioned by training cutoff date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from leaselight.sinks import files

_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class ModelStore:
    """Saves each model to a new ``<cutoff>/<version>`` folder, committed by a success marker."""

    spark: SparkSession
    path: str

    def save(self, model: MLWritable, cutoff: date) -> None:
        version = len(files.glob_paths(self.spark, f"{self.path}/{cutoff}/*")) + 1
        folder = f"{self.path}/{cutoff}/{version:06d}"
        model.save(folder)
        files.create_text(self.spark, f"{folder}/{_SUCCESS_MARKER}", "")

    def newest(self, trained_by: date) -> str | None:
        """Return the path of the latest committed model with ``cutoff <= trained_by``, if any."""
        markers = files.glob_paths(self.spark, f"{self.path}/*/*/{_SUCCESS_MARKER}")
        folders = (marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers)
        candidates = (
            f for f in folders if date.fromisoformat(f.split("/")[-2]) <= trained_by
        )
        return max(candidates, default=None)
