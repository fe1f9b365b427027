"""Run pipeline stages sequentially, checkpointing each so that an interrupted run can resume."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from leaselight.sinks import files
from leaselight.sinks.file_log import FileLog, input_files
from leaselight.sources import InputError

# A stage takes the Spark session, the previous stage's output and the input table directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

COMPLETION_MARKER = "_FINISHED"


def bind_output_to_inputs(
    spark: SparkSession, output_dir: str, *tables: DataFrame
) -> None:
    """Record or validate the input files for ``output_dir`` so that it never mixes two corpora."""
    file_log = FileLog(spark, f"{output_dir}/_inputs")
    current_files = frozenset().union(*map(input_files, tables))
    recorded_files = file_log.recorded()
    if not recorded_files:
        file_log.record(current_files)
    elif recorded_files != current_files:
        raise InputError(
            f"{output_dir} was started on other input files; choose a new folder"
        )


def _load_or_compute(
    spark: SparkSession, stage_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the completed attempt, computing it if needed. Incomplete attempts are left in place."""
    for attempt in count(1):
        path = f"{stage_dir}/attempt-{attempt}"
        if not files.exists(spark, path):
            compute().write.parquet(path)
            files.create_text(spark, f"{path}/{COMPLETION_MARKER}", "")
        if files.exists(spark, f"{path}/{COMPLETION_MARKER}"):
            return spark.read.parquet(path)


def run_stages(
    documents: DataFrame,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run each stage, write its output under ``output_dir`` and read it back for the next stage.

    Stages already completed in that directory are skipped. Returns the last stage's output.
    """
    spark = documents.sparkSession
    for stage_number, (name, stage) in enumerate(stages, start=1):
        compute = partial(stage, spark, documents, input_dir)
        documents = _load_or_compute(
            spark, f"{output_dir}/{stage_number}_{name}", compute
        )
    return documents
