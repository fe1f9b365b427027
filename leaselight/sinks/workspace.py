"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from leaselight.sinks import files


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = f"{tempfile.gettempdir()}/leaselight-{uuid4().hex}"
        files.create_temporary_folder(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in shared storage that is deleted on application exit."""
    folder = f"{get_shared_folder(spark)}/leaselight-{uuid4().hex}"
    files.create_temporary_folder(spark, folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch folder for a dry run if it is ``None``."""
    return (
        create_scratch_folder(spark)
        if output_dir is None
        else str(output_dir).rstrip("/")
    )


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Write the DataFrame to a scratch folder as Parquet and read it back.

    Use instead of ``checkpoint_dataframe`` for large results that are read more than once. Spark
    limits the files per task, so a lower ``rows_per_file`` produces smaller read tasks.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    writer = (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
