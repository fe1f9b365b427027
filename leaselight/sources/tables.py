"""Input table readers that validate schemas and fail fast with a clear error."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from leaselight.session import run_concurrently
from leaselight.sources.schemas import SCHEMAS, to_ddl

# A folder of ``<table>.parquet`` files or directories, or a mapping of table name to DataFrame.
Source = str | PathLike | Mapping[str, DataFrame]


class InputError(ValueError):
    """Raised when an input table is missing or invalid for billing."""


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an input table and select its declared columns, ignoring any others.

    The actual schema is validated against the declared one. Otherwise Spark would read a missing
    column as nulls and every payment would be silently ignored.
    """
    if isinstance(source, Mapping):
        if table not in source:
            raise InputError(f"Table {table} was not given")
        df = source[table]
    else:
        df = spark.read.parquet(f"{source}/{table}.parquet")
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in SCHEMAS[table].items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise InputError(
            f"Table {table} does not match its schema: " + "; ".join(mismatches)
        )
    return df.selectExpr(*SCHEMAS[table])


def read_tables(spark: SparkSession, source: Source, *tables: str) -> list[DataFrame]:
    """Read several input tables, listing their files and validating their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, source, table) for table in tables)
    )


def stream_table(
    spark: SparkSession, source: Source, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, or return the streaming DataFrame supplied for it."""
    validated_df = read_table(spark, source, table)
    if isinstance(source, Mapping):
        if not validated_df.isStreaming:
            raise InputError(f"Table {table} must be given as a stream")
        return validated_df
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(f"{source}/{{{table}.parquet}}")


def catalog_source(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return the input tables in a catalog database as a mapping usable as a ``Source``."""
    return {
        table: spark.table(f"{database}.{table}")
        for table in SCHEMAS
        if spark.catalog.tableExists(f"{database}.{table}")
    }


def require_unique(df: DataFrame, table: str, key: str) -> None:
    """Raise ``InputError`` on a null or duplicate key, to avoid billing an account twice."""
    violation = df.groupBy(key).count().filter((col("count") > 1) | isnull(key)).first()
    if violation is not None:
        raise InputError(
            f"Table {table} needs a unique {key}, but {violation[key]!r} is on "
            f"{violation['count']} row(s)"
        )
