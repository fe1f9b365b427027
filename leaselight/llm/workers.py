"""Run Python functions over a text column on the executors, in slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from leaselight.llm.arrays import batch_by_size
from leaselight.sinks import files
from leaselight.sinks.workspace import create_scratch_folder, stage_as_parquet

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices.
SLICE_BYTES = 1 << 20

# Spark sizes batches by row count, so a batch of documents uses tens of MB in both JVM and worker.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless already set, and ship this package to the executors.

    The package is shipped once per application, so it need not be installed on the executors.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        package = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{create_scratch_folder(spark)}/{package.name}-{uuid4().hex}.zip"
        files.create_file(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _prepared_contexts.add(spark.sparkContext)


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 bytes, which would otherwise fail the whole batch in Python."""
    return make_valid_utf8(text.cast("string"))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about ``slice_bytes`` each. Nulls become empty."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for row_slice in batch_by_size(sizes, slice_bytes):
        yield texts[row_slice].fill_null("")


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Iterable],
    result_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create a UDF that returns one value per text. ``func`` is broadcast with its lookup tables.

    The UDF is marked nondeterministic only to stop Spark from inlining it into a downstream filter
    and evaluating it twice.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = (
            pa.array(broadcast_func.value(part), result_type)
            for part in iter_text_slices(texts, slice_bytes)
        )
        return pa.concat_arrays([pa.array([], result_type), *results])

    text_udf = arrow_udf(
        process_batch, from_arrow_type(result_type)
    ).asNondeterministic()
    return lambda text: text_udf(sanitize_utf8(text))


def aggregate_counts(
    df: DataFrame,
    count_batch: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum a count matrix over all batches. ``count_batch`` yields one batch's matrix, row by row.

    Only non-zero cells are shuffled, and the result collected to the driver is bounded by ``shape``.
    """
    prepare_workers(df.sparkSession)

    def iter_nonzero_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts in enumerate(count_batch(batch)):
                nonzero = np.flatnonzero(counts)
                yield pa.record_batch(
                    {"cell": row * shape[1] + nonzero, "count": counts[nonzero]}
                )

    cells = df.mapInArrow(iter_nonzero_cells, "cell long, count long")
    totals = cells.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    matrix = np.zeros(shape, np.float32)
    matrix.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return matrix


def fold_in_passes(
    df: DataFrame,
    output: str,
    expressions: Iterable[Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Reduce one or more expressions into the column ``output``, evaluating one per pass.

    This applies a lookup that is too large for a single broadcast in batches. The DataFrame is
    staged as Parquet between passes, so a worker holds only one batch of the lookup at a time.
    """
    expressions = iter(expressions)
    df = df.withColumn(output, next(expressions))
    for expression in expressions:
        df = stage_as_parquet(df).withColumn(output, combine(col(output), expression))
    return df
