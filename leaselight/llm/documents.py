"""Helpers for joining results back to documents whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, spark_partition_id, struct, xxhash64

from leaselight.operators.skew import Lookup


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null composite key from a document's id and text hash.

    Keys sort by id, nulls last. Rows with the same id and text are treated as one document.
    """
    return struct(
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("digest"),
    )


def pack_and_join_lookup(
    df: DataFrame, join_key: Column, lookup: Lookup, **derived: Column
) -> DataFrame:
    """Pack each row into a ``row`` struct, add any ``derived`` columns and left join the lookup.

    Packing avoids name collisions between the input and lookup columns. Rows with a skewed key may
    be identical in every column, so they are salted by source partition id.
    """
    columns = {lookup.keys[0]: join_key, "row": struct("*"), **derived}
    packed = df.select(*(value.alias(name) for name, value in columns.items()))
    return lookup.joined_to(packed, spark_partition_id(), "left")


def unpack_rows(
    packed: DataFrame, overrides: dict[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct. ``overrides`` replace same-named columns or are appended."""
    names = packed.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {
        name.lower(): value.alias(name) for name, value in (overrides or {}).items()
    }
    return packed.select(*columns.values())


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that cannot collide with an existing column."""
    return "_" * (1 + max(map(len, df.columns)))
