"""Transforms for the device API log, which has one row per instruction delivery attempt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    isnull,
    lit,
    max_by,
    schema_of_variant,
    struct,
    when,
    xxhash64,
)

PAYLOAD_KEY = ("customer_id", "payment_hour")

# Devices must be activated within this many minutes of payment.
SLA_MINUTES = 60

# Spark's JSON parser allows these by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_accepted() -> Column:
    """Return whether the call has a 2xx status. A timeout (null status) counts as a failure."""
    return coalesce(col("http_status").between(200, 299), lit(False))


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate the call log, dropping the large response bodies."""
    return calls.select("call_id", *PAYLOAD_KEY, "called_at", "http_status").distinct()


def aggregate_payload_attempts(calls: DataFrame) -> DataFrame:
    """Aggregate calls by customer and payment hour, excluding manual calls."""
    sort_key = struct("called_at", "call_id")
    return (
        deduplicate_calls(calls.filter("payment_hour IS NOT NULL"))
        .groupBy(*PAYLOAD_KEY)
        .agg(
            count("*").alias("attempts"),
            count_if(is_accepted()).alias("acceptances"),
            F.min(when(is_accepted(), col("called_at"))).alias("first_accepted_at"),
            F.min("called_at").alias("first_called_at"),
            F.max("called_at").alias("last_called_at"),
            max_by("http_status", sort_key).alias("last_status"),
        )
    )


def _extract_json_string(parent: str, field: str) -> Column:
    """Extract ``parent.field`` from ``body``, or ``UNKNOWN`` if it is missing or not a string.

    The value is parsed as a variant to preserve its JSON type.
    """
    value = from_json("body", f"{parent} struct<{field}: variant>")[parent][field]
    return when(schema_of_variant(value) == "STRING", value.cast("string")).otherwise(
        "UNKNOWN"
    )


def parse_responses(calls: DataFrame) -> DataFrame:
    """Add ``error_code`` and ``firmware``, accepting only bodies that are one complete JSON object.

    Spark's parser ignores content after the first value. To detect it, the body is wrapped in an
    array with its own hash appended as a sentinel, which is the second element only if there is no
    trailing content. For duplicate keys, the last value is used.
    """
    sentinel = xxhash64("response").cast("string")
    wrapped_json = concat(lit("["), "response", lit(","), sentinel, lit("]"))
    elements = from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS)
    is_single_object = col("response").rlike(r"^\s*\{") & (get(elements, 1) == sentinel)
    error_code = (
        when(isnull("response"), "NO_RESPONSE")
        .when(isnull("body"), "UNREADABLE")
        .otherwise(_extract_json_string("error", "code"))
    )
    return (
        calls.withColumn("body", when(is_single_object, col("response")))
        .withColumns(
            {
                "error_code": error_code,
                "firmware": _extract_json_string("unit", "firmware"),
            }
        )
        .drop("body")
    )
