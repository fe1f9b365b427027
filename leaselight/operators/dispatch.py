"""Format events for the device API and the message gateways."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    datediff,
    isnotnull,
    lit,
    printf,
    replace,
    sha2,
    struct,
    to_json,
    when,
)

from leaselight.functions.text import trim_to_null
from leaselight.operators.bills import INVOICE
from leaselight.operators.rules import (
    DETAIL_COLUMNS,
    LIGHT_DETAIL_COLUMNS,
    MESSAGE_DETAIL_COLUMNS,
)

# Event columns retained between rule evaluation and dispatch.
EVENT_COLUMNS = (
    "job_name",
    "customer_id",
    "kind",
    "trigger_date",
    "trigger_time",
    "account_number",
    "owner_name",
    "phone_number",
    "email",
    *DETAIL_COLUMNS,
)

INSTRUCTION_COLUMNS = {
    "dedup_key": "string",
    "customer_id": "bigint",
    "trigger_time": "timestamp_ntz",
    "account_number": "string",
    "activation_reason": "string",
    **LIGHT_DETAIL_COLUMNS,
    "days_of_light": "int",
    "trigger_date": "date",
}

# Fields in the device API request body.
PAYLOAD_FIELDS = (
    "account_number",
    "activation_reason",
    "light_start_date",
    "light_end_date",
    "days_of_light",
)

MESSAGE_COLUMNS = {
    "customer_id": "bigint",
    "message_type": "string",
    "channel": "string",
    "recipient": "string",
    "account_number": "string",
    "owner_name": "string",
    **MESSAGE_DETAIL_COLUMNS,
    "trigger_date": "date",
}
MESSAGE_KEY = ("customer_id", "trigger_date", "message_type")

PLACEHOLDERS = ("owner_name", "account_number", "amount_due", "due_date")


def is_instruction() -> Column:
    """Return whether an event is a device instruction rather than a customer message."""
    return isnotnull("light_start_date")


def _dedup_key() -> Column:
    """Hash the instruction's identifying columns into a key that is stable across runs."""
    key_columns = (
        "customer_id",
        "kind",
        "trigger_time",
        "light_start_date",
        "light_end_date",
    )
    parts = (coalesce(col(name).cast("string"), lit("none")) for name in key_columns)
    return sha2(concat_ws("|", *parts), 256)


def device_instructions(events: DataFrame) -> DataFrame:
    """Return the device activation events, with ``INSTRUCTION_COLUMNS``.

    A null end date means the activation is permanent.
    """
    return events.filter(is_instruction()).withColumns(
        {
            "dedup_key": _dedup_key(),
            "activation_reason": col("kind"),
            "days_of_light": datediff("light_end_date", "light_start_date") + 1,
        }
    )


def device_payloads(instructions: DataFrame) -> DataFrame:
    """Add ``payload``, the single-line JSON body for the device API, including null fields."""
    body = to_json(struct(*PAYLOAD_FIELDS), {"ignoreNullFields": "false"})
    return instructions.withColumn("payload", body)


def _is_email() -> Column:
    return col("kind") == INVOICE


def recipient() -> Column:
    """Return the customer's email or phone number for the event's channel, or null if missing."""
    return trim_to_null(when(_is_email(), col("email")).otherwise(col("phone_number")))


def messages(events: DataFrame) -> DataFrame:
    """Return message events with ``MESSAGE_COLUMNS``. Invoices go by email and the rest by SMS."""
    return events.filter(~is_instruction()).withColumns(
        {
            "message_type": col("kind"),
            "channel": when(_is_email(), "EMAIL").otherwise("SMS"),
            "recipient": recipient(),
        }
    )


def render_messages(df: DataFrame, templates: DataFrame) -> DataFrame:
    """Add ``message_text`` rendered from the message type's template, or null if there is none.

    Each template is converted to a format string and rendered in a single pass, so braces in a
    customer's name are never treated as a placeholder. Placeholders with null values are unchanged.
    """
    pattern = replace("template", lit("%"), lit("%%"))
    for position, name in enumerate(PLACEHOLDERS, start=1):
        pattern = replace(pattern, lit(f"{{{name}}}"), lit(f"%{position}$s"))
    patterns = templates.select("message_type", pattern.alias("pattern"))
    values = [
        coalesce(col(name).cast("string"), lit(f"{{{name}}}")) for name in PLACEHOLDERS
    ]
    joined = df.join(patterns, "message_type", "left")
    return joined.withColumn("message_text", printf("pattern", *values)).drop("pattern")
