"""Jobs that format device instructions, messages and invoices for downstream delivery systems."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    from_json,
    isnotnull,
    isnull,
    struct,
    when,
)

from leaselight.book import LeaseBook
from leaselight.defaults import CYCLE_START, RUN_DATE
from leaselight.functions.dates import (
    first_of_month,
    month_of,
    in_date_range,
    start_of_day,
)
from leaselight.functions.money import MONEY
from leaselight.jobs.closing import resume_from_last_close
from leaselight.jobs.events import DEVICE_JOBS, MESSAGE_JOBS, job_events
from leaselight.jobs.outputs import Outputs
from leaselight.operators import bills, dispatch
from leaselight.operators.rules import MESSAGE_DETAIL_COLUMNS, evaluate_rules
from leaselight.operators.standings import clip_to_run_range
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.session import run_concurrently
from leaselight.sinks.append_only import AppendOnlyTable
from leaselight.sinks.json_lines import JsonLines
from leaselight.sinks.workspace import checkpoint_dataframe, stage_as_parquet
from leaselight.sources import Source, read_table
from leaselight.sources.schemas import to_ddl

_RENDERED_MESSAGE_COLUMNS = {
    "customer_id": "bigint",
    "trigger_date": "date",
    "message_type": "string",
    "channel": "string",
    "recipient": "string",
    "message_text": "string",
}

_EMAIL_COLUMNS = {
    "customer_id": "bigint",
    "trigger_date": "date",
    "recipient": "string",
    "amount_due": MONEY,
    "period_start": "date",
    "period_end": "date",
    "payment_link": "string",
    "body": "string",
    "status": "string",
}

# Appended to the rendered template in every invoice email.
_INVOICE_FOOTER = "\n\nAmount due: %s\nBilling period: %s to %s\nPay here: %s"


class PayloadMismatch(RuntimeError):
    """Raised when the written payload files do not match the computed instructions."""


def device_payloads(
    spark: SparkSession,
    source: Source,
    first_day: date = CYCLE_START,
    last_day: date = RUN_DATE,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a cycle's payment and grace activations as JSON Lines for the device API.

    ``device_payloads`` is partitioned by trigger date, and each line contains only the payload.
    Deduplication keys for reruns are stored in ``payload_register``. The files are read back after
    writing, and the job fails if any instruction is missing or altered. Returns the instructions
    with their payloads.
    """
    book = LeaseBook.read(spark, source, start_of_day(last_day), policy)
    outputs = Outputs(spark, output_dir)
    register_table = AppendOnlyTable(
        spark,
        f"{outputs.folder}/payload_register",
        dispatch.INSTRUCTION_COLUMNS | {"payload": "string", "trigger_month": "date"},
        key=("dedup_key",),
        partition_by="trigger_month",
    )
    json_sink = JsonLines.at(
        spark, f"{outputs.folder}/device_payloads", by_date="trigger_date"
    )
    standings = resume_from_last_close(book, outputs, start_of_day(first_day)).standings
    events = job_events(standings, DEVICE_JOBS, first_day, last_day, policy)
    payloads = dispatch.device_payloads(dispatch.device_instructions(events))
    payloads_with_month = payloads.withColumn("trigger_month", month_of("trigger_date"))
    instructions = checkpoint_dataframe(
        payloads_with_month.select(*register_table.columns)
    )
    in_cycle = in_date_range("trigger_date", first_day, last_day)
    in_months = in_date_range("trigger_month", first_of_month(first_day), last_day)
    registered = register_table.read().filter(in_months & in_cycle)
    all_payloads = registered.unionByName(
        instructions.join(registered, "dedup_key", "left_anti")
    )
    run_concurrently(
        spark,
        lambda: register_table.append_new(instructions, in_months),
        lambda: json_sink.complete(all_payloads, in_cycle),
    )

    payload_schema = {
        name: register_table.columns[name] for name in dispatch.PAYLOAD_FIELDS
    }
    expected = instructions.select("trigger_date", struct(*payload_schema))
    parsed_payload = from_json("payload", to_ddl(payload_schema))
    actual = json_sink.read().filter(in_cycle).select("trigger_date", parsed_payload)
    if mismatch_count := expected.exceptAll(actual).count():
        raise PayloadMismatch(
            f"{mismatch_count} payload(s) in {json_sink.path} do not read back as decided"
        )
    return instructions.select(
        "customer_id",
        "trigger_time",
        "activation_reason",
        "account_number",
        "light_start_date",
        "light_end_date",
        "days_of_light",
        "payload",
    )


def message_outbox(
    spark: SparkSession,
    source: Source,
    first_day: date = CYCLE_START,
    last_day: date = RUN_DATE,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Render a cycle's notices, bills and milestone messages for the SMS and email gateways.

    Messages with a recipient and text go to ``gateway_outbox``, the rest to
    ``undeliverable_messages`` for manual follow-up. In both tables, bills include the amount, the
    billing period (``due_date`` to ``period_end``) and any payment link. Returns all messages.
    """
    book = LeaseBook.read(spark, source, start_of_day(last_day), policy)
    templates = read_table(spark, source, "templates")
    outputs = Outputs(spark, output_dir)
    folder = outputs.folder
    columns = _RENDERED_MESSAGE_COLUMNS | MESSAGE_DETAIL_COLUMNS
    key = dispatch.MESSAGE_KEY
    outbox = AppendOnlyTable(
        spark, f"{folder}/gateway_outbox", columns, key, "trigger_date"
    )
    undeliverable = AppendOnlyTable(
        spark, f"{folder}/undeliverable_messages", columns, key
    )
    standings = resume_from_last_close(book, outputs, start_of_day(first_day)).standings
    messages = dispatch.messages(
        job_events(standings, MESSAGE_JOBS, first_day, last_day, policy)
    )
    rendered = checkpoint_dataframe(
        dispatch.render_messages(messages, templates).select(*columns)
    )
    is_deliverable = isnotnull("recipient") & isnotnull("message_text")
    in_cycle = in_date_range("trigger_date", first_day, last_day)
    run_concurrently(
        spark,
        lambda: outbox.append_new(rendered.filter(is_deliverable), in_cycle),
        lambda: undeliverable.append_new(rendered.filter(~is_deliverable), in_cycle),
    )
    return rendered.select(*_RENDERED_MESSAGE_COLUMNS)


def _render_invoice_emails(invoices: DataFrame, templates: DataFrame) -> DataFrame:
    footer_columns = ("amount_due", "due_date", "period_end", "payment_link")
    footer = format_string(
        _INVOICE_FOOTER, *(col(name).cast("string") for name in footer_columns)
    )
    status = (
        when(isnull("recipient"), "NO_RECIPIENT")
        .when(isnull("message_text"), "NO_TEMPLATE")
        .otherwise("READY")
    )
    return (
        dispatch.render_messages(dispatch.messages(invoices), templates)
        .withColumns({"body": concat("message_text", footer), "status": status})
        .withColumnRenamed("due_date", "period_start")
        .select(*_EMAIL_COLUMNS)
    )


def invoice_emails(
    spark: SparkSession,
    source: Source,
    first_day: date = date.min,
    last_day: date = RUN_DATE,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Queue invoices for the email gateway over a range of run dates (all dates by default).

    Each body is the rendered invoice template followed by the amount due, the billing period and
    the payment link. Emails with status ``READY`` go to ``email_gateway_outbox``, the rest to
    ``undeliverable_emails``. Returns the rows of both tables within the range.
    """
    book = LeaseBook.read(spark, source, start_of_day(last_day), policy)
    templates = read_table(spark, source, "templates")
    outputs = Outputs(spark, output_dir)
    key = ("customer_id", "trigger_date")
    outbox, undeliverable = (
        AppendOnlyTable(
            spark, f"{outputs.folder}/{name}", _EMAIL_COLUMNS, key, "trigger_date"
        )
        for name in ("email_gateway_outbox", "undeliverable_emails")
    )
    standings = resume_from_last_close(book, outputs, start_of_day(first_day)).standings
    rules = [bills.build_bill_rules(policy, (bills.INVOICE,))]
    invoices = evaluate_rules(clip_to_run_range(standings, first_day, last_day), rules)
    emails = stage_as_parquet(_render_invoice_emails(invoices, templates))
    in_range = in_date_range("trigger_date", first_day, last_day)
    run_concurrently(
        spark,
        lambda: outbox.append_new(emails.filter("status = 'READY'"), in_range),
        lambda: undeliverable.append_new(emails.filter("status != 'READY'"), in_range),
    )
    sent = outbox.read().filter(in_range)
    # Exclude undeliverable rows for emails that a later run sent after the address was added.
    return sent.unionByName(
        undeliverable.read().filter(in_range).join(sent, [*key], "left_anti")
    )
