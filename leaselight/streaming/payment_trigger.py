"""Streaming payment trigger that processes payments without waiting for the next hourly run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, struct, when

from leaselight.defaults import RUN_TIME
from leaselight.jobs.accounts import BUCKET_COLUMN, AccountChanges
from leaselight.jobs.outputs import Outputs
from leaselight.operators import dispatch, light
from leaselight.operators.terms import join_leases
from leaselight.partitioning import spread, task_count_for_table
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sinks.json_lines import JsonLines
from leaselight.sinks.versioned import Journal, UpsertTable
from leaselight.sinks.workspace import checkpoint_dataframe
from leaselight.sources import Source
from leaselight.streaming.leases import LeaseStream
from leaselight.streaming.runner import CATCH_UP, Pace

WITHDRAWAL = "WITHDRAWAL"

_HOUR_KEY = ("customer_id", "payment_hour")
_RECORD_COLUMNS = {
    "customer_id": "bigint",
    "payment_hour": "timestamp_ntz",
    "revision": "int",
    "activation_reason": "string",
    "account_number": "string",
    "light_start_date": "date",
    "light_end_date": "date",
    "days_of_light": "int",
    "payload": "string",
}


def stream_payment_trigger(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    buckets: int | None = None,
) -> DataFrame:
    """Update the ``light_windows`` table as payments arrive, and return it.

    Each batch appends its new payments to a durable ledger and recomputes only the affected
    customers. A late payment updates its own hour and every later one, so the table matches a
    batch run over the same input. Invalid rows are quarantined. ``stream_device_outbox`` publishes
    the same windows to the devices.

    Payments made at or after ``as_of`` are skipped; pass ``datetime.max`` for a stream that runs
    indefinitely. The ledger's ``buckets`` count is fixed on the first run and is sized from the
    source by default.
    """
    outputs = Outputs(spark, output_dir)
    table = UpsertTable(
        spark, f"{outputs.folder}/light_windows", light.WINDOW_COLUMNS, _HOUR_KEY
    )

    def upsert_windows(changes: AccountChanges, leases: DataFrame, label: str) -> None:
        table.merge(
            light.light_windows(join_leases(changes.hours(), leases), policy), label
        )

    LeaseStream(
        "stream_payment_trigger",
        source,
        as_of,
        policy,
        outputs,
        buckets,
        upsert_windows,
    ).run(pace)
    return table.read()


def _get_latest_revisions(records: DataFrame, tasks: int | None) -> DataFrame:
    newest_first = Window.partitionBy(*_HOUR_KEY).orderBy(desc("revision"))
    repartitioned = spread(records, tasks, *_HOUR_KEY)
    return repartitioned.withColumn("age", row_number().over(newest_first)).filter(
        "age = 1"
    )


def build_change_records(
    windows: DataFrame, outbox_records: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return the change records that reconcile ``outbox_records`` with recomputed light windows.

    The ``payload`` column is added when the outbox writes the records.
    """
    body = struct(*dispatch.PAYLOAD_FIELDS)
    reason = when(col("is_unlocked"), light.UNLOCK).otherwise(light.PAYMENT)
    # Without the checkpoint, Spark inlines all the light rules into the filter below. The generated
    # code is too large to compile, and each rule is evaluated many times per row.
    desired_state = checkpoint_dataframe(
        windows.withColumn("activation_reason", reason).select(
            *_HOUR_KEY,
            "payment_month",
            "bucket",
            when(col("activates"), body).alias("wanted"),
        )
    )
    current_activation = when(col("activation_reason") != WITHDRAWAL, body).alias(
        "in_force"
    )
    withdrawal = col("in_force").withField("activation_reason", lit(WITHDRAWAL))
    current_state = _get_latest_revisions(outbox_records, tasks).select(
        *_HOUR_KEY, "revision", current_activation
    )
    return (
        desired_state.join(current_state, [*_HOUR_KEY], "left")
        .filter("wanted IS DISTINCT FROM in_force")
        .withColumn("revision", coalesce("revision", lit(0)) + 1)
        .withColumn(
            "body", coalesce("wanted", withdrawal.withField("days_of_light", lit(0)))
        )
        .select(*_HOUR_KEY, "revision", "body.*", "payment_month", "bucket")
    )


def stream_device_outbox(
    spark: SparkSession,
    source: Source,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    buckets: int | None = None,
) -> DataFrame:
    """Write to the device API outbox as payments arrive, and return the current activations.

    Each batch appends a record to ``streamed_device_outbox`` for every payment hour with a new or
    changed activation, versioned by ``revision``. An hour that no longer activates gets a 0-day
    ``WITHDRAWAL`` with the dates of the revoked activation. The JSON payloads are written to
    ``streamed_device_payloads``, in folders whose ``sequence`` gives the delivery order.

    See ``stream_payment_trigger`` for the arguments.
    """
    outputs = Outputs(spark, output_dir)
    outbox = Journal(
        spark,
        f"{outputs.folder}/streamed_device_outbox",
        _RECORD_COLUMNS | {"payment_month": "date"} | BUCKET_COLUMN,
        key=(*_HOUR_KEY, "revision"),
        partition_by="payment_month",
        bucket_by="bucket",
        derive=dispatch.device_payloads,
    )

    def export_latest_batch() -> None:
        """Finish exporting the latest outbox batch as JSON Lines.

        Each batch is exported before the next is written, so only the latest can be incomplete.
        """
        if labels := outbox.labels():
            path = f"{outputs.folder}/streamed_device_payloads/sequence={len(labels)}"
            JsonLines.at(spark, path).complete(outbox.admitted(labels[-1]))

    def append_to_outbox(
        changes: AccountChanges, leases: DataFrame, label: str
    ) -> None:
        windows = light.light_windows(join_leases(changes.hours(), leases), policy)
        outbox_records = changes.theirs(
            outbox.read().filter(changes.partitions), "payment_hour"
        )
        change_records = build_change_records(windows, outbox_records, changes.tasks)
        outbox.in_tasks(changes.tasks).append(change_records, label)
        export_latest_batch()

    stream = LeaseStream(
        "stream_device_outbox",
        source,
        as_of,
        policy,
        outputs,
        buckets,
        append_to_outbox,
    )
    export_latest_batch()
    stream.run(pace)
    outbox_records = outbox.read()
    current_activations = _get_latest_revisions(
        outbox_records, task_count_for_table(outbox_records)
    ).filter(col("activation_reason") != WITHDRAWAL)
    return current_activations.select(*_RECORD_COLUMNS)
