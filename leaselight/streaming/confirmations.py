"""Alerts for payments that the device API did not confirm within the SLA."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from leaselight.defaults import LOGS_START, RUN_TIME
from leaselight.functions.columns import cumulative_frame, sum_columns
from leaselight.functions.dates import (
    truncate_to_hour,
    in_time_range,
    month_of,
    in_dates,
)
from leaselight.functions.money import MONEY
from leaselight.operators.calls import PAYLOAD_KEY, SLA_MINUTES, is_accepted
from leaselight.operators.skew import with_join_hint
from leaselight.partitioning import spread, task_count
from leaselight.sinks.append_only import AppendOnlyTable
from leaselight.sinks.versioned import Journal, UpsertTable
from leaselight.sinks.workspace import checkpoint_dataframe, resolve_output_folder
from leaselight.sources import Source, stream_table
from leaselight.streaming.runner import CATCH_UP, Pace, run_stream

# Payments and calls share one journal, so a batch containing both is recorded in a single write.
_RECORD_COLUMNS = {
    "is_payment": "boolean",
    "record_id": "bigint",
    "customer_id": "bigint",
    "payment_hour": "timestamp_ntz",
    "instant": "timestamp_ntz",
    "amount": MONEY,
    "is_accepted": "boolean",
    "payment_month": "date",
}

_ALERT_COLUMNS = {
    "payment_id": "bigint",
    "customer_id": "bigint",
    "paid_at": "timestamp_ntz",
    "amount": MONEY,
    "failed_calls": "bigint",
    "overdue_at": "timestamp_ntz",
    "payment_month": "date",
}

_CORRECTION_COLUMNS = {
    "payment_id": "bigint",
    "timely": "bigint",
    "confirming": "bigint",
}


def _union_payments_and_calls(payments: DataFrame, calls: DataFrame) -> DataFrame:
    payment_records = payments.filter("customer_id IS NOT NULL AND amount > 0").select(
        lit(True).alias("is_payment"),
        col("payment_id").alias("record_id"),
        "customer_id",
        truncate_to_hour("paid_at").alias("payment_hour"),
        col("paid_at").alias("instant"),
        "amount",
    )
    call_records = calls.filter("payment_hour IS NOT NULL").select(
        lit(False).alias("is_payment"),
        col("call_id").alias("record_id"),
        *PAYLOAD_KEY,
        col("called_at").alias("instant"),
        is_accepted().alias("is_accepted"),
    )
    records = payment_records.unionByName(call_records, allowMissingColumns=True)
    return records.withColumn("payment_month", month_of("payment_hour"))


def with_timely_calls(records: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return the payment records with their ``timely`` and ``confirming`` call counts.

    A call covers the payments in its customer-hour made from 60 minutes before the call up to the
    call time. Each call emits +1 at the start of that interval and -1 just after its end, so a
    running sum gives the number of calls covering each payment. This avoids a many-to-many join
    between payments and calls in a busy hour.
    """
    call_boundaries = records.filter("NOT is_payment").selectExpr(
        *PAYLOAD_KEY,
        "is_accepted",
        f"""stack(2, instant - INTERVAL {SLA_MINUTES} MINUTES, 1,
                     instant + INTERVAL 1 MICROSECOND, -1) AS (instant, timely)""",
    )
    payments, join_keys = records.filter("is_payment"), [*PAYLOAD_KEY, "instant"]
    deltas = (
        call_boundaries.unionByName(
            payments.select(*join_keys), allowMissingColumns=True
        )
        .withColumn("confirming", when(col("is_accepted"), col("timely")))
        .transform(spread, tasks, *join_keys)
        .groupBy(*join_keys)
        .agg(*sum_columns("timely", "confirming"))
        .transform(spread, tasks, *PAYLOAD_KEY)
    )
    window = cumulative_frame(Window.partitionBy(*PAYLOAD_KEY).orderBy("instant"))
    call_counts = deltas.withColumns(
        {c: F.sum(c).over(window) for c in ("timely", "confirming")}
    )
    payments, call_counts = (
        spread(df, tasks, *join_keys) for df in (payments, call_counts)
    )
    return payments.join(call_counts.hint("merge"), join_keys)


class Alerts:
    """Tracks payments pending confirmation, the alerts raised for them, and later corrections."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        key = ("payment_id",)
        self.pending = UpsertTable(
            spark, f"{folder}/pending_payments", _ALERT_COLUMNS, key
        )
        self.raised = AppendOnlyTable(
            spark,
            f"{folder}/unconfirmed_payments",
            _ALERT_COLUMNS,
            key,
            "payment_month",
        )
        self.corrections = UpsertTable(
            spark, f"{folder}/alert_corrections", _CORRECTION_COLUMNS, key
        )

    def judge(
        self, records: DataFrame, month_filter: Column, label: str, tasks: int | None
    ) -> None:
        """Update pending payments and alert corrections for a set of customer-hours.

        ``records`` must contain every record for those customer-hours, and ``month_filter`` must
        cover their months.
        """
        existing_alerts = (
            self.raised.read()
            .filter(month_filter)
            .selectExpr("payment_id", "failed_calls AS told")
        )
        evaluated = checkpoint_dataframe(
            with_timely_calls(records, tasks)
            .selectExpr(
                "*",
                "record_id AS payment_id",
                "instant AS paid_at",
                "timely AS failed_calls",
                f"instant + INTERVAL {SLA_MINUTES} MINUTES AS overdue_at",
            )
            .join(existing_alerts, "payment_id", "left")
        )
        self.corrections.merge(evaluated.filter("timely != told"), label)
        existing_pending = self.pending.read().join(
            evaluated, "payment_id", "left_semi"
        )
        self.pending.revise(
            existing_pending, evaluated.filter("told IS NULL AND confirming = 0"), label
        )

    def raise_overdue(self, now: datetime) -> None:
        """Move pending payments whose deadline is before ``now`` to the alerts table."""
        overdue = checkpoint_dataframe(
            self.pending.read().filter(in_time_range("overdue_at", None, now))
        )
        if months := [
            row[0] for row in overdue.select("payment_month").distinct().collect()
        ]:
            self.raised.append_new(overdue, in_dates("payment_month", months))
            self.pending.merge(
                overdue.withColumn("is_deleted", lit(True)), f"raised-{uuid4().hex}"
            )

    def unconfirmed(self) -> DataFrame:
        """Return the alerts with corrections applied, plus pending payments not yet overdue."""
        alerts = self.raised.read()
        return (
            alerts.join(self.corrections.read(), "payment_id", "left")
            .filter("coalesce(confirming, 0) = 0")
            .withColumn("failed_calls", coalesce("timely", "failed_calls"))
            .select(*_ALERT_COLUMNS)
            .unionByName(self.pending.read().join(alerts, "payment_id", "left_anti"))
            .drop("overdue_at", "payment_month")
        )


def stream_unconfirmed_payments(
    spark: SparkSession,
    source: Source,
    since: datetime = LOGS_START,
    as_of: datetime = RUN_TIME,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Raise one alert for each payment that has no accepted call within an hour.

    A payment stays in ``pending_payments`` until event time passes its deadline, and is then
    written once to ``unconfirmed_payments``. In catch-up mode, both streams must have passed the
    deadline, or the input must be exhausted with the deadline before ``as_of``. In polling mode,
    either stream is enough, so an unresponsive device API cannot delay its own alerts.

    Calls can be logged arbitrarily late. Any resulting change to an alert is written to
    ``alert_corrections``, and the result contains the payments still unconfirmed after all
    corrections. Each batch re-evaluates only the affected customer-hours.
    """
    folder = resolve_output_folder(spark, output_dir)
    journal = Journal(
        spark,
        f"{folder}/confirmation_ledger",
        _RECORD_COLUMNS,
        key=("is_payment", "record_id"),
        partition_by="payment_month",
    )
    alerts = Alerts(spark, folder)
    # Latest event time per stream, keyed by is_payment. Losing it on restart only delays alerts.
    max_event_times = {True: datetime.min, False: datetime.min}

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_records = journal.admit(batch_df, label)
        month_filter = in_dates("payment_month", journal.periods_in(label))
        # Each record yields two rows: two deltas for a call, a delta and the record for a payment.
        tasks = task_count(spark, 2 * new_records.count())
        affected_hours = with_join_hint(
            spread(new_records.select(*PAYLOAD_KEY), tasks, *PAYLOAD_KEY).distinct()
        )
        affected_records = (
            journal.read()
            .filter(month_filter)
            .join(affected_hours, list(PAYLOAD_KEY), "left_semi")
        )
        alerts.judge(affected_records, month_filter, label, tasks)
        for is_payment, latest in (
            new_records.groupBy("is_payment").agg(F.max("instant")).collect()
        ):
            max_event_times[is_payment] = max(max_event_times[is_payment], latest)
        alerts.raise_overdue(
            max(max_event_times.values())
            if pace.poll_every
            else min(max_event_times.values())
        )

    payments = stream_table(spark, source, "payments", pace.files_per_batch)
    calls = stream_table(spark, source, "device_calls", pace.files_per_batch)
    records = _union_payments_and_calls(
        payments.filter(in_time_range("paid_at", since, as_of)), calls
    )
    run_stream(records, process_batch, folder, "stream_unconfirmed_payments", pace)
    if not pace.poll_every:
        alerts.raise_overdue(max(as_of, *max_event_times.values()))
    return alerts.unconfirmed()
