"""Catch-up jobs for scheduled runs that failed or never started."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, datediff, explode, lit

from leaselight.book import LeaseBook
from leaselight.defaults import LOGS_START, RUN_TIME
from leaselight.functions.dates import (
    date_literal,
    minutes_interval,
    start_of_day,
    start_of_hour,
    time_literal,
)
from leaselight.jobs.closing import resume_from_last_close
from leaselight.jobs.events import (
    DAILY_JOBS,
    PAYMENT_TRIGGER,
    job_events,
    payment_events,
)
from leaselight.jobs.outputs import Outputs
from leaselight.operators.schedule import find_missed_runs
from leaselight.policy import STANDARD_POLICY, BillingPolicy
from leaselight.sinks.append_only import AppendOnlyTable
from leaselight.sinks.workspace import checkpoint_dataframe
from leaselight.sources import Source, read_table

_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)
_RUN_KEY = ("job_name", "scheduled_for")
_RECOVERED_COLUMNS = {
    "job_name": "string",
    "scheduled_for": "timestamp_ntz",
    "failed_attempts": "bigint",
    "recovered_at": "timestamp_ntz",
}


def _find_missed_runs(
    job_runs: DataFrame,
    job_names: Iterable[str],
    start: datetime,
    end: datetime,
    interval: timedelta,
) -> DataFrame:
    """Return a schedule's missed runs, broadcast because there is at most one per job and hour."""
    slots = job_runs.sparkSession.range((end - start) // interval + 1)
    schedule = slots.select(
        explode(lit(list(job_names))).alias("job_name"),
        (time_literal(start) + col("id") * lit(interval)).alias("scheduled_for"),
    )
    return broadcast(find_missed_runs(schedule, job_runs))


def _record_recovery(missed_runs: DataFrame, as_of: datetime, outputs: Outputs) -> None:
    path = f"{outputs.folder}/recovered_runs"
    table = AppendOnlyTable(outputs.spark, path, _RECOVERED_COLUMNS, _RUN_KEY)
    table.append_new(missed_runs.withColumn("recovered_at", time_literal(as_of)))


def payment_trigger_catchup(
    spark: SparkSession,
    source: Source,
    since: datetime = LOGS_START,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill activations for payment hours whose end-of-hour run never succeeded.

    Appends unexpired activations to the device outbox and records the runs in ``recovered_runs``.
    Returns all missed activations, with ``still_current`` flagging the unexpired ones.
    """
    since = start_of_hour(since)
    as_of = start_of_hour(as_of)
    book = LeaseBook.read(spark, source, as_of, policy)
    job_runs = read_table(spark, source, "job_runs")
    outputs = Outputs(spark, output_dir)
    missed_runs = _find_missed_runs(
        job_runs, [PAYMENT_TRIGGER], since + _HOUR, as_of, _HOUR
    )
    light_end = col("light_end_date")
    events = checkpoint_dataframe(
        payment_events(
            resume_from_last_close(book, outputs, since).light_windows(since)
        )
        .withColumn("scheduled_for", col("trigger_time") + minutes_interval(60))
        .join(missed_runs, list(_RUN_KEY))
        .withColumn(
            "still_current",
            light_end.isNull() | (light_end >= date_literal(as_of.date())),
        )
    )
    unexpired_events = events.filter("still_current")
    outputs.send(
        unexpired_events,
        [PAYMENT_TRIGGER],
        time_literal(as_of),
        since.date(),
        as_of.date(),
    )
    _record_recovery(missed_runs, as_of, outputs)
    return events.selectExpr(
        "customer_id",
        "trigger_time AS payment_hour",
        "light_start_date",
        "light_end_date",
        "failed_attempts",
        "still_current",
    )


def daily_jobs_catchup(
    spark: SparkSession,
    source: Source,
    since: datetime = LOGS_START,
    as_of: datetime = RUN_TIME,
    policy: BillingPolicy = STANDARD_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the grace, notice, bill and milestone events of every missed daily run.

    Each event is evaluated as of 00:00 on its original date and written to its outbox under that
    date. The runs are recorded in ``recovered_runs``.
    """
    book = LeaseBook.read(spark, source, as_of, policy)
    job_runs = read_table(spark, source, "job_runs")
    outputs = Outputs(spark, output_dir)
    start_date = since.date()
    as_of_date = as_of.date()
    missed_runs = _find_missed_runs(
        job_runs, DAILY_JOBS, start_of_day(start_date), as_of, _DAY
    )
    standings = resume_from_last_close(
        book, outputs, start_of_day(start_date)
    ).standings
    events = checkpoint_dataframe(
        job_events(standings, DAILY_JOBS, start_date, as_of_date, policy)
        .withColumn("scheduled_for", col("trigger_time"))
        .join(missed_runs, list(_RUN_KEY), "left_semi")
    )
    outputs.send(events, DAILY_JOBS, time_literal(as_of), start_date, as_of_date)
    _record_recovery(missed_runs, as_of, outputs)
    days_behind = datediff(date_literal(as_of_date), "trigger_date").alias(
        "days_behind"
    )
    return events.select("job_name", "customer_id", "trigger_date", "kind", days_behind)
