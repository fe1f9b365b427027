"""Tables shared by the jobs under a single output directory."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from leaselight.functions.dates import in_date_range
from leaselight.jobs.events import DEVICE_JOBS, MESSAGE_JOBS
from leaselight.operators import dispatch
from leaselight.session import run_concurrently
from leaselight.sinks.append_only import AppendOnlyTable
from leaselight.sinks.file_log import FileLog
from leaselight.sinks.run_log import RunLog
from leaselight.sinks.workspace import resolve_output_folder
from leaselight.sources.schemas import SCHEMAS

_LINEAGE_COLUMNS = {"job_name": "string", "written_by": "timestamp_ntz"}
_REJECTION_COLUMNS = {"job_name": "string", "reason": "string"}


class Outputs:
    """The device and message outboxes, the customer and payment quarantine tables, and the run log.

    Each table has one directory per job, so different jobs can append concurrently. Within each
    directory, outboxes are partitioned by trigger date and quarantine tables by rejection reason.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir)
        self.run_log = RunLog(spark, f"{self.folder}/run_log")
        self.device_outbox = AppendOnlyTable(
            spark,
            f"{self.folder}/device_outbox",
            dispatch.INSTRUCTION_COLUMNS | _LINEAGE_COLUMNS,
            key=("dedup_key",),
            partition_by="trigger_date",
        )
        self.message_outbox = AppendOnlyTable(
            spark,
            f"{self.folder}/message_outbox",
            dispatch.MESSAGE_COLUMNS | _LINEAGE_COLUMNS,
            key=dispatch.MESSAGE_KEY,
            partition_by="trigger_date",
        )
        self.rejected_customers = AppendOnlyTable(
            spark,
            f"{self.folder}/rejected_customers",
            SCHEMAS["customers"] | _REJECTION_COLUMNS,
            key=("customer_id", "reason"),
            partition_by="reason",
        )
        self.rejected_payments = AppendOnlyTable(
            spark,
            f"{self.folder}/rejected_payments",
            SCHEMAS["payments"] | _REJECTION_COLUMNS,
            key=("payment_id",),
            partition_by="reason",
        )

    def file_log(self, step_name: str) -> FileLog:
        """Return the log of input files that a step has already processed."""
        return FileLog(self.spark, f"{self.folder}/file_log/{step_name}")

    def send(
        self,
        events: DataFrame,
        job_names: Iterable[str],
        run_time: Column,
        first_day: date,
        last_day: date,
    ) -> None:
        """Append each job's events to its outboxes. All events must fall within the date range."""
        events_with_lineage = events.withColumn("written_by", run_time)
        in_range = in_date_range("trigger_date", first_day, last_day)
        routes = (
            (self.device_outbox, DEVICE_JOBS, dispatch.device_instructions),
            (self.message_outbox, MESSAGE_JOBS, dispatch.messages),
        )
        append_tasks = [
            partial(
                outbox.section("job_name", job_name).append_new,
                transform(events_with_lineage.filter(col("job_name") == job_name)),
                in_range,
            )
            for job_name in job_names
            for outbox, producer_jobs, transform in routes
            if job_name in producer_jobs
        ]
        run_concurrently(self.spark, *append_tasks)
