"""Derive job run outcomes and missed runs from the scheduler log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count


def aggregate_run_outcomes(job_runs: DataFrame) -> DataFrame:
    """Count the ``attempts`` per job and scheduled time, and flag whether any ``succeeded``."""
    return job_runs.groupBy("job_name", "scheduled_for").agg(
        count("*").alias("attempts"),
        bool_or(col("run_status") == "SUCCEEDED").alias("succeeded"),
    )


def find_missed_runs(expected_runs: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Return expected runs that never succeeded, with ``failed_attempts`` (0 if not attempted)."""
    return (
        expected_runs.join(
            aggregate_run_outcomes(job_runs), ["job_name", "scheduled_for"], "left"
        )
        .filter("succeeded IS NOT TRUE")
        .selectExpr(
            "job_name", "scheduled_for", "coalesce(attempts, 0) AS failed_attempts"
        )
    )
