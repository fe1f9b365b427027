"""Tests that output tables stay consistent after repeated and interrupted writes."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from leaselight.sinks import versioned
from leaselight.sinks.append_only import AppendOnlyTable
from leaselight.sinks.run_log import RunLog
from leaselight.sinks.versioned import Journal, MonthlyTable, SnapshotTable, UpsertTable
from leaselight.sinks.workspace import create_scratch_folder, get_shared_folder
from tests.tables import at, day, rows

COLUMNS = {"id": "int", "value": "string", "month": "date"}


@pytest.fixture
def records(spark):
    """Return a DataFrame factory: ``a=1`` creates a row with value "a", id 1 and month 1."""

    def build(**ids: int):
        values = ", ".join(
            f"({n}, '{value}', make_date(2026, {n}, 1))" for value, n in ids.items()
        )
        return spark.sql(f"SELECT * FROM VALUES {values} AS records(id, value, month)")

    return build


@pytest.fixture
def table(spark, tmp_path):
    return lambda kind, name="table": kind(
        spark, f"{tmp_path}/{name}", COLUMNS, ("id",), "month"
    )


def values(df) -> str:
    return "".join(value for (value,) in rows(df, "value"))


@pytest.mark.parametrize(
    "kind", [AppendOnlyTable, Journal, MonthlyTable, SnapshotTable, UpsertTable]
)
def test_unwritten_table_is_empty_with_declared_schema(table, kind):
    assert dict(table(kind).read().dtypes) == COLUMNS
    assert table(kind).read().isEmpty()


def test_append_skips_existing_keys(table, records):
    outbox = table(AppendOnlyTable)
    outbox.append_new(records(a=1).limit(0))
    outbox.append_new(records(a=1, b=2))
    outbox.append_new(records(x=2, c=3))

    assert values(outbox.read()) == "abc"


def test_append_does_not_commit_temp_files_from_killed_writer(table, records, tmp_path):
    table(AppendOnlyTable, "other").append_new(records(a=1))
    stale_task_dir = tmp_path / "table/_temporary/0/task_202601010000_0000_m_000000"
    shutil.copytree(
        tmp_path / "other/month=2026-01-01", stale_task_dir / "month=2026-01-01"
    )
    outbox = table(AppendOnlyTable)

    outbox.append_new(records(a=1, b=2))
    assert values(outbox.read()) == "ab"


def test_merge_inserts_updates_and_deletes(table, records):
    target = table(UpsertTable)
    target.merge(records(a=1, b=2, c=3), "first")
    target.merge(
        records(d=2, x=3, e=4).withColumn("is_deleted", col("id") == 3), "second"
    )
    target.merge(records(f=4), "third")

    assert values(target.read()) == "adf"


def test_merge_is_idempotent_per_label(table, records):
    target = table(UpsertTable)
    target.merge(records(a=1), "first")
    target.merge(records(b=1), "second")
    target.merge(records(a=1), "first")

    assert values(target.read()) == "b"


def test_failed_merge_preserves_last_version_and_can_be_retried(table, records):
    target = table(UpsertTable)
    target.merge(records(a=1), "first")
    failing_df = records(b=1).withColumn("value", raise_error("stop").cast("string"))
    with pytest.raises(PySparkException):
        target.merge(failing_df, "second")
    assert values(target.read()) == "a"

    target.merge(records(b=1), "second")
    assert values(target.read()) == "b"


def test_read_ignores_files_without_success_marker(table, records, tmp_path):
    table(UpsertTable, "other").merge(records(x=1), "first")
    shutil.copytree(
        tmp_path / "other", tmp_path / "table", ignore=shutil.ignore_patterns("*_SUC*")
    )
    target = table(UpsertTable)
    assert target.read().isEmpty()

    target.merge(records(a=1), "first")
    assert values(target.read()) == "a"


def test_compaction_preserves_current_rows_and_labels(table, records, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    target = table(UpsertTable)
    target.merge(records(a=1, b=2), "first")
    target.merge(records(b=2).withColumn("is_deleted", lit(True)), "second")
    target.merge(records(c=3), "third")

    assert all("compacted" in file for file in target.read().inputFiles())
    assert values(target.read()) == "ac"
    assert target.labels() == ["first", "second", "third"]


def test_replace_months_overwrites_only_given_range_including_empty_months(
    table, records
):
    history = table(MonthlyTable)
    history.replace_months(
        records(a=1, b=2, c=3, d=4), day("01-01"), day("04-01"), "first"
    )
    history.replace_months(records(x=1, e=2), day("02-01"), day("03-01"), "second")

    assert values(history.read()) == "ade"


def test_snapshot_overwrites_entire_table(table, records):
    snapshot = table(SnapshotTable)
    snapshot.replace(records(a=1, b=2), "today")
    snapshot.replace(records(c=2), "today")

    assert values(snapshot.read()) == "c"


@pytest.mark.parametrize("compact_after", [1, 500])
def test_journal_deduplicates_within_and_across_batches(
    table, records, monkeypatch, compact_after
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", compact_after)
    journal = table(Journal)
    second_batch_df = records(b=2, c=3).union(records(c=3))

    assert values(journal.admit(records(a=1, b=2), "batch-0")) == "ab"
    assert values(journal.admit(second_batch_df, "batch-1")) == "c"
    assert values(journal.admit(second_batch_df, "batch-1")) == "c"
    assert values(journal.admit(second_batch_df, "batch-2")) == ""
    assert values(journal.read()) == "abc"


def test_run_log_tracks_finished_runs(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    log.record("bills", at("05-01"), 3)
    log.record("bills", at("04-28"), 0)
    log.record("bills", at("05-01"), 99)

    assert log.is_finished("bills", at("04-28")) and not log.is_finished(
        "bills", at("04-25")
    )
    assert (log.last_finished("bills"), log.last_finished("graces")) == (
        at("05-01"),
        None,
    )
    assert rows(log.read()) == [("bills", at("04-28"), 0), ("bills", at("05-01"), 3)]


def test_scratch_folder_is_under_shared_folder(spark):
    assert create_scratch_folder(spark).startswith(get_shared_folder(spark))


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
