"""Tests that large inputs use more tasks than the session default without changing results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from leaselight import LeaseBook, partitioning
from leaselight.cli import COMMANDS
from leaselight.defaults import MODEL_CUTOFF, RUN_TIME
from leaselight.models import features
from leaselight.models.segments import payment_habits
from leaselight.operators import skew
from tests.comparison import assert_matches_sql, assert_same_table
from tests.plans import physical_plan, written_frames
from tests.tables import make_customer, day, make_payment, rows, write_tables

PAYMENT = "payment_id"
CUSTOMER = "customer_id"
HOUR = "customer_id, payment_hour"

# The group-by, join and sort keys each query uses on data that scales with payment volume.
EXPECTED_SHUFFLE_KEYS = {
    "collections_cube": [PAYMENT, "customer_id, payment_month, channel", CUSTOMER],
    "payment_anomaly_scores": [PAYMENT, f"{HOUR}, channel", CUSTOMER],
    "payment_review_risk": [PAYMENT, f"{HOUR}, channel", CUSTOMER],
    "notice_response": [PAYMENT, HOUR, CUSTOMER],
    "stream_device_outbox": [
        PAYMENT,
        HOUR,
        CUSTOMER,
        f"payment_month, bucket, {HOUR}, revision",
    ],
    "stream_unconfirmed_payments": ["is_payment, record_id", f"{HOUR}, instant", HOUR],
    "stream_payment_sessions": [PAYMENT, "customer_id, slot", CUSTOMER],
    "collections_forecast": [PAYMENT, HOUR, CUSTOMER],
    "exclusion_risk_scores": [PAYMENT, HOUR, CUSTOMER],
    "arrival_trigger": [PAYMENT, HOUR, CUSTOMER, "trigger_date, dedup_key"],
    "stream_hourly_payments": [
        PAYMENT,
        HOUR,
        f"{HOUR}, payment_month",
        f"payment_month, {HOUR}",
    ],
    "outbox_backfill": [PAYMENT, HOUR, CUSTOMER, "trigger_month, customer_id"],
}


def get_sized_shuffle_keys(dfs) -> set[str]:
    """Return the keys of shuffles above the session's partition count that AQE won't coalesce."""
    default_partitions = int(
        dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    plans = re.sub(r"#\d+L?| ASC NULLS FIRST", "", "".join(map(physical_plan, dfs)))
    shuffles = re.findall(r"Exchange \w+\((.*), (\d+)\), REPARTITION_BY_NUM", plans)
    return {
        keys
        for keys, num_partitions in shuffles
        if int(num_partitions) > default_partitions
    }


def test_task_count_scales_with_row_count(spark):
    counts = [
        partitioning.task_count(spark, n * partitioning.TASK_ROWS)
        for n in (0, 1, 50, 500)
    ]

    assert counts == [None, None, 50, 500]


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_KEYS)
def test_large_input_is_repartitioned_with_same_result(
    spark, awkward, monkeypatch, name
):
    expected = COMMANDS[name](spark, awkward).toArrow()
    monkeypatch.setattr(partitioning, "TASK_ROWS", 1)
    monkeypatch.setattr(partitioning, "MOST_TASKS", 11)

    with written_frames() as written_dfs:
        result_df = COMMANDS[name](spark, awkward)

    assert get_sized_shuffle_keys([result_df, *written_dfs]) >= set(
        EXPECTED_SHUFFLE_KEYS[name]
    )
    assert expected.num_rows > 0
    assert_same_table(result_df.toArrow(), expected)


def test_outbox_compares_materialized_windows_without_recomputing(spark, awkward):
    with written_frames() as written_dfs:
        COMMANDS["stream_device_outbox"](spark, awkward)

    plans = [physical_plan(df) for df in written_dfs if "revision" in df.columns]
    assert plans and not any("first_charge_cents" in plan for plan in plans)


def test_payment_features_repartition_when_leases_cannot_be_broadcast(
    spark, awkward, monkeypatch
):
    expected = payment_habits(LeaseBook.read(spark, awkward, RUN_TIME)).toArrow()
    monkeypatch.setattr(partitioning, "TASK_ROWS", 1)
    monkeypatch.setattr(partitioning, "MOST_TASKS", 11)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)

    features_df = payment_habits(LeaseBook.read(spark, awkward, RUN_TIME))

    assert get_sized_shuffle_keys([features_df]) == {
        PAYMENT,
        "customer_id, slice_id",
        "customer_id, month",
    }
    assert_same_table(features_df.toArrow(), expected)


def test_ingestion_lag_repartitions_large_input_and_counts_all_rows(
    spark, awkward, monkeypatch
):
    exact_cols = ("feed", "channel", "payments", "max_seconds")
    expected = (
        COMMANDS["ingestion_lag_percentiles"](spark, awkward)
        .select(*exact_cols)
        .toArrow()
    )
    monkeypatch.setattr(partitioning, "TASK_ROWS", 1)
    monkeypatch.setattr(partitioning, "MOST_TASKS", 11)

    lags_df = COMMANDS["ingestion_lag_percentiles"](spark, awkward)

    assert get_sized_shuffle_keys([lags_df]) == {PAYMENT}
    assert_same_table(lags_df.select(*exact_cols).toArrow(), expected)


@pytest.mark.parametrize("leases", [100, 400])
def test_task_size_is_bounded_for_old_leases_with_few_payments(
    spark, tmp_path, monkeypatch, leases
):
    write_tables(
        tmp_path,
        customers=[make_customer(n, "2020-11-15") for n in range(leases)],
        payments=[
            make_payment(n, "2021-01-10", "4350.00") for n in range(0, leases, 10)
        ],
    )
    book = LeaseBook.read(spark, tmp_path, RUN_TIME)
    expected = rows(features.build_examples(book, MODEL_CUTOFF))
    monkeypatch.setattr(partitioning, "TASK_ROWS", 600)

    examples_df = features.build_examples(book, MODEL_CUTOFF)

    rows_per_task_df = examples_df.groupBy(spark_partition_id()).count()
    assert rows_per_task_df.agg(F.max("count")).first()[0] <= partitioning.TASK_ROWS
    assert len(expected) == 20 * leases
    assert rows(examples_df) == expected


def test_backfill_task_size_is_bounded_for_leases_without_payments(
    spark, tmp_path, monkeypatch
):
    customers = [make_customer(n, "2025-11-15") for n in range(400)]
    source = write_tables(tmp_path / "in", customers=customers)
    monkeypatch.setattr(partitioning, "TASK_ROWS", 500)

    totals_df = COMMANDS["outbox_backfill"](spark, source, output_dir=tmp_path)

    history_df = spark.read.parquet(str(tmp_path / "outbox_history"))
    rows_per_file_df = history_df.groupBy("_metadata.file_path").count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] <= 2 * partitioning.TASK_ROWS
    assert_matches_sql(totals_df, "outbox_backfill", source)


@pytest.mark.parametrize("has_leases", [True, False])
def test_backfill_repartitioning_preserves_results_for_edge_cases(
    spark, tmp_path, monkeypatch, has_leases
):
    customer = make_customer(1, "01-10")
    payment = make_payment(1, "02-15", "4350")
    customers = [
        customer,
        customer,
        make_customer(2, None),
        make_customer(3, "03-01") | {"customer_id": None},
    ]
    payments = [
        payment,
        payment,
        make_payment(None, "02-15", "1"),
        make_payment(1, "2025-06-01", "9000"),
    ]
    write_tables(tmp_path, customers=customers if has_leases else [], payments=payments)
    expected = rows(
        COMMANDS["outbox_backfill"](spark, tmp_path, first_month=day("2025-01-01"))
    )
    monkeypatch.setattr(partitioning, "TASK_ROWS", 1)
    monkeypatch.setattr(partitioning, "MOST_TASKS", 11)

    totals_df = COMMANDS["outbox_backfill"](
        spark, tmp_path, first_month=day("2025-01-01")
    )

    assert bool(expected) == has_leases
    assert rows(totals_df) == expected


def test_repartition_by_size_splits_skewed_partition_and_combines_small_ones(spark):
    df = spark.range(10_000).selectExpr(
        "id", "CASE WHEN id < 2000 THEN id % 20 END AS part"
    )
    sizes = dict(rows(df.groupBy(partitioning.partition_code("part")).count()))

    repartitioned_df = partitioning.repartition_by_size(df, 10, ["part"], sizes, "id")

    with_task_id_df = repartitioned_df.withColumn("task", spark_partition_id())
    assert all(
        800 < size < 1200 for _, size in rows(with_task_id_df.groupBy("task").count())
    )
    assert with_task_id_df.select("task", "part").distinct().count() < 10 + len(sizes)
    assert rows(repartitioned_df) == rows(df)


def test_repartition_by_size_keeps_rows_in_partitions_of_unknown_size(spark):
    df = spark.range(100).selectExpr("id", "id % 4 AS part")
    sizes = dict(
        rows(df.filter("id = 1").groupBy(partitioning.partition_code("part")).count())
    )

    assert rows(partitioning.repartition_by_size(df, 3, ["part"], sizes, "id")) == rows(
        df
    )
