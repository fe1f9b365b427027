"""Tests that input tables are validated before processing."""

import pytest
from pyspark.sql.functions import lit

from leaselight import jobs, plans
from leaselight.sources import InputError, catalog_source, read_table, stream_table
from leaselight.sources.schemas import SCHEMAS
from tests.comparison import assert_matches_sql
from tests.tables import HOME, make_customer, write_tables


@pytest.fixture
def frames(spark, awkward):
    return {table: read_table(spark, awkward, table) for table in SCHEMAS}


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, frames):
    payments_df = frames["payments"].drop("paid_at").withColumn("amount", lit(1.5))

    with pytest.raises(InputError, match="paid_at is missing.*amount is double"):
        read_table(spark, {"payments": payments_df}, "payments")


def test_extra_columns_are_ignored(spark, frames):
    products_df = frames["products"].withColumn("colour", lit("red"))

    assert read_table(spark, {"products": products_df}, "products").columns == [
        *SCHEMAS["products"]
    ]


def test_stream_table_rejects_static_dataframe(spark, frames):
    with pytest.raises(InputError, match="as a stream"):
        stream_table(spark, frames, "payments")


def test_queries_run_on_catalog_tables(spark, awkward, frames):
    for table in ("customers", "products", "payments"):
        frames[table].createOrReplaceGlobalTempView(table)

    result_df = plans.delinquency_status(spark, catalog_source(spark, "global_temp"))
    assert_matches_sql(result_df, "delinquency_status", awkward)


@pytest.mark.parametrize(
    "job", [jobs.daily_billing_run, jobs.payment_trigger, jobs.payment_intake]
)
def test_job_writes_nothing_when_column_is_missing(spark, frames, tmp_path, job):
    frames["payments"] = frames["payments"].drop("amount")

    with pytest.raises(InputError, match="amount is missing"):
        job(spark, frames, output_dir=str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("tables", "message"),
    [
        ({"customers": [make_customer(7, "01-01")] * 2}, "unique customer_id, but 7"),
        ({"products": [HOME, HOME]}, "unique product_code, but 'HOME'"),
    ],
)
def test_customer_intake_fails_on_duplicate_key(spark, tmp_path, tables, message):
    source = write_tables(tmp_path / "in", **tables)

    with pytest.raises(InputError, match=message):
        jobs.customer_intake(spark, source, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
