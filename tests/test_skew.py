"""Tests that the skew helpers match standard Spark results and spread hot keys across tasks."""

from contextlib import contextmanager
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from leaselight import LeaseBook, audits
from leaselight.cli import COMMANDS
from leaselight.operators import skew
from leaselight.operators.components import find_connected_components
from leaselight.operators.intake import (
    filter_rejected,
    validate_payments,
    validate_suspect_payments,
    find_unknown_accounts,
)
from tests.comparison import assert_matches_sql, assert_same_table
from tests.tables import at, make_customer, rows, write_tables


@contextmanager
def adaptive_settings(spark, settings: dict[str, str]):
    previous = {name: spark.conf.get(f"spark.sql.adaptive.{name}") for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(f"spark.sql.adaptive.{name}", value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(f"spark.sql.adaptive.{name}", value)


@pytest.fixture
def crowd(spark):
    """Yield 60,000 skewed rows, half with key 0, while AQE partition coalescing is disabled."""
    key_expr = "if(id % 2 = 0, 0, id % 999) AS key"
    with adaptive_settings(spark, {"coalescePartitions.enabled": "false"}):
        yield spark.range(60_000, numPartitions=8).selectExpr(
            "id", key_expr, "hash(id) AS x"
        )


def assert_equal_and_balanced(actual_df, expected_df):
    actual = actual_df.withColumn("task", spark_partition_id()).toArrow()
    assert_same_table(actual.select(expected_df.columns), expected_df.toArrow())
    assert (
        max(actual["task"].value_counts().field("counts").to_pylist())
        < actual.num_rows / 4
    )


def test_salted_join_balances_hot_key(spark, crowd):
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS value")

    joined_df = skew.salted_join(crowd, lookup_df, ["key"], "id", crowded_rows=200)
    assert_equal_and_balanced(joined_df, crowd.join(lookup_df, "key"))


@pytest.mark.parametrize(("limit", "is_salted"), [(10**6, False), (10**3, True)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, crowd, capsys, limit, is_salted
):
    lookup_df = spark.range(10).selectExpr("id AS key", "repeat('x', 500) AS value")

    joined_df = skew.skew_join(crowd, lookup_df, ["key"], "id", limit)
    joined_df.explain()
    crowd.join(skew.with_join_hint(lookup_df, limit), "key").explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == 2 * is_salted
    assert joined_df.count() == crowd.join(lookup_df, "key").count()


def test_aqe_splits_skewed_join_with_oversized_lookup(spark, crowd):
    keys_df = crowd.select("key").distinct()
    low_skew_thresholds = {
        "skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "skewJoin.skewedPartitionFactor": "2",
        "advisoryPartitionSizeInBytes": "10KB",
    }

    with adaptive_settings(spark, low_skew_thresholds):
        joined_df = crowd.join(
            skew.with_join_hint(keys_df, limit=0), "key", "left_semi"
        )
        assert_equal_and_balanced(joined_df, crowd)


@pytest.fixture
def plain_session(spark, monkeypatch):
    """Return a session with AQE and auto-broadcast disabled, treating every lookup as large."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "CROWDED_ROWS", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "name", ["payment_trigger", "lifecycle_comms", "refund_exposure", "payment_intake"]
)
def test_jobs_match_sql_with_large_lookups(plain_session, awkward, name):
    assert_matches_sql(COMMANDS[name](plain_session, awkward), name, awkward)


def test_payments_with_hot_or_null_customer_id_are_balanced(plain_session):
    payments_df = plain_session.range(30_000, numPartitions=8).selectExpr(
        "id AS payment_id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS customer_id",
        "TIMESTAMP_NTZ '2026-01-01' AS paid_at",
        "1 AS amount",
    )
    customers_df = plain_session.range(900).toDF("customer_id")
    book = LeaseBook(customers_df, customers_df, payments_df, at("05-05"))
    matched_df = payments_df.filter("customer_id < 900")

    assert_equal_and_balanced(book.only(customers_df).payments, matched_df)
    validated_df = validate_payments(
        payments_df, find_unknown_accounts(payments_df, customers_df), book.as_of
    )
    assert_equal_and_balanced(validated_df, payments_df)


@pytest.mark.parametrize(
    ("filter_words", "most_left"), [(1, 30_000), (100, 3000), (1 << 21, 1001)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    plain_session, monkeypatch, filter_words, most_left
):
    monkeypatch.setattr(skew, "FILTER_WORDS", filter_words)
    large_df = plain_session.range(-15_000, 15_000).selectExpr(
        "nullif(id, 1) AS key", "id"
    )
    small_df = plain_session.range(-15_000, 15_000, 30).selectExpr("int(id) AS key")
    lookup = skew.Lookup(small_df, ["key"])

    assert 1000 <= lookup.thinned(large_df).count() <= most_left
    assert_same_table(
        lookup.joined_to(large_df, "id").toArrow(),
        large_df.join(small_df, "key").toArrow(),
    )


def test_only_suspect_payments_are_shuffled_for_quarantine(plain_session):
    payments_df = plain_session.range(30_000).selectExpr(
        "id AS payment_id",
        "nullif(id % 1000, 5) AS customer_id",
        "if(id % 701 = 0, NULL, TIMESTAMP_NTZ '2026-01-01') AS paid_at",
        "nullif(id % 703, 0) AS amount",
    )
    unknown_accounts = find_unknown_accounts(
        payments_df, plain_session.range(990).toDF("customer_id")
    )

    suspect_df = validate_suspect_payments(payments_df, unknown_accounts, at("05-05"))

    expected = filter_rejected(
        validate_payments(payments_df, unknown_accounts, at("05-05"))
    ).toArrow()
    assert_same_table(filter_rejected(suspect_df).toArrow(), expected)
    assert suspect_df.count() == expected.num_rows


def test_group_totals_balance_hot_key(crowd):
    aggs = {"size": count("*"), "lowest": F.min("x")}
    window_cols = {
        name: agg.over(Window.partitionBy("key")) for name, agg in aggs.items()
    }

    result_df = skew.with_group_totals(crowd, "key", aggs, "id")
    assert_equal_and_balanced(result_df, crowd.withColumns(window_cols))


def test_group_totals_are_correct_when_hot_keys_exceed_broadcast_limit(
    crowd, monkeypatch
):
    monkeypatch.setattr(skew, "CROWDED_KEYS", 3)
    expected_df = crowd.withColumn("lowest", F.min("x").over(Window.partitionBy("key")))

    result_df = skew.with_group_totals(
        crowd, "key", {"lowest": F.min("x")}, "id", crowded_rows=5
    )
    assert_equal_and_balanced(result_df, expected_df)


def test_running_sums_balance_hot_key(crowd):
    window = Window.partitionBy("key").orderBy("x", "id")
    sums = {"line": lit(1), "total": col("x")}
    window_cols = {name: F.sum(value).over(window) for name, value in sums.items()}

    result_df = skew.with_running_sums(crowd, "key", ["x", "id"], sums)
    assert_equal_and_balanced(result_df, crowd.withColumns(window_cols))


def test_connected_components_handle_long_chain_and_high_degree_node(spark):
    chain = Random(3).sample(range(1000, 1300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(500, neighbour) for neighbour in range(400, 500)] + [(2, 1), (2, 1)]
    edges_df = spark.sql(
        f"SELECT * FROM VALUES {str(edges)[1:-1]} AS links(node, neighbour)"
    )

    assert rows(
        find_connected_components(edges_df, crowded_rows=50), "node", "root"
    ) == [
        (2, 1),
        *((node, 400) for node in range(401, 501)),
        *((node, 1000) for node in range(1001, 1300)),
    ]


def test_accounts_link_transitively_and_ignore_placeholder_contacts(spark, tmp_path):
    customers = [
        make_customer(1, "03-01", phone_number="+000 111 222", email="none"),
        make_customer(
            2, "02-01", phone_number="(000)111-222", email="shared@example.invalid"
        ),
        make_customer(3, None, phone_number="12345", email=" SHARED@example.invalid"),
        make_customer(4, "04-01", phone_number="12345", email="none"),
    ]

    assert rows(
        audits.linked_accounts(spark, write_tables(tmp_path, customers=customers))
    ) == [
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 1, 3, False),
        (4, 4, 1, False),
    ]
