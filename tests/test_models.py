"""Test the models against brute-force results, holdout outcomes and synthetic effects."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import to_date

from leaselight import models
from leaselight.functions.dates import in_time_range, first_of_month, start_of_day
from leaselight.models import predictions
from leaselight.models.segments import SHARE_FEATURES
from leaselight.plain_sql import build_query
from leaselight.sources import read_table
from leaselight.sources.schemas import SCHEMAS
from tests.comparison import assert_same_table, run_sql
from tests.tables import (
    at,
    make_customer,
    day,
    make_payment,
    make_product,
    rows,
    write_tables,
)

TIERS = ["CURRENT", "DUE", "FINAL_NOTICE", "RECOVERY", "OWNED"]


def count_observed_transitions(
    source_dir, get_state, num_states: int
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Count monthly state transitions and final states per product by iterating over leases."""
    sql = f"FROM ({build_query('dues_history')}) JOIN customers USING (customer_id)"
    states_by_lease = defaultdict(list)
    for row in run_sql(source_dir, sql).sort_by("billing_month").to_pylist():
        states_by_lease[row["product_code"], row["customer_id"]].append(get_state(row))
    chains = defaultdict(
        lambda: (np.zeros((num_states, num_states)), np.zeros(num_states))
    )
    for (product_code, _), states in states_by_lease.items():
        transition_counts, final_state_counts = chains[product_code]
        final_state_counts[states[-1]] += 1
        for transition in pairwise(states):
            transition_counts[transition] += 1
    return chains


def area_under_curve(scores, outcomes) -> float:
    scores = np.asarray(scores)
    outcomes = np.asarray(outcomes)
    return (np.sign(scores[outcomes][:, None] - scores[~outcomes]).mean() + 1) / 2


def transition_probabilities(counts: np.ndarray) -> np.ndarray:
    counts = counts + np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_tier_projection_matches_transition_matrix_powers(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    chains = count_observed_transitions(
        source_dir, lambda row: TIERS.index(row["tier"]), 5
    )
    expected = {
        (product_code, months_ahead, tier): lease_count
        for product_code, (transition_counts, final_state_counts) in chains.items()
        for months_ahead in range(1, 13)
        for tier, lease_count in zip(
            TIERS,
            final_state_counts
            @ np.linalg.matrix_power(
                transition_probabilities(transition_counts), months_ahead
            ),
        )
    }

    result = {
        row[:3]: row[3] for row in models.tier_projection(spark, source_dir).collect()
    }
    assert result == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_cure_probabilities_match_long_run_absorption_probabilities(
    request, spark, tables
):
    source_dir = request.getfixturevalue(tables)

    def get_arrears_level(row) -> int:
        return 0 if row["tier"] == "OWNED" else min(row["outstanding_dues"], 12)

    expected = {}
    for product_code, (transition_counts, _) in count_observed_transitions(
        source_dir, get_arrears_level, 13
    ).items():
        transition_counts[[0, 12]] = 0
        cure_probs = np.linalg.matrix_power(
            transition_probabilities(transition_counts), 2**20
        )[:, 0]
        expected |= {
            (product_code, n, transition_counts[n].sum()): cure_probs[n]
            for n in range(13)
            if transition_counts[n].any()
        }

    result = {
        row[:3]: row[3]
        for row in models.cure_probabilities(spark, source_dir).collect()
    }
    assert result == pytest.approx(expected, rel=1e-9, abs=0)


def test_risk_scores_meet_auc_threshold_on_holdout_quarter(spark, sample):
    scores = models.exclusion_risk_scores(spark, sample).toArrow()
    assert_same_table(
        scores.drop("risk_score"), run_sql(sample, build_query("exclusion_outcomes"))
    )

    risk = scores["risk_score"].to_numpy()
    assert area_under_curve(risk, scores["went_bad"]) >= 0.75
    assert 0 <= risk.min() and risk.max() <= 1


def test_forecast_beats_mean_baseline_on_holdout_quarter(spark, sample):
    result = models.collections_forecast(spark, sample).toArrow()
    outcomes = run_sql(sample, build_query("quarter_instalments"))
    assert_same_table(result.drop("forecast_instalments"), outcomes)

    actual, forecast = (result[name].to_numpy() for name in result.column_names[1:])
    assert np.mean((actual - forecast) ** 2) <= 0.8 * actual.var()
    assert forecast.mean() == pytest.approx(actual.mean(), rel=0.1)
    assert 0 <= forecast.min() and forecast.max() <= 6


@pytest.mark.parametrize(
    ("model", "prediction", "outcomes"),
    [
        (models.exclusion_risk_scores, "risk_score", "exclusion_outcomes"),
        (models.collections_forecast, "forecast_instalments", "quarter_instalments"),
    ],
)
def test_payments_after_cutoff_do_not_leak_into_predictions(
    spark, awkward, model, prediction, outcomes
):
    tables = {name: read_table(spark, awkward, name) for name in SCHEMAS}
    tables["payments"] = tables["payments"].filter(
        to_date("paid_at") < day("2025-11-01")
    )

    full, truncated = (
        model(spark, source).toArrow().sort_by("customer_id")
        for source in (awkward, tables)
    )
    assert_same_table(full.drop(prediction), run_sql(awkward, build_query(outcomes)))
    assert full[prediction].equals(truncated[prediction])


def test_saved_model_is_reused_for_later_cutoffs_and_retrained_for_earlier_ones(
    spark, awkward, tmp_path, monkeypatch
):
    initial_scores = rows(
        models.exclusion_risk_scores(spark, awkward, output_dir=tmp_path)
    )
    retrained_cutoffs = []
    monkeypatch.setattr(
        predictions, "_fit", lambda *args: retrained_cutoffs.append(args[-1])
    )

    assert (
        rows(models.exclusion_risk_scores(spark, awkward, output_dir=tmp_path))
        == initial_scores
    )
    models.exclusion_risk_scores(spark, awkward, day("01-01"), output_dir=tmp_path)
    models.exclusion_risk_scores(spark, awkward, day("2025-08-01"), output_dir=tmp_path)
    assert retrained_cutoffs == [day("2025-08-01")]


def test_segments_are_compact_and_earliest_payers_are_segment_zero(spark, sample):
    result = models.payer_segments(spark, sample).toArrow()
    assert_same_table(
        result.drop("segment"), run_sql(sample, build_query("payment_habits"))
    )

    features = np.column_stack([result[name] for name in SHARE_FEATURES])
    labels = result["segment"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * features.var(
        axis=0
    ).sum() * len(features)
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.9
    assert centroids[:, 0].argmax() == 0


def test_payment_features_match_reference_sql_on_edge_cases(spark, awkward):
    features = models.payer_segments(spark, awkward).drop("segment")

    assert_same_table(
        features.toArrow(), run_sql(awkward, build_query("payment_habits"))
    )


def test_injected_anomalies_rank_first(spark, tmp_path):
    months = [f"2025-{month:02d}-02" for month in range(3, 13)]
    normal_payments = [
        make_payment(n, month, "4350", channel="bank")
        for n in range(1, 30)
        for month in months
    ]
    recurring_large_payments = [
        make_payment(0, month, "13050", channel="bank") for month in months
    ]
    amount_outlier = make_payment(1, "04-02", "435000", channel="bank")
    channel_outlier = make_payment(2, "04-02", "4350", channel="card")
    source = write_tables(
        tmp_path,
        customers=[make_customer(n, "2025-01-15") for n in range(30)],
        payments=[
            *normal_payments,
            *recurring_large_payments,
            amount_outlier,
            channel_outlier,
            make_payment(3, "04-02", "-5"),
        ],
    )

    ranked = (
        models.payment_anomaly_scores(spark, source).orderBy("anomaly_rank").collect()
    )
    by_id = {row.payment_id: row for row in ranked}
    assert [row.anomaly_rank for row in ranked] == list(range(1, 303))
    assert [row.payment_id for row in ranked if row.decides_unlock] == [
        amount_outlier["payment_id"]
    ]
    assert ranked[0].decides_unlock
    assert (
        max(ranked, key=lambda row: row.channel_score)
        == by_id[channel_outlier["payment_id"]]
    )
    recurring_row = by_id[recurring_large_payments[-1]["payment_id"]]
    assert recurring_row.account_score < 1 < recurring_row.peer_score


def test_decides_unlock_flags_only_first_hour_reaching_full_price(spark, tmp_path):
    payments_with_refund = [
        make_payment(1, "01-10", "300"),
        make_payment(1, "01-11", "-300"),
        make_payment(1, "02-10", "300"),
    ]
    regular_payments = [
        make_payment(2, f"0{month}-10", "100") for month in (1, 2, 3, 4)
    ]
    source = write_tables(
        tmp_path,
        customers=[make_customer(1, "01-01"), make_customer(2, "01-01")],
        products=[make_product("HOME", "100", "300")],
        payments=payments_with_refund + regular_payments,
    )

    unlocking_payments = models.payment_anomaly_scores(spark, source).filter(
        "decides_unlock"
    )
    assert rows(unlocking_payments, "customer_id", "paid_at") == [
        (1, at("01-10")),
        (2, at("03-10")),
    ]


def test_anomaly_scores_are_independent_of_later_payments_and_review_period(
    spark, awkward
):
    tables = {name: read_table(spark, awkward, name) for name in SCHEMAS}
    tables["payments"] = tables["payments"].filter(
        in_time_range("paid_at", None, at("02-04 11:00"))
    )
    in_review_period = in_time_range(
        "paid_at", at("2025-06-04 10:15"), at("02-04 11:00")
    )

    full = models.payment_anomaly_scores(spark, awkward).filter(in_review_period)
    truncated = models.payment_anomaly_scores(
        spark, tables, since=at("2025-06-04 10:15")
    )
    assert rows(truncated.drop("anomaly_rank")) == rows(full.drop("anomaly_rank")) != []


def test_review_risk_meets_auc_threshold_on_reviews_after_cutoff(spark, sample):
    reviewed = (
        models.payment_review_risk(spark, sample)
        .filter("found_wrong IS NOT NULL")
        .toArrow()
    )

    assert area_under_curve(reviewed["review_risk"], reviewed["found_wrong"]) >= 0.7


def test_every_lease_receipt_has_finite_score_and_is_ranked_by_score(spark, awkward):
    receipts_sql = (
        f"SELECT payment_id FROM ({build_query('account_statements')}) WHERE amount < 0"
    )

    result = (
        models.payment_anomaly_scores(spark, awkward).toArrow().sort_by("anomaly_rank")
    )
    assert_same_table(result.select(["payment_id"]), run_sql(awkward, receipts_sql))
    scores = result["anomaly_score"].to_numpy()
    assert np.isfinite(scores).all() and (np.diff(scores) <= 0).all()


def test_recovers_synthetic_reminder_effect(spark, tmp_path):
    # The baseline payment rate on the 1st is 20%, and that day's reminder doubles it. No reminder
    # is sent in April (the run failed) or to customers with ID >= 200 (no phone number).
    customers = [make_customer(n, "03-01" if n < 100 else "03-31") for n in range(200)]
    customers += [make_customer(n, "03-31", phone_number=None) for n in range(200, 300)]
    payments = [
        make_payment(n, "04-01 12:00" if n < 100 else "05-01 12:00", "4350")
        for n in range(300)
        if n % 5 < (2 if 100 <= n < 200 else 1)
    ]
    payments += [make_payment(n, "04-10", "261000") for n in range(100)]
    run_times = [at("03-01") + timedelta(n) for n in range(66)]
    job_runs = [
        {"job_name": job_name, "scheduled_for": run_time, "run_status": "SUCCEEDED"}
        for job_name in ("bill_statement", "grace_trigger")
        for run_time in run_times
        if run_time != at("04-01")
    ]
    source = write_tables(
        tmp_path, customers=customers, payments=payments, job_runs=job_runs
    )

    effects = models.reminder_effect(spark, source).orderBy("comparison").collect()
    due_reminder_effects = [
        row for row in effects if row.message_type == "DUE_REMINDER"
    ]
    assert [
        (row.comparison, row.sent, row.withheld, row.verdict)
        for row in due_reminder_effects
    ] == [
        ("MISSED_RUN", 100, 100, "TOO_FEW"),
        ("NO_CONTACT", 100, 100, "RAISES_PAYMENT"),
    ]
    assert_allclose([row.extra_instalments for row in due_reminder_effects], 0.2)
    assert {row.extra_amount for row in due_reminder_effects} == {870}
    assert {row.verdict for row in effects if row not in due_reminder_effects} == {
        "NO_CLEAR_EFFECT"
    }


@pytest.mark.parametrize(
    ("missed", "verdict"),
    [({3, 6, 9}, "RAISES_PAYMENT"), ({3}, "TOO_FEW"), ({1, 2, 3}, "NO_CLEAR_EFFECT")],
)
def test_missed_run_effect_must_exceed_variation_between_dates(
    spark, tmp_path, missed, verdict
):
    # All customers pay every month, but in every third month fewer of them pay on the 1st.
    months = [first_of_month(day("2025-08-01"), n) for n in range(10)]
    payments = [
        make_payment(
            n,
            f"{month + timedelta(0 if n < (10 if month_index % 3 == 0 else 40) else 9)}",
            "4350",
        )
        for n in range(60)
        for month_index, month in enumerate(months)
    ]
    job_runs = [
        {
            "job_name": "bill_statement",
            "scheduled_for": start_of_day(month),
            "run_status": "SUCCEEDED",
        }
        for month_index, month in enumerate(months)
        if month_index not in missed
    ]
    customers = [make_customer(n, "2025-07-01") for n in range(60)]
    source = write_tables(
        tmp_path, customers=customers, payments=payments, job_runs=job_runs
    )

    effects = models.reminder_effect(
        spark, source, start_of_day(months[0]), at("05-20")
    )
    assert rows(effects.filter("message_type = 'DUE_REMINDER'"), "verdict") == [
        (verdict,)
    ]


def test_recovers_randomised_holdout_uplift_without_clipping_amounts(spark, tmp_path):
    # Treatment group: 40 of 100 pay, one of them the full unit price. Control group: 20 of 100 pay.
    payer_ids = [*range(1, 40), *range(100, 120)]
    payments = [
        make_payment(0, "04-02", "261000"),
        *(make_payment(n, "04-02", "4350") for n in payer_ids),
    ]
    message_log = [
        {
            "attempt_id": n,
            "customer_id": n,
            "message_type": "DUE_REMINDER",
            "trigger_date": day("04-01"),
            "delivery_status": (
                ["DELIVERED", "FAILED", None][n % 3] if n < 100 else "WITHHELD"
            ),
        }
        for n in range(200)
    ]
    customers = [make_customer(n, "03-01") for n in range(200)]
    source = write_tables(
        tmp_path, customers=customers, payments=payments, message_log=message_log
    )

    (uplift,) = models.message_uplift(spark, source).collect()
    assert (uplift.sent, uplift.withheld, uplift.verdict) == (
        100,
        100,
        "RAISES_PAYMENT",
    )
    assert uplift.extra_payers == 0.2
    assert uplift.extra_amount == (261000 + 19 * 4350) / 100
