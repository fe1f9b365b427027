"""Test that historical payments feed review risk features without being scored themselves."""

from leaselight import models
from tests.plans import written_frames
from tests.tables import at, make_customer, make_payment, rows, write_tables


def test_historical_payments_feed_features_but_are_scored_only_if_reviewed(
    spark, tmp_path
):
    # The receipt numbers are synthetic.
    historical_payments = [
        make_payment(
            1,
            f"2025-0{month}-03 10:00",
            "4350.00",
            channel="bank",
            receipt_ref=f"R{month}",
        )
        for month in range(2, 9)
    ]
    unmatched_payment = make_payment(99, "2025-03-03 10:00", "10.00", receipt_ref="S")
    refund = make_payment(1, "2025-03-04 10:00", "-10.00", receipt_ref="S")
    reused_receipt_payment = make_payment(
        1, "01-03 10:00", "4350.00", channel="card", receipt_ref=" r2"
    )
    new_receipt_payment = make_payment(
        1, "02-03 10:00", "4350.00", channel="bank", receipt_ref="S"
    )
    review = {
        "review_id": 1,
        "payment_id": historical_payments[3]["payment_id"],
        "reviewed_at": at("2025-09-01"),
        "outcome": "GENUINE",
    }
    source = write_tables(
        tmp_path,
        customers=[make_customer(1, "2025-01-01")],
        payments=[
            *historical_payments,
            unmatched_payment,
            refund,
            reused_receipt_payment,
            new_receipt_payment,
            new_receipt_payment,
        ],
        payment_reviews=[review],
    )

    with written_frames() as frames:
        result = models.payment_review_risk(spark, source)

    assert rows(result, "payment_id", "reused_receipt", "new_channel") == [
        (reused_receipt_payment["payment_id"], True, True),
        (new_receipt_payment["payment_id"], False, False),
    ]
    assert {frame.count() for frame in frames if "account_score" in frame.columns} == {
        3
    }
