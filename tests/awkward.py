"""Generate small input tables with a high proportion of edge cases.

All names, addresses, messages and API responses are synthetic test data, and many are intentionally
malformed.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from leaselight.functions.dates import first_of_month, start_of_day, start_of_hour
from tests.tables import HOME, Record, make_customer, make_product

PRODUCTS = [
    HOME,
    make_product("SHORT", "100.03", "650.00"),
    make_product("FREE", "0.00", "900.00"),
    make_product("PENNY", "0.01", "0.20"),
    make_product("CHEAP", "500.00", "120.00"),
    make_product("PLANT", "300000.00", "3000000.01"),
    make_product("UNSOLD", "10.00", "100.00"),
]

PRICE_STEPS = [
    ("HOME", 2, "4800.50"),
    ("HOME", 4, "0.00"),
    ("HOME", 5, "90000.00"),
    ("SHORT", 1, "33.33"),
    ("FREE", 2, "70.00"),
    ("PLANT", 0, "1000.00"),
    ("PLANT", 3, "2000.00"),
    ("GONE", 2, "5.00"),
]

TEMPLATES = {
    "INVOICE": "{owner_name}:\n{amount_due} by {due_date}, {amount_due}! 100% %s %1$s {other}",
    "BILL_REMINDER": "{{owner_name}} {account_number}{due_date} \\1 $1",
    "FIRST_WARNING": "{owner_name} owes {amount_due} by {due_date} ☀ {",
    "WELCOME": "",
    "FINAL_NOTICE": "{Owner_Name} { owner_name } {account_number}",
    "stability": "A type in the wrong case",
}

RESPONSES = [
    None,
    "",
    "null",
    '[{"error": {"code": "IN_LIST"}}]',
    "<html>No upstream</html>",
    "{}",
    '{"error": {"code": "BUSY"}, "unit": {"firmware": "1.0"}}',
    '\n{"unit": {"signal_dbm": "weak", "firmware": "2.0-rc"},\n "error": {"code": "busy"}} ',
    '{"unit": {"firmware": "1.0"}, "error": {"code": "CUT"',
    '{"error": {"code": "TRAILED"}} and more',
    '{"error": {"code": "FIRST"}}, {"error": {"code": "SECOND"}}',
    '{"error": {"code": "CLOSED"}}]',
    "{'error': {'code': 'QUOTED'}}",
    '{"error": {"code": 503}, "unit": {"firmware": 2.5}}',
    '{"error": "down", "unit": {"firmware": "3.0"}}',
    '{"error": {"code": ""}, "unit": null}',
    '{"Error": {"code": "CASE"}, "unit": {"firmware": {"major": "1"}}}',
    '{"error": {"code": "\\u00e9 \\"x\\""}, "extra": [1, {"code": "NO"}]}',
    '{"error": {"code": "TWICE"}, "x": 1, "x": {"y": 1, "y": 2}}',
]

_END = datetime(2026, 5, 20)
_TICK = timedelta(microseconds=1)
_CENT = Decimal("0.01")

# Event time offsets from midnight, on or near day, hour and session boundaries.
_TIMES = [
    *(timedelta(minutes=minute) for minute in (0, 0, 30, 600, 630, 660, 1380, 1410)),
    *(timedelta(minutes=minute) - _TICK for minute in (600, 1440)),
    timedelta(minutes=690) + _TICK,
]
_DELAYS = [
    *(timedelta(seconds=second) for second in (-90.5, 0, 0, 5, 5, 1800, 3600, 7200)),
    *(timedelta(hours=hour) + _TICK for hour in (1, 2)),
    *(timedelta(days=days) for days in (2, 17, 40)),
]


def _generate_phone(rng: Random) -> str | None:
    number = f"{rng.randrange(150):06d}"
    return rng.choice([None, "", "n/a", number, f"+000 {number}", f" (000)-{number} "])


def _generate_customers(rng: Random, size: int) -> list[Record]:
    milestone_dates = [
        date(2026, 5, 5) - timedelta(days) for days in (0, 1, 90, 365, 900, 1825)
    ]
    records = []
    for customer_id in range(1, size + 1):
        recent_date, old_date = (
            _END.date() - timedelta(rng.randrange(days)) for days in (300, 2100)
        )
        registration_date = rng.choice(
            [recent_date, recent_date, old_date, rng.choice(milestone_dates)]
        )
        email = f"box{rng.randrange(120)}@example.invalid"
        product_codes = [product["product_code"] for product in PRODUCTS[:-1]] * 4 + [
            "HOME"
        ] * 10
        records.append(
            make_customer(
                customer_id,
                None if rng.random() < 0.03 else registration_date.isoformat(),
                owner_name=rng.choice(
                    [" Ana\t", "{account_number}", '50% "Zoë" $1 \\', "灯"]
                ),
                phone_number=_generate_phone(rng),
                email=rng.choice([None, " ", "none", email, f" {email.upper()}"]),
                product_code=rng.choice([*product_codes, None, "home", "HOME "]),
                service_area=rng.choice([None, "North", "north ", "South"]),
            )
        )
    records[1]["account_number"] = records[2]["account_number"].lower()
    records[3]["account_number"] = "--"
    return records


def _amount(rng: Random, product: Record) -> Decimal:
    emi = product["monthly_emi"] or Decimal(300)
    price = product["unlock_price"]
    common_amounts = [
        emi,
        emi,
        emi,
        emi,
        emi,
        2 * emi,
        emi / 2,
        emi - _CENT,
        _CENT,
        Decimal(0),
        -emi,
    ]
    rare_amounts = [price, price / 2, -price, 7 * emi]
    return rng.choice(rare_amounts if rng.random() < 0.04 else common_amounts).quantize(
        _CENT
    )


def _generate_payments(rng: Random, customers: list[Record]) -> list[Record]:
    products_by_code = {product["product_code"]: product for product in PRODUCTS}
    records = []
    for customer in customers:
        start_month = first_of_month(
            customer["registration_date"] or date(2025, 9, 1), -1
        )
        payment_rate = rng.choice([0, 0.3, 1, 1.5, 2.5])
        months = (first_of_month(start_month, n) for n in range(80))
        for month in (month for month in months if month < _END.date()):
            payment_days = rng.sample(
                [1, 2, 3, 4, 4, 5, 6, 7, 19, 20, 24, 25, 27, 28, 30, 31], 2
            )
            for _ in range(round(rng.random() * 2 * payment_rate)):
                paid_at = start_of_day(month) + timedelta(rng.choice(payment_days) - 1)
                paid_at += rng.choice(_TIMES)
                receipt = f"r{rng.randrange(4000)}"
                account_ref = rng.choice(customers[:8])["account_number"].replace(
                    "-", " "
                )
                record = {
                    "customer_id": customer["customer_id"]
                    + 9000 * (rng.random() < 0.02),
                    "paid_at": paid_at,
                    "amount": _amount(
                        rng, products_by_code.get(customer["product_code"], HOME)
                    ),
                    "channel": rng.choice(
                        [None, " ", "bank", " Bank ", "agent", "unknown"]
                    ),
                    "receipt_ref": rng.choice(
                        [" ", "CASH", receipt, f" {receipt.upper()}"]
                    ),
                    "payer_phone": _generate_phone(rng),
                    "account_ref": rng.choice([None, "", "solar", account_ref]),
                }
                record = {
                    k: None if rng.random() < 0.02 else v for k, v in record.items()
                }
                records.append(record | {"received_at": paid_at + rng.choice(_DELAYS)})
    # Sentinel timestamps that some payment collectors use for "unknown".
    records[10]["paid_at"], records[20]["paid_at"] = datetime.min, datetime(
        1969, 12, 31, 23, 59
    )
    rng.shuffle(records)
    return [
        record | {"payment_id": payment_id} for payment_id, record in enumerate(records)
    ]


def _generate_calls(rng: Random, payments: list[Record]) -> list[Record]:
    records = []
    for payment in (row for row in payments if row["customer_id"] and row["paid_at"]):
        hour = start_of_hour(payment["paid_at"])
        for _ in range(rng.randrange(4)):
            records.append(
                {
                    "call_id": len(records),
                    "customer_id": payment["customer_id"],
                    "payment_hour": rng.choice(
                        [hour] * 8 + [None, hour + timedelta(hours=1)]
                    ),
                    "called_at": payment["paid_at"] + rng.choice(_DELAYS),
                    "http_status": rng.choice([None, 199, 200, 200, 299, 300, 503]),
                    "response": rng.choice(RESPONSES),
                }
            )
    return records


def _generate_postings(rng: Random, payments: list[Record]) -> list[Record]:
    records = []
    for payment in payments:
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            records.append(
                {
                    "posting_id": len(records),
                    "payment_id": rng.choice(
                        [payment["payment_id"]] * 9 + [None, -len(records)]
                    ),
                    "customer_id": rng.choice([payment["customer_id"]] * 9 + [None, 1]),
                    "amount": rng.choice([payment["amount"]] * 9 + [None, _CENT]),
                    "posted_at": payment["received_at"] + rng.choice(_DELAYS),
                }
            )
    return records


def _generate_job_runs(rng: Random) -> list[Record]:
    hours = [datetime(2026, 3, 1) + timedelta(hours=n) for n in range(24 * 70)]
    daily_jobs = ("grace_trigger", "bill_statement", "lifecycle_comms", "Grace_Trigger")
    slots = [("payment_trigger", hour) for hour in hours]
    slots += [(job_name, hour) for job_name in daily_jobs for hour in hours[::12]]
    attempts = [slot for slot in slots for _ in range(rng.randrange(3))]
    return [
        {
            "run_id": run_id,
            "job_name": job_name,
            "scheduled_for": scheduled_for,
            "started_at": scheduled_for,
            "run_status": rng.choice(
                ["SUCCEEDED"] * 3 + ["FAILED", "RUNNING", "succeeded"]
            ),
        }
        for run_id, (job_name, scheduled_for) in enumerate(attempts)
    ]


def _generate_message_log(rng: Random, customers: list[Record]) -> list[Record]:
    """Generate delivery attempts on message trigger days, so some but not all match due messages."""
    trigger_days = {
        "INVOICE": 25,
        "invoice": 25,
        "BILL_REMINDER": 28,
        "DUE_REMINDER": 1,
    }
    trigger_days |= {
        "FIRST_WARNING": 3,
        "RESTRICTION_WARNING": 5,
        "OVERDUE_ALERT": 5,
        "FINAL_NOTICE": 1,
    }
    statuses = [
        "DELIVERED",
        "DELIVERED",
        "delivered",
        "FAILED",
        "WITHHELD",
        "NO_RECIPIENT",
        None,
    ]
    records = []
    for _ in range(25 * len(customers)):
        customer_id = rng.randrange(len(customers) + 3)
        message_type = rng.choice(list(trigger_days))
        month = first_of_month(date(2025, 10, 1), rng.randrange(8))
        trigger_date = month.replace(day=trigger_days[message_type])
        for _ in range(rng.choice([1, 1, 2, 3])):
            records.append(
                {
                    "attempt_id": len(records),
                    "customer_id": customer_id,
                    "message_type": message_type,
                    "trigger_date": trigger_date,
                    "attempted_at": start_of_day(trigger_date) + rng.choice(_DELAYS),
                    "delivery_status": rng.choice(statuses),
                }
            )
    return records


def _generate_reviews(rng: Random, payments: list[Record]) -> list[Record]:
    return [
        {
            "review_id": review_id,
            "payment_id": rng.choice([payment["payment_id"]] * 9 + [-1]),
            "reviewed_at": payment["received_at"] + rng.choice(_DELAYS),
            "outcome": rng.choice(["GENUINE"] * 5 + ["MISTAKE", "FRAUD", None]),
        }
        for review_id, payment in enumerate(rng.choices(payments, k=len(payments) // 2))
    ]


def _with_duplicates(rng: Random, records: list[Record]) -> list[Record]:
    all_records = records + rng.choices(records, k=len(records) // 8)
    rng.shuffle(all_records)
    return all_records


def generate_edge_case_tables(seed: int, size: int = 240) -> dict[str, list[Record]]:
    """Generate all input tables for ``size`` customers, with rows in arbitrary order."""
    rng = Random(seed)
    customers = _generate_customers(rng, size)
    payments = _generate_payments(rng, customers)
    recent_payments = [
        row for row in payments if row["received_at"] >= datetime(2026, 2, 20)
    ]
    return {
        "customers": customers,
        "products": PRODUCTS,
        "price_steps": [
            {"product_code": code, "lease_year": year, "monthly_emi": Decimal(price)}
            for code, year, price in PRICE_STEPS
        ],
        "templates": [
            {"message_type": message_type, "template": text}
            for message_type, text in TEMPLATES.items()
        ],
        "payments": _with_duplicates(rng, payments),
        "device_calls": _with_duplicates(rng, _generate_calls(rng, recent_payments)),
        "account_postings": _generate_postings(rng, recent_payments),
        "job_runs": _generate_job_runs(rng),
        "message_log": _with_duplicates(rng, _generate_message_log(rng, customers)),
        "payment_reviews": _generate_reviews(rng, payments),
    }
