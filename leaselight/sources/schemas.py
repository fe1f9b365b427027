"""Input table schemas. Timestamps are in the business's local time."""

from leaselight.functions.money import MONEY

SCHEMAS: dict[str, dict[str, str]] = {
    "customers": {
        "customer_id": "bigint",
        "account_number": "string",
        "owner_name": "string",
        "phone_number": "string",
        "email": "string",
        "registration_date": "date",
        "product_code": "string",
        "service_area": "string",
    },
    "products": {
        "product_code": "string",
        "monthly_emi": MONEY,
        "unlock_price": MONEY,
    },
    "price_steps": {
        "product_code": "string",
        "lease_year": "int",
        "monthly_emi": MONEY,
    },
    "payments": {
        "payment_id": "bigint",
        "customer_id": "bigint",
        "paid_at": "timestamp_ntz",
        "amount": MONEY,
        "received_at": "timestamp_ntz",
        "channel": "string",
        "receipt_ref": "string",
        "payer_phone": "string",
        "account_ref": "string",
        "memo": "string",
    },
    "templates": {
        "message_type": "string",
        "template": "string",
    },
    "device_calls": {
        "call_id": "bigint",
        "customer_id": "bigint",
        "payment_hour": "timestamp_ntz",
        "called_at": "timestamp_ntz",
        "http_status": "int",
        "response": "string",
    },
    "account_postings": {
        "posting_id": "bigint",
        "payment_id": "bigint",
        "customer_id": "bigint",
        "amount": MONEY,
        "posted_at": "timestamp_ntz",
    },
    "job_runs": {
        "run_id": "bigint",
        "job_name": "string",
        "scheduled_for": "timestamp_ntz",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "run_status": "string",
    },
    "message_log": {
        "attempt_id": "bigint",
        "customer_id": "bigint",
        "message_type": "string",
        "trigger_date": "date",
        "attempted_at": "timestamp_ntz",
        "delivery_status": "string",
    },
    "payment_reviews": {
        "review_id": "bigint",
        "payment_id": "bigint",
        "reviewed_at": "timestamp_ntz",
        "outcome": "string",
    },
}


def get_column_types(table: str, *column_names: str) -> dict[str, str]:
    """Return the declared types of the given columns, keyed by column name."""
    return {name: SCHEMAS[table][name] for name in column_names}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
