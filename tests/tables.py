"""Helpers for building small input tables. All names, numbers and addresses are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from leaselight.sources.schemas import SCHEMAS

Record = dict[str, Any]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

_ids = count(1)


def at(text: str) -> datetime:
    """Parse a timestamp such as ``"05-04 23:10"``. The year defaults to 2026."""
    return datetime.fromisoformat(text if text[4] == "-" else f"2026-{text}")


def day(text: str | None) -> date | None:
    return text and at(text).date()


def make_product(code: str, monthly_emi: str, unlock_price: str) -> Record:
    return {
        "product_code": code,
        "monthly_emi": Decimal(monthly_emi),
        "unlock_price": Decimal(unlock_price),
    }


HOME = make_product("HOME", "4350.00", "261000.00")


def make_customer(
    customer_id: int, registered_on: str | None, **overrides: Any
) -> Record:
    return {
        "customer_id": customer_id,
        "account_number": f"AC-{customer_id:012d}",
        "owner_name": f"Owner {customer_id}",
        "phone_number": f"+000{customer_id:09d}",
        "email": f"owner{customer_id}@example.invalid",
        "registration_date": day(registered_on),
        "product_code": "HOME",
        **overrides,
    }


def make_payment(
    customer_id: int | None, payment_time: str, amount: str | None, **overrides: Any
) -> Record:
    return {
        "payment_id": next(_ids),
        "customer_id": customer_id,
        "paid_at": at(payment_time),
        "amount": amount and Decimal(amount),
        "received_at": at(payment_time),
        **overrides,
    }


def make_call(
    customer_id: int, hour: str, call_time: str, status: int | None, **overrides: Any
) -> Record:
    return {
        "call_id": next(_ids),
        "customer_id": customer_id,
        "payment_hour": at(hour),
        "called_at": at(call_time),
        "http_status": status,
        **overrides,
    }


def add_file(input_dir: Path, table: str, records: list[Record]) -> None:
    """Append records to a table as a new Parquet file."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table].items()]
    )
    filename = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Spark ignores dot-prefixed files, so a polling stream never reads a partially written file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_tables(input_dir: Path, **tables: list[Record]) -> Path:
    """Write all input tables. ``products`` defaults to ``[HOME]``; other tables default to empty."""
    tables.setdefault("products", [HOME])
    for table in SCHEMAS:
        add_file(input_dir, table, tables.get(table, []))
    return input_dir


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
