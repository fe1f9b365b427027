"""Exact money. Tables hold ``decimal(18,2)``; in between, ``*_cents`` columns hold whole cents."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from leaselight.functions.columns import ColumnOrName, as_column, integer_divide

MONEY = "decimal(18,2)"


def to_cents(amount: ColumnOrName) -> Column:
    return (as_column(amount) * 100).cast("bigint")


def to_money(cents: ColumnOrName) -> Column:
    return (as_column(cents).cast("decimal(18,0)") * expr("0.01BD")).cast(MONEY)


def prorate(cents: Column, days: Column, days_in_month: Column) -> Column:
    """Prorate a monthly price over ``days``, rounding once (half up) to the nearest cent."""
    return integer_divide(2 * cents * days + days_in_month, 2 * days_in_month)
