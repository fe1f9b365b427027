"""Normalize manually entered text for matching. Invalid values become null, so they never match."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    upper,
    when,
)

from leaselight.functions.columns import ColumnOrName

MIN_PHONE_DIGITS = 9


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def extract_digits(text: ColumnOrName) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def phone_key(phone: ColumnOrName) -> Column:
    return when(
        length(extract_digits(phone)) >= MIN_PHONE_DIGITS, extract_digits(phone)
    )


def email_key(email: ColumnOrName) -> Column:
    return when(contains(email, lit("@")), lower(trim(email)))


def account_key(account: ColumnOrName) -> Column:
    """Normalize an account number to uppercase, keeping only ASCII letters and digits."""
    return trim_to_null(upper(regexp_replace(account, "[^A-Za-z0-9]+", "")))


def receipt_key(receipt: ColumnOrName) -> Column:
    return upper(trim_to_null(receipt))


def normalize_channel(channel: ColumnOrName) -> Column:
    """Trim and lowercase the payment channel, defaulting to ``unknown`` if null or blank."""
    return coalesce(lower(trim_to_null(channel)), lit("unknown"))
