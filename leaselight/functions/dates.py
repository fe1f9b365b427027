"""Date and time helpers in local business time, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, date_sub, expr, last_day, trunc, window

from leaselight.functions.columns import ColumnOrName, as_column

# Sentinel end date for open-ended periods; sorts after all real dates.
FAR_FUTURE_DATE = date(9999, 1, 1)


def start_of_day(day: date) -> datetime:
    """Return 00:00 on the given date, which is when the daily jobs run."""
    return datetime.combine(day, time.min)


def start_of_hour(moment: datetime) -> datetime:
    return moment.replace(minute=0, second=0, microsecond=0)


def first_of_month(day: date, month_offset: int = 0) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def date_literal(day: date) -> Column:
    return expr(f"DATE '{day.isoformat()}'")


def time_literal(moment: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def minutes_interval(minutes: int) -> Column:
    return expr(f"INTERVAL {int(minutes)} MINUTES")


def in_time_range(
    moment: ColumnOrName, start: datetime | None, end: datetime
) -> Column:
    """Check whether the timestamp is in ``[start, end)``. A ``start`` of ``None`` is unbounded."""
    moment = as_column(moment)
    before_end = moment < time_literal(end)
    return before_end if start is None else (moment >= time_literal(start)) & before_end


def in_date_range(day: ColumnOrName, start: date, end: date) -> Column:
    """Check whether the date is between ``start`` and ``end``, inclusive."""
    return as_column(day).between(date_literal(start), date_literal(end))


def in_dates(day: ColumnOrName, dates: Iterable[date]) -> Column:
    return as_column(day).isin([date_literal(value) for value in dates])


def midnight(day: ColumnOrName) -> Column:
    return as_column(day).cast("timestamp_ntz")


def day_of(moment: ColumnOrName) -> Column:
    return as_column(moment).cast("date")


def month_of(moment: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(moment), "month")


def truncate_to_hour(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its hour.

    Uses a tumbling window, which is plain integer arithmetic, because ``date_trunc`` depends on the
    session time zone. Spark allows one such window per projection and drops null-timestamp rows.
    """
    return window(moment, "1 hour").getField("start")


def months_apart(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def next_day_of_month(start: ColumnOrName, day: int) -> Column:
    """Return the first date on or after ``start`` with the given day of month (1 to 28)."""
    return date_add(last_day(date_sub(start, day)), day)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
