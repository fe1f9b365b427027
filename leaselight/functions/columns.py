"""General-purpose column expressions and window helpers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero, without converting to floating point."""
    return call_function("div", dividend, divisor)


def clamp_non_negative(value: ColumnOrName) -> Column:
    """Replace negative and null values with 0."""
    return greatest(value, lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Nulls become ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def explode_range(start: Column, end: Column) -> Column:
    """Generate one row per number or date in ``[start, end]``, or none if the range is empty."""
    return explode(when(start <= end, sequence(start, end)))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching condition."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def map_lookup(key: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Return the literal or column mapped to ``key``, or null if the key is not in ``mapping``."""
    key = as_column(key)
    return first_match((key == name, value) for name, value in mapping.items())


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to span the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name and returning 0 for empty or all-null input."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def approximate_percentiles(value: ColumnOrName, *percents: int) -> dict[int, Column]:
    """Estimate percentiles from one mergeable sketch per group, with at most 0.1% rank error."""
    percentiles = percentile_approx(
        value, [percent / 100 for percent in percents], 1000
    )
    return {percent: percentiles[index] for index, percent in enumerate(percents)}
