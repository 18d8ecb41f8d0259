"""Exact decimal arithmetic. Money is never computed in floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.values import ColumnOrName, as_column

MONEY_TYPE = "decimal(10,2)"
DAILY_MONEY_TYPE = "decimal(12,2)"
TOTAL_MONEY_TYPE = "decimal(20,2)"
RATE_TYPE = "decimal(10,4)"


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, data_type: str
) -> Column:
    """Return the decimal quotient, rounded half away from zero, or null on division by zero or overflow."""
    return F.try_divide(numerator, denominator).try_cast(data_type)


def safe_divide_to_integer(
    numerator: ColumnOrName, denominator: ColumnOrName
) -> Column:
    """Divide two bigints below 10^18, rounding half away from zero to an integer. Return null on division by zero."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    abs_divisor = F.when(denominator != 0, F.abs(denominator))
    abs_quotient = F.call_function(
        "div", 2 * F.abs(numerator) + abs_divisor, 2 * abs_divisor
    )
    return abs_quotient * F.when((numerator < 0) == (denominator < 0), 1).otherwise(-1)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents for faster arithmetic. Return null if it overflows `DAILY_MONEY_TYPE`."""
    return (as_column(amount).try_cast(DAILY_MONEY_TYPE) * 100).cast("bigint")


def unscaled_to_decimal(unscaled: ColumnOrName, scale: int) -> Column:
    """Convert an unscaled integer to a decimal by multiplying it by 10^-scale."""
    return as_column(unscaled) * F.lit(Decimal(1).scaleb(-scale))


def percentage(
    count: ColumnOrName, total: ColumnOrName, data_type: str = RATE_TYPE
) -> Column:
    """Return `count` as a percentage of `total`, with the rounding and null handling of `safe_divide`."""
    return safe_divide(as_column(count).cast("decimal(19,0)") * 100, total, data_type)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def threshold_status(
    value: ColumnOrName, threshold: ColumnOrName, higher_is_better: Column | bool = True
) -> Column:
    """Return 'Passed' if a metric meets its threshold, 'Failed' if it doesn't, or 'N/A' if the threshold is null."""
    value = as_column(value)
    threshold = as_column(threshold)
    meets_threshold = F.when(F.lit(higher_is_better), value >= threshold).otherwise(
        value <= threshold
    )
    return (
        F.when(threshold.isNull(), "N/A")
        .when(meets_threshold, "Passed")
        .otherwise("Failed")
    )
