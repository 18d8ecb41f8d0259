"""Literals and conversions."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def literal(value: object) -> Column:
    """Create a literal like `F.lit`, but without time zone conversion for dates and datetimes."""
    if isinstance(value, datetime):
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    if isinstance(value, date):
        return F.lit(value.isoformat()).cast("date")
    return F.lit(value)


def checked_cast(value: ColumnOrName, data_type: str) -> Column:
    """Cast a value, raising an error instead of returning null if the cast fails."""
    value = as_column(value)
    message = F.concat(value.cast("string"), F.lit(f" does not fit {data_type}"))
    return F.coalesce(
        value.try_cast(data_type), F.when(value.isNotNull(), F.raise_error(message))
    )


def holds(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def indicator(condition: ColumnOrName) -> Column:
    """Return 1 where the condition is true and 0 otherwise, so counts can be aggregated in stages."""
    return holds(condition).cast("int")
