"""Key and column constraints. Parquet does not enforce constraints, so they are validated by queries before a write."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import holds


class ConstraintViolation(Exception):
    """Raised when rows to be written violate a table constraint."""


@dataclass(frozen=True)
class ColumnRule:
    """A named validation rule for one column; `violated` is true for rows that fail it."""

    column: str
    name: str
    violated: Column


def not_null(column: str) -> ColumnRule:
    return ColumnRule(column, "not_null", F.col(column).isNull())


def max_length(column: str, max_code_points: int) -> ColumnRule:
    return ColumnRule(column, "max_length", F.length(column) > max_code_points)


def decimal_range(column: str, data_type: str) -> ColumnRule:
    return ColumnRule(
        column,
        "decimal_range",
        F.col(column).isNotNull() & F.col(column).try_cast(data_type).isNull(),
    )


def count_violations(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return one row per rule with its checked-row and violation counts, computed in a single scan."""
    rule_results = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule"),
            F.count("*").alias("rows_checked"),
            F.count_if(rule.violated).alias("violations"),
        )
        for rule in rules
    ]
    return df.agg(F.array(*rule_results).alias("outcomes")).select(F.inline("outcomes"))


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values that violate a primary key on `keys`, with `violation` set to 'null' or 'duplicate'."""
    has_null = F.array_contains(F.array(*[F.col(key).isNull() for key in keys]), True)
    violation = F.when(has_null, "null").when(F.col("row_count") > 1, "duplicate")
    key_counts_df = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return key_counts_df.select(
        *keys, violation.alias("violation"), "row_count"
    ).dropna(subset=["violation"])


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return foreign key values missing from the parent table, with their child row counts. Null keys are ignored."""
    key_counts_df = (
        child_df.dropna(subset=list(on))
        .groupBy(*on)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts_df.join(parent_df.select(*on).distinct(), list(on), "left_anti")


def require_no_violations(violations_df: DataFrame, constraint: str) -> None:
    """Raise `ConstraintViolation` with an example row if `violations_df` is not empty."""
    first_violation = violations_df.first()
    if first_violation is not None:
        raise ConstraintViolation(
            f"{constraint}; violated by {first_violation.asDict()}"
        )


def failed_requirements(requirements: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the requirements a row fails, or an empty string if all pass."""
    return F.concat_ws(
        ",",
        *[F.when(~holds(condition), name) for name, condition in requirements.items()],
    )
