"""Declare table specs and conform DataFrames to their schemas."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import ColumnOrName, checked_cast, literal
from tillhouse.operators.constraints import ColumnRule, max_length, not_null

# Sentinel default that resolves to the write timestamp, or to the write date in a date column.
NOW = object()


@dataclass(frozen=True)
class Field:
    """A column definition.

    `default` applies when a write omits the column; explicit nulls are preserved. A null in a `required` column fails
    the write. `max_length` violations are only reported; strings are never truncated or rejected. A `computed` column
    is derived from the other columns on every write.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: object = None
    computed: Callable[[], Column] | None = None

    def default_at(self, now: datetime) -> object:
        return now if self.default is NOW else self.default


class PrimaryKey(NamedTuple):
    """A non-null column that is unique across the rows matching the SQL predicate `among`."""

    column: str
    among: str = "true"


class ForeignKey(NamedTuple):
    """A column whose non-null values must exist in the column of the same name in the `parent` table."""

    column: str
    parent: "TableSpec"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys and storage layout.

    `surrogate_key` is generated on write. `partition_by` names a non-null integer column that gets one folder per
    value. Rows are shuffled by partition to avoid small files; disable `gather` to skip this when each write only
    touches a few partitions. `sort_by` orders the rows within files so that lookups skip most pages.

    Changes are append-only, so their cost is proportional to their size. A table that supports corrections declares
    the `row_key` used to retract rows. A summary table declares a `fold` function that merges partial aggregates from
    multiple writes. If it is nearly as large as its source, it also declares its `grain`, the grouping columns used
    to split writes and merges into fixed-size tasks.
    """

    name: str
    fields: tuple[Field, ...]
    surrogate_key: str | None = None
    partition_by: str | None = None
    gather: bool = True
    sort_by: tuple[str, ...] = ()
    primary_key: PrimaryKey | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    row_key: str | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None
    grain: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def data_fields(self) -> tuple[Field, ...]:
        """The fields that writers supply, excluding the surrogate key and computed columns."""
        return tuple(
            field
            for field in self.fields
            if not field.computed and field.name != self.surrogate_key
        )

    @property
    def data_columns(self) -> list[str]:
        return [field.name for field in self.data_fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def extended(self, *fields: Field, name: str | None = None) -> "TableSpec":
        return replace(self, name=name or self.name, fields=(*self.fields, *fields))

    def partition_of_row(self) -> Column:
        """Return the expression for a row's partition value, usable before or after `conform`."""
        field = self.fields[self.columns.index(self.partition_by)]
        return field.computed() if field.computed else F.col(field.name)

    def column_rules(self) -> list[ColumnRule]:
        """Return the not-null and maximum-length validation rules for this table."""
        not_null_rules = [
            not_null(field.name) for field in self.fields if field.required
        ]
        return not_null_rules + [
            max_length(field.name, field.max_length)
            for field in self.fields
            if field.max_length
        ]

    def conform(self, df: DataFrame, now: datetime) -> DataFrame:
        """Conform `df` to this schema: cast input columns, apply defaults to missing ones and derive computed ones."""
        input_types = dict(df.dtypes)
        if unknown_columns := sorted(input_types.keys() - set(self.columns)):
            raise ValueError(f"{self.name} has no column {', '.join(unknown_columns)}")
        typed_df = df.select(
            *[
                self._value(field, input_types, now)
                for field in self.fields
                if not field.computed
            ]
        )
        if not any(field.computed for field in self.fields):
            return typed_df
        return typed_df.select(
            *[
                field.computed().alias(field.name) if field.computed else field.name
                for field in self.fields
            ]
        )

    def _value(
        self, field: Field, input_types: dict[str, str], now: datetime
    ) -> ColumnOrName:
        if input_types.get(field.name) == field.type and not field.required:
            return field.name
        if field.name not in input_types:
            value = literal(field.default_at(now)).cast(field.type)
        elif input_types[field.name] != field.type:
            value = checked_cast(field.name, field.type)
        else:
            value = F.col(field.name)
        if field.required:
            value = F.coalesce(
                value, F.raise_error(f"{self.name}.{field.name} must not be null")
            )
        return value.alias(field.name)
