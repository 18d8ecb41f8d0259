"""Type 2 slowly changing dimensions (SCD).

A dimension has one row per version of a member. A version is valid from `effective_date` (inclusive) to
`expiration_date` (exclusive), and `is_current` marks the active one. Existing history may be inconsistent: each current
row is versioned independently, and rows where `is_current` is false or null are never modified.
"""

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import cast_to_date
from tillhouse.functions.text import fold
from tillhouse.functions.values import holds, literal
from tillhouse.operators.lookups import lookup_join
from tillhouse.operators.picking import latest_per_key
from tillhouse.operators.stacking import union_by_name
from tillhouse.operators.updates import update_where


@dataclass(frozen=True)
class ScdSpec:
    """A dimension's business key, tracked attributes, and the arrival column that orders its staged records.

    String comparison ignores case and trailing spaces. Changes to or from null are only detected if `null_safe` is set.
    """

    key: str
    attributes: tuple[str, ...]
    null_safe: bool = False
    arrival: str = "load_date"


class ScdHistory:
    """Applies staged records to a dimension's version history without writing the result."""

    def __init__(self, versions: DataFrame, tracking: ScdSpec):
        self._versions = versions
        self._tracking = tracking
        self._types = dict(versions.dtypes)
        self._current = versions.where("is_current")
        self._past = versions.where(~holds("is_current"))

    def merge(self, staged_df: DataFrame, run_date: date) -> DataFrame:
        """Return the full dimension after expiring changed versions and inserting new versions and new members.

        Only the latest staged record per member is used. Members missing from staging stay current. A new version
        inherits its untracked columns, while a new member takes every staged column that exists in the dimension.
        The merge is idempotent.
        """
        latest_df = self._latest_records(staged_df)
        expired_and_new = F.array(
            self._row(_expiration_assignments(run_date)),
            self._row(self._opened(run_date)),
        )
        versions = F.when(self._is_changed(), expired_and_new).otherwise(
            F.array(self._row({}))
        )
        updated_df = lookup_join(self._current, latest_df, [self._tracking.key]).select(
            F.inline(versions)
        )
        return union_by_name(
            [self._past, updated_df, self._first_versions(latest_df, run_date)]
        )

    def new_versions(self, staged_df: DataFrame, run_date: date) -> DataFrame:
        """Return only the versions that `merge` inserts for changed members."""
        joined_df = lookup_join(
            self._current,
            self._latest_records(staged_df),
            [self._tracking.key],
            "inner",
        )
        return (
            joined_df.where(self._is_changed())
            .withColumns(self._opened(run_date))
            .select(*self._types)
        )

    def new_members(self, staged_df: DataFrame, run_date: date) -> DataFrame:
        """Return only the initial versions that `merge` inserts for members with no existing rows."""
        return self._first_versions(self._latest_records(staged_df), run_date)

    def expire(self, staged_df: DataFrame, run_date: date) -> DataFrame:
        """Return the full dimension after expiring each current version that differs from any of its staged records.

        A staged value differs from the current one if and only if the staged minimum or maximum does, so staging is
        aggregated to a min and max per attribute instead of joining every record to the versions.
        """
        key = self._tracking.key
        attributes = self._tracking.attributes
        normalized = {name: self._comparable(name, F.col(name)) for name in attributes}
        min_max_df = staged_df.groupBy(key).agg(
            *[
                F.array(F.min(value), F.max(value)).alias(f"_{name}")
                for name, value in normalized.items()
            ]
        )
        is_changed = _any(
            value != F.col(f"_{name}")[i]
            for name, value in normalized.items()
            for i in (0, 1)
        )
        updated_df = update_where(
            lookup_join(self._current, min_max_df, [key]),
            _expiration_assignments(run_date),
            is_changed,
        )
        return self._past.unionByName(updated_df.select(*self._types))

    def merge_by_day(self, staged_df: DataFrame) -> DataFrame:
        """Backfill the dimension in one pass, as if `merge` had run once per arrival date in chronological order.

        Records are deduplicated to one per member and day, so the replayed array is bounded by the number of days
        backfilled. Records with a null arrival time are skipped.
        """
        daily_df = self._daily_records(staged_df)
        existing_df = lookup_join(
            self._current, daily_df, [self._tracking.key]
        ).withColumn("_start", self._state())
        untracked_values = {
            name: F.col("_first")[name] for name in self._untracked(staged_df.columns)
        }
        new_df = self._unknown(daily_df).withColumns(
            {"_start": F.col("_records")[0], **untracked_values}
        )
        return self._past.unionByName(
            self._replay(existing_df.unionByName(new_df, allowMissingColumns=True))
        )

    def changes_among(self, initial_state: Column, records: Column) -> Column:
        """Return an array of `initial_state` followed by any records that differ from the last retained state."""

        def append_if_changed(states: Column, record: Column) -> Column:
            is_changed = self._differ(F.element_at(states, -1), record)
            return F.when(is_changed, F.array_append(states, record)).otherwise(states)

        return F.coalesce(
            F.aggregate(records, F.array(initial_state), append_if_changed),
            F.array(initial_state),
        )

    def _latest_records(self, staged_df: DataFrame) -> DataFrame:
        """Return each member's latest staged record as the struct `_record`."""
        key = self._tracking.key
        attributes = self._tracking.attributes
        arrival_col = self._tracking.arrival
        valid_df = staged_df.where(F.col(key).isNotNull())
        record = F.struct(arrival_col, *attributes, *self._untracked(staged_df.columns))
        return valid_df.groupBy(key).agg(F.max(record).alias("_record"))

    def _untracked(self, staged_cols: Iterable[str]) -> list[str]:
        """Return the staged columns that the dimension stores but does not track for changes."""
        scd_cols = {
            self._tracking.key,
            *self._tracking.attributes,
            "effective_date",
            "expiration_date",
            "is_current",
        }
        return [
            name for name in staged_cols if name in self._types and name not in scd_cols
        ]

    def _daily_records(self, staged_df: DataFrame) -> DataFrame:
        """Collect each member's latest staged attributes per day into the array `_records`, oldest first.

        `_first` holds the untracked columns of the oldest daily record.
        """
        key = self._tracking.key
        attributes = self._tracking.attributes
        arrival_col = self._tracking.arrival
        untracked_cols = self._untracked(staged_df.columns)
        dated_df = staged_df.where(
            F.col(key).isNotNull() & F.col(arrival_col).isNotNull()
        ).select(
            key,
            cast_to_date(arrival_col).alias("effective_date"),
            arrival_col,
            *attributes,
            *untracked_cols,
        )
        daily_df = latest_per_key(dated_df, [key, "effective_date"], [arrival_col])
        first_record = F.min(F.struct("effective_date", *untracked_cols)).alias(
            "_first"
        )
        return daily_df.groupBy(key).agg(
            F.sort_array(F.collect_list(self._state())).alias("_records"), first_record
        )

    def _replay(self, members_df: DataFrame) -> DataFrame:
        """Replay `_records` in order, emitting one version for the initial state `_start` and one per change."""
        next_effective_date = F.get("_states", F.col("_number") + 1)["effective_date"]
        assignments = {
            **{
                name: F.col("_state")[name]
                for name in ("effective_date", *self._tracking.attributes)
            },
            "expiration_date": F.coalesce(
                next_effective_date,
                F.when(F.col("_number") == 0, F.col("expiration_date")),
            ),
            "is_current": next_effective_date.isNull(),
        }
        return (
            members_df.withColumn(
                "_states", self.changes_among(F.col("_start"), F.col("_records"))
            )
            # The array is never empty, but a non-outer explode would evaluate it again just to check that.
            .select("*", F.posexplode_outer("_states").alias("_number", "_state"))
            .withColumns(assignments)
            .select(*self._types)
        )

    def _unknown(self, members_df: DataFrame) -> DataFrame:
        key = self._tracking.key
        return members_df.join(self._versions.select(key).distinct(), key, "left_anti")

    def _first_versions(self, latest_df: DataFrame, run_date: date) -> DataFrame:
        defaults = {
            name: F.lit(None).cast(dtype)
            for name, dtype in self._types.items()
            if name != self._tracking.key
        }
        staged = {
            name: F.col("_record")[name]
            for name in self._untracked(latest_df.schema["_record"].dataType.names)
        }
        return (
            self._unknown(latest_df)
            .withColumns({**defaults, **staged, **self._opened(run_date)})
            .select(*self._types)
        )

    def _opened(self, run_date: date) -> dict[str, Column]:
        """Return the column assignments for a version effective from `run_date` with the attributes of `_record`."""
        staged = {name: F.col(f"_record.{name}") for name in self._tracking.attributes}
        validity = {
            "effective_date": literal(run_date),
            "expiration_date": F.lit(None).cast("date"),
        }
        return {**staged, **validity, "is_current": F.lit(True)}

    def _row(self, overrides: Mapping[str, Column]) -> Column:
        """Return the stored version as a struct with `overrides` applied."""
        return F.struct(
            *[
                overrides[name].alias(name) if name in overrides else name
                for name in self._types
            ]
        )

    def _state(self) -> Column:
        return F.struct("effective_date", *self._tracking.attributes)

    def _is_changed(self) -> Column:
        record = F.col("_record")
        return record.isNotNull() & self._differ(
            F.struct(*self._tracking.attributes), record
        )

    def _differ(self, old: Column, new: Column) -> Column:
        attributes = self._tracking.attributes
        return _any(
            self._comparable(name, old[name]) != self._comparable(name, new[name])
            for name in attributes
        )

    def _comparable(self, attribute: str, value: Column) -> Column:
        value = fold(value) if self._types[attribute] == "string" else value
        # Wrapping the value in an array makes the comparison null-safe: a null element equals only another null.
        return F.array(value) if self._tracking.null_safe else value


def _expiration_assignments(run_date: date) -> dict[str, Column]:
    return {"expiration_date": literal(run_date), "is_current": F.lit(False)}


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)
