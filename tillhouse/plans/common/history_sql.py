"""Reference SQL for the SCD Type 2 merge steps of the product and supplier dimensions."""

from dataclasses import dataclass, replace

from tillhouse.plans.common import sql


@dataclass(frozen=True)
class HistorySql:
    """SCD Type 2 SQL builder. `dimension` and `staging` are table names or subqueries, aliased as d and s."""

    dimension: str
    staging: str
    key: str
    attributes: tuple[str, ...]
    differs: str = "<>"
    today: str = sql.TODAY
    untracked: tuple[str, ...] = ()

    def expire(self) -> str:
        return f"""
        SELECT * EXCLUDE (closes) REPLACE (
            if(closes, {self.today}, expiration_date) AS expiration_date, if(closes, false, is_current) AS is_current
        )
        FROM (
            SELECT *, is_current AND EXISTS (FROM {self.staging} AS s WHERE {self._contradicts()}) AS closes
            FROM {self.dimension} AS d
        )"""

    def new_versions(self) -> str:
        staged_columns = ", ".join(f"s.{name} AS {name}" for name in self.attributes)
        return f"""
        SELECT d.* REPLACE ({staged_columns}, {self.today} AS effective_date, NULL::DATE AS expiration_date)
        FROM {self.dimension} AS d JOIN {self._latest()} AS s ON {self._contradicts()} WHERE is_current"""

    def new_members(self) -> str:
        return f"""
        (FROM {self.dimension} WHERE false) UNION ALL BY NAME
        SELECT s.* EXCLUDE (load_date), {self.today} AS effective_date, true AS is_current
        FROM {self._latest()} AS s ANTI JOIN {self.dimension} USING ({self.key})"""

    def merge(self) -> str:
        steps = (
            replace(self, staging=self._latest()).expire(),
            self.new_versions(),
            self.new_members(),
        )
        return " UNION ALL ".join(f"SELECT * FROM ({step})" for step in steps)

    def merge_by_day(self) -> str:
        """Build a recursive query that applies one full merge per load date to the result of the previous merge.

        A sentinel row with a null key keeps the recursion going if the dimension is initially empty.
        """
        next_day = "(SELECT min(day) FROM days WHERE day > (SELECT max(merged_on) FROM states))"
        daily_builder = replace(
            self,
            dimension="(SELECT * EXCLUDE (merged_on) FROM states)",
            staging=f"(FROM {self.staging} WHERE load_date::DATE = {next_day})",
            today=next_day,
        )
        return f"""
        WITH RECURSIVE days AS (SELECT DISTINCT load_date::DATE AS day FROM {self.staging}),
        states AS (
            SELECT DATE '-infinity' AS merged_on, *
            FROM (FROM {self.dimension} UNION ALL BY NAME SELECT false AS is_current)
            UNION ALL
            SELECT {next_day}, * FROM ({daily_builder.merge()}) WHERE {next_day} IS NOT NULL
        )
        SELECT * EXCLUDE (merged_on) FROM states WHERE {self.key} IS NOT NULL
        QUALIFY merged_on = max(merged_on) OVER ()"""

    def _latest(self) -> str:
        dedup_clause = sql.keep_greatest(
            self.key, "load_date", *self.attributes, *self.untracked
        )
        return f"(SELECT * FROM {self.staging} WHERE {self.key} IS NOT NULL {dedup_clause})"

    def _contradicts(self) -> str:
        column_pairs = [
            [sql.normalize_text(f"{alias}.{name}::TEXT") for alias in "ds"]
            for name in self.attributes
        ]
        change_condition = " OR ".join(
            f"({old} {self.differs} {new})" for old, new in column_pairs
        )
        return f"s.{self.key} = d.{self.key} AND ({change_condition})"


PRODUCTS = HistorySql(
    "dim_product",
    "stg_products",
    "product_id",
    ("product_name", "category", "supplier_id"),
)
SUPPLIERS = HistorySql(
    "dim_supplier",
    "stg_suppliers",
    "supplier_id",
    ("supplier_name", "contact_person", "phone", "email"),
)
