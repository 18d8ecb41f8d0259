"""Sales validation rules and the base aggregations shared by all reports."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import cast_to_date
from tillhouse.functions.numbers import MONEY_TYPE, TOTAL_MONEY_TYPE
from tillhouse.functions.values import ColumnOrName, checked_cast
from tillhouse.operators.lookups import lookup_join_for_sums, semi_join
from tillhouse.operators.skew import repartition_by_keys
from tillhouse.sources.catalog import FACT_SALES

PRODUCT_KEY = ["product_id"]
TRANSACTION_KEY = ["transaction_id"]
FACT_VALUE_COLUMNS = [
    name for name in FACT_SALES.data_columns if name not in TRANSACTION_KEY
]
MEASURES = ["sales_rows", "revenue", "units"]


def line_amount() -> Column:
    """Return the exact amount of a staged sale, or null if its price or quantity is null."""
    return F.col("price") * F.col("quantity")


def has_valid_values() -> Column:
    """Check that a staged sale's quantity and price are both positive. Nulls follow SQL three-valued logic."""
    return (F.col("quantity") > 0) & (F.col("price") > 0)


def is_fresh() -> Column:
    """Check that a sale was loaded into staging within an hour. A negative load delay also counts as fresh."""
    return F.expr("load_date - sale_date <= INTERVAL 1 HOUR")


def fact_value_exprs() -> list[ColumnOrName]:
    """Return the fact table's non-key columns for a staged sale. An amount that overflows its type fails the job."""
    derived = {
        "sale_date": cast_to_date("sale_date"),
        "total_amount": checked_cast(line_amount(), MONEY_TYPE),
    }
    return [
        derived[name].alias(name) if name in derived else name
        for name in FACT_VALUE_COLUMNS
    ]


def to_fact_rows(stg_sales: DataFrame) -> DataFrame:
    return stg_sales.select(*TRANSACTION_KEY, *fact_value_exprs())


def measure_sum_exprs() -> list[Column]:
    """Return aggregate expressions that roll `MEASURES` up to a coarser grain."""
    return [
        F.sum("sales_rows").alias("sales_rows"),
        F.sum("revenue").cast(TOTAL_MONEY_TYPE).alias("revenue"),
        F.sum("units").alias("units"),
    ]


@dataclass(frozen=True)
class Sales:
    """Sales input for reports. Use `Sales(fact_sales)` for the fact table or `Sales.staged(...)` for staging data.

    Staged rows are included only if their product exists in the dimension. `totals` defers that check until after
    aggregation, so that a join with a large dimension shuffles per-product totals rather than individual sales.
    """

    lines: DataFrame
    known_products: DataFrame | None = None

    @classmethod
    def staged(cls, stg_sales: DataFrame, dim_product: DataFrame) -> "Sales":
        """Return staged sales whose product has any version in the dimension. Keeps duplicates and negative values."""
        lines = stg_sales.withColumns(
            {"sale_date": cast_to_date("sale_date"), "total_amount": line_amount()}
        )
        return cls(lines, dim_product.select(*PRODUCT_KEY))

    def where(self, condition: Column) -> "Sales":
        return replace(self, lines=self.lines.where(condition))

    def where_not_null(self, *columns: str) -> "Sales":
        """Drop sales with a null in any of the given columns."""
        return replace(
            self,
            lines=self.lines.where(
                " AND ".join(f"{name} IS NOT NULL" for name in columns)
            ),
        )

    def rows(self, *columns: str) -> DataFrame:
        """Return one row per sale with the given columns."""
        lines = self.lines.select(*dict.fromkeys([*columns, *PRODUCT_KEY]))
        matched = (
            lines
            if self.known_products is None
            else semi_join(lines, self.known_products, PRODUCT_KEY)
        )
        return matched.select(*columns)

    def totals(
        self, *by: ColumnOrName, product_attributes: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate `sales_rows`, `revenue` and `units` per group. Sums ignore nulls; an all-null group sums to null.

        `product_attributes` must have exactly one row per known product. Its non-key columns become grouping columns.
        """
        join_only_columns = [
            name for name in PRODUCT_KEY if name not in self.lines.select(*by).columns
        ]
        lines = self.lines.select(*by, *join_only_columns, *_line_measure_exprs())
        if product_attributes is not None:
            lines = lookup_join_for_sums(
                lines, product_attributes, PRODUCT_KEY, MEASURES, "inner"
            )
        elif self.known_products is not None:
            lines = lookup_join_for_sums(
                lines, self.known_products, PRODUCT_KEY, MEASURES, "left_semi"
            )
        group_keys = [
            name
            for name in lines.columns
            if name not in (*MEASURES, *join_only_columns)
        ]
        return lines.groupBy(*group_keys).agg(*measure_sum_exprs())

    def daily_totals(self, *by: str) -> DataFrame:
        """Return the `totals` per `sale_date`, `product_id` and any additional columns.

        There are nearly as many groups as sales. Map-side aggregation would fill memory while barely reducing the
        row count, so the sales are first repartitioned into fixed-size partitions.
        """
        group_keys = ["sale_date", *PRODUCT_KEY, *by]
        lines = repartition_by_keys(
            self.rows(*group_keys, "total_amount", "quantity"), group_keys
        )
        return (
            lines.select(*group_keys, *_line_measure_exprs())
            .groupBy(*group_keys)
            .agg(*measure_sum_exprs())
        )


def _line_measure_exprs() -> list[Column]:
    return [
        F.lit(1).alias("sales_rows"),
        F.expr("total_amount AS revenue"),
        F.expr("quantity AS units"),
    ]
