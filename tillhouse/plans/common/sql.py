"""Shared fragments for the plans' reference SQL, which assumes the default `as_of` timestamp."""

CLOCK = "TIMESTAMP '2025-06-30 23:00:00'"
TODAY = "DATE '2025-06-30'"
IS_KNOWN_PRODUCT = "coalesce(product_id IN (SELECT product_id FROM dim_product), false)"
IS_FRESH = "load_date <= sale_date + INTERVAL 1 HOUR"
IS_IN_TRADING_PERIOD = f"sale_date::DATE BETWEEN DATE '2024-01-01' AND {TODAY}"
AMOUNT = "(price::DECIMAL(24,2) * quantity)"
FACT_COLUMNS = f"""transaction_id, product_id, store_id, sale_date::DATE AS sale_date,
    {AMOUNT}::DECIMAL(10,2) AS total_amount, quantity"""
SALES = f"(SELECT *, sale_date::DATE AS day, {AMOUNT} AS amount FROM stg_sales WHERE {IS_KNOWN_PRODUCT}) AS sales"
SALES_TOTALS = "count(*) AS sales_rows, sum(amount)::DECIMAL(20,2) AS revenue, sum(quantity)::BIGINT AS units"
DAY_TOTALS = (
    "sum(amount)::DECIMAL(12,2) AS total_sales, sum(quantity)::BIGINT AS total_quantity"
)
SALE_ORDER = (
    "load_date",
    "product_id",
    "sale_date",
    "quantity",
    "price",
    "store_id",
    "customer_id",
)
STATUS = """CASE WHEN threshold_value IS NULL THEN 'N/A'
    WHEN metric_value >= threshold_value THEN 'Passed' ELSE 'Failed' END"""


def normalize_text(expr: str) -> str:
    return f"lower(rtrim({expr}, ' '))"


IS_SUCCESSFUL_LOAD = f"{normalize_text('job_name')} = 'sales etl' AND {normalize_text('status')} = 'success'"


def keep_greatest(partition_by: str, *columns: str) -> str:
    """Build a QUALIFY clause that keeps the first row per partition, ordered by `columns` descending, nulls last."""
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in columns)
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def ascending(*columns: str) -> str:
    return ", ".join(f"{column} NULLS FIRST" for column in columns)


def rounded_divide(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Build a decimal division of amounts or counts, rounded half away from zero. DuckDB's `/` returns a double."""
    num, denom = (
        f"(({term})::DECIMAL(30,2) * 100)::HUGEINT"
        for term in (numerator, f"nullif({denominator}, 0)")
    )
    unscaled = f"sign({num}) * sign({denom}) * ((2 * abs({num}) * {10**scale} + abs({denom})) // (2 * abs({denom})))"
    return f"TRY_CAST(({unscaled})::DECIMAL(30,0) * {10**-scale:.{scale}f} AS DECIMAL({precision},{scale}))"
