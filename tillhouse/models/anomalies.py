"""Anomaly detection for staged records that pass the validation rules but are outliers for their product.

Values are compared on a log scale, so a tenfold deviation is equally anomalous for cheap and expensive products. The
baseline is the product's median, and the tolerance is a high quantile of all records' deviations from their baselines.
Both come from a fixed-bin histogram, so the training cost per product doesn't grow with its sales volume.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_date_range
from tillhouse.functions.values import indicator
from tillhouse.jobs.sales import has_valid_values
from tillhouse.operators.lookups import lookup_join
from tillhouse.operators.stacking import with_labels
from tillhouse.scratch import materialize

QUANTITY_SOLD = "quantity_sold"
UNIT_PRICE = "unit_price"
STOCK_COUNTED = "stock_counted"

_GROUP_KEYS = ["measure", "product_id"]
_RECORD_COLUMNS = ["table_name", "record_id", "product_id", "store_id", "recorded_at"]
_INLIER_QUANTILE = 0.99
# A deviation of about 10% is normal, even when nearly all values equal their median.
_MIN_TOLERANCE = 0.1
# Prior weight, in records, for shrinking a product's baseline quantity towards the global median. Prices vary too much
# between products for shrinkage, so the price tolerance is widened by the same proportion instead.
_PRIOR_RECORDS = 2


@dataclass(frozen=True)
class AnomalyModel:
    """The baseline log value (`usual`) and its `tolerance` for each measure and product.

    `fallback` holds the global equivalents, used for products not seen in training.
    """

    norms: DataFrame
    fallback: dict[str, Column]

    @classmethod
    def train(cls, observations: DataFrame) -> "AnomalyModel":
        """Train on the output of `build_observations`. It may contain outliers, as long as they are under 1% of rows."""
        histogram = materialize(
            observations.groupBy(
                *_GROUP_KEYS, _bin_log_value(F.log("value")).alias("level")
            ).count()
        )
        median = F.percentile("level", 0.5, F.col("count"))
        num_records = F.col("records")
        product_stats = histogram.groupBy(*_GROUP_KEYS).agg(
            median.alias("own"), F.sum("count").alias("records")
        )
        global_median = _aggregate_per_measure(histogram, median)
        is_price = F.col("measure") == UNIT_PRICE
        smoothed = (F.col("own") * num_records + global_median * _PRIOR_RECORDS) / (
            num_records + _PRIOR_RECORDS
        )
        baselines = materialize(
            product_stats.withColumn(
                "usual", F.when(is_price, F.col("own")).otherwise(smoothed)
            )
        )

        uncertainty_factor = F.when(
            is_price, (num_records + _PRIOR_RECORDS) / num_records
        ).otherwise(1)
        tolerance = (
            _tolerance(histogram.join(baselines, _GROUP_KEYS)) * uncertainty_factor
        )
        fallback = {
            "usual": global_median,
            "tolerance": _tolerance(histogram.withColumn("usual", global_median)),
        }
        return cls(
            baselines.select(*_GROUP_KEYS, "usual", tolerance.alias("tolerance")),
            fallback,
        )

    def score(self, observations: DataFrame) -> DataFrame:
        """Add `usual_value` and `anomaly_score` columns. The score is at most 1 for 99% of the training values."""
        coalesced = {
            name: F.coalesce(name, value) for name, value in self.fallback.items()
        }
        usual_value = F.exp("usual")
        score = _deviation(F.log("value")) / F.col("tolerance")
        joined = lookup_join(observations, self.norms, _GROUP_KEYS).withColumns(
            coalesced
        )
        return joined.select(
            *observations.columns,
            usual_value.alias("usual_value"),
            score.alias("anomaly_score")
        )


def build_observations(
    stg_sales: DataFrame, stg_inventory: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Unpivot the date range's sales and stock counts with a product and positive values into `measure`/`value` rows."""
    sales = stg_sales.where(
        has_valid_values()
        & F.col("product_id").isNotNull()
        & in_date_range("sale_date", start_date, end_date)
    )
    sales = sales.withColumnsRenamed(
        {"transaction_id": "record_id", "sale_date": "recorded_at"}
    )
    inventory = stg_inventory.where(
        (F.col("quantity") > 0) & in_date_range("inventory_date", start_date, end_date)
    )
    inventory = inventory.withColumnsRenamed(
        {"inventory_id": "record_id", "inventory_date": "recorded_at"}
    )
    sales_measures = _unpivot_measures(
        with_labels(sales, table_name="stg_sales"),
        {QUANTITY_SOLD: "quantity", UNIT_PRICE: "price"},
    )
    return sales_measures.unionByName(
        _unpivot_measures(
            with_labels(inventory, table_name="stg_inventory"),
            {STOCK_COUNTED: "quantity"},
        )
    )


def unusual_records(observations: DataFrame, min_score: float = 1.5) -> DataFrame:
    """Return bulk sales, price outliers and implausibly high stock counts, with their anomaly scores."""
    return (
        AnomalyModel.train(observations)
        .score(observations)
        .where(F.col("anomaly_score") >= min_score)
    )


def _unpivot_measures(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    values = [
        F.col(column).cast("double").alias(measure)
        for measure, column in measures.items()
    ]
    return df.unpivot(_RECORD_COLUMNS, values, "measure", "value")


def _tolerance(histogram: DataFrame) -> Column:
    """Compute each measure's inlier threshold for deviations from the `usual` baseline."""
    deviations = histogram.groupBy(
        "measure", _bin_log_value(_deviation(F.col("level"))).alias("deviation")
    ).sum("count")
    # Exclude the largest deviation so that a single outlier can't set the tolerance in a small sample.
    is_max_deviation = F.col("deviation") == F.max("deviation").over(
        Window.partitionBy("measure")
    )
    trimmed = deviations.withColumn(
        "count", F.col("sum(count)") - indicator(is_max_deviation)
    ).where("count > 0")
    inlier_threshold = F.percentile("deviation", _INLIER_QUANTILE, F.col("count"))
    return F.greatest(
        _aggregate_per_measure(trimmed, inlier_threshold), F.lit(_MIN_TOLERANCE)
    )


def _deviation(log_value: Column) -> Column:
    """Return the deviation from baseline: two-sided for prices, one-sided for quantities, where low values are normal."""
    residual = log_value - F.col("usual")
    return F.when(F.col("measure") == UNIT_PRICE, F.abs(residual)).otherwise(
        F.greatest(residual, F.lit(0.0))
    )


def _bin_log_value(log_value: Column) -> Column:
    """Round a log value to a 1% wide bin. A few thousand bins cover every possible value."""
    return F.rint(log_value * 100) / 100


def _aggregate_per_measure(df: DataFrame, agg_expr: Column) -> Column:
    """Compute an aggregate for each of the three measures and return a lookup expression keyed on `measure`."""
    by_measure = dict(df.groupBy("measure").agg(agg_expr).collect())
    return F.coalesce(
        *[
            F.when(F.col("measure") == name, value)
            for name, value in by_measure.items()
        ],
        F.lit(0.0)
    )
