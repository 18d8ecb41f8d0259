"""Weekly demand forecasting per product.

A single linear model, shared by all products, predicts the level over the forecast horizon from a product's average
level in several lookback windows. A level is log1p of the units sold, so slow and fast sellers are weighted equally. The
model is fitted on earlier forecast dates whose outcomes were known before the first forecast week.
"""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.values import literal
from tillhouse.jobs.sales import Sales
from tillhouse.scratch import materialize

_SPANS_IN_WEEKS = (4, 13, 26, 104)
_LEVELS = [f"level_{span}" for span in _SPANS_IN_WEEKS]
_EARLIER_FORECASTS = 3
# Regularizes the weights towards a simple average of the lookback windows. Only matters when history is short.
_RIDGE_PENALTY = 1.0


def forecast_demand(
    sales: Sales, history_start: date, first_week: date, weeks: int = 4
) -> DataFrame:
    """Forecast weekly demand from `first_week` for every product sold between `history_start` and that date.

    Each row has `forecast_units`, the `actual_units` sold that week, if known yet, and the product's `last_week_units`
    before the forecast. Sales on or after `first_week` never leak into a forecast.
    """
    examples = materialize(_build_examples(sales, history_start, first_week, weeks))
    intercept, *weights = _fit_ridge(
        examples.where("weeks_back > 0"), _LEVELS, "outcome"
    )
    predicted_level = sum(
        (F.col(name) * weight for name, weight in zip(_LEVELS, weights)),
        F.lit(intercept),
    )
    return (
        examples.where("weeks_back = 0")
        .select("*", F.posexplode("coming_units").alias("week", "actual_units"))
        .select(
            "product_id",
            F.date_add(literal(first_week), F.col("week") * 7).alias("week_start"),
            "actual_units",
            # Round off floating-point noise caused by nondeterministic summation order across tasks.
            F.round(F.expm1(F.greatest(predicted_level, F.lit(0.0))), 4).alias(
                "forecast_units"
            ),
            "last_week_units",
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Compute the mean squared logarithmic error of the model and of the zero and last-week baselines."""
    predictions = {
        "model": F.col("forecast_units"),
        "zero": F.lit(0),
        "last_week": F.col("last_week_units"),
    }
    errors = [
        F.avg((F.log1p(pred) - F.log1p("actual_units")) ** 2).alias(f"{name}_error")
        for name, pred in predictions.items()
    ]
    return forecasts.agg(*errors).first().asDict()


def _build_examples(
    sales: Sales, history_start: date, first_week: date, weeks: int
) -> DataFrame:
    """Build lookback features and targets per product and forecast date (`weeks_back` weeks before `first_week`)."""
    end_date = first_week + timedelta(weeks=weeks, days=-1)
    demand = sales.where(
        (F.col("quantity") > 0)
        & F.col("sale_date").between(literal(history_start), literal(end_date))
    )
    weekly = demand.totals(
        "product_id",
        F.floor(F.datediff("sale_date", literal(first_week)) / 7).alias("week"),
    )

    relative_week = F.col("week") + F.col("weeks_back")
    weeks_of_history = F.greatest(
        (first_week - history_start).days // 7 - F.col("weeks_back"), F.lit(1)
    )

    def sum_over_weeks(value: Column, start_week: int, end_week: int) -> Column:
        return sum_or_zero(F.when(relative_week.between(start_week, end_week), value))

    units, level = F.col("units"), F.col("level")
    lookback_features = [
        (
            sum_over_weeks(level, -span, -1) / F.least(F.lit(span), weeks_of_history)
        ).alias(name)
        for span, name in zip(_SPANS_IN_WEEKS, _LEVELS)
    ]
    return (
        weekly.withColumn("level", F.log1p(units))
        .withColumn(
            "weeks_back",
            F.explode(F.lit([weeks * n for n in range(_EARLIER_FORECASTS + 1)])),
        )
        .groupBy("product_id", "weeks_back")
        .agg(
            *lookback_features,
            F.min(relative_week).alias("first_sold"),
            sum_over_weeks(units, -1, -1).alias("last_week_units"),
            (sum_over_weeks(level, 0, weeks - 1) / weeks).alias("outcome"),
            F.array(
                *[sum_over_weeks(units, offset, offset) for offset in range(weeks)]
            ).alias("coming_units"),
        )
        .where("first_sold < 0")
    )


def _fit_ridge(
    examples: DataFrame, features: Sequence[str], target: str
) -> list[float]:
    """Fit a ridge regression and return its intercept and weights. Only the small normal equations are collected."""
    inputs = ["1.0D", *features]
    sum_exprs = [
        f"coalesce(sum({row} * {column}), 0)"
        for row in inputs
        for column in [*inputs, target]
    ]
    equations = np.array(examples.selectExpr(*sum_exprs).first(), dtype=float).reshape(
        len(inputs), -1
    )
    prior_weights = np.array([0.0, *[1 / len(features)] * len(features)])
    penalty = _RIDGE_PENALTY * np.eye(len(inputs))
    return np.linalg.solve(
        equations[:, :-1] + penalty, equations[:, -1] + penalty @ prior_weights
    ).tolist()
